"""Round one source's sampling rates to integer copy counts."""

import math

import pyarrow as pa


def round_to_copies(cells: pa.Table) -> pa.Table:
    """Add ``quota``, the total copy count for the ``documents`` of each ``size`` and ``rate``.

    Cells are processed in descending order of size. Each offsets the accumulated rounding error in
    tokens, while keeping the copies per document between the floor and ceiling of its rate.
    """
    cells = cells.sort_by([("size", "descending")])
    rows = list(
        zip(*(cells[name].to_pylist() for name in ("size", "documents", "rate")))
    )
    token_deficit = cells["target"][0].as_py() - math.fsum(map(math.prod, rows))
    quotas = []
    for size, num_docs, rate in rows:
        target_copies = round(num_docs * rate + (token_deficit / size if size else 0))
        quotas.append(
            min(
                max(target_copies, num_docs * math.floor(rate)),
                num_docs * math.ceil(rate),
            )
        )
        token_deficit += (num_docs * rate - quotas[-1]) * size
    return cells.append_column("quota", pa.array(quotas, pa.int64()))
