"""Bin packing within a partition, with a lower bound on the number of bins required."""

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa

from adrank.llm.kernels.words import lengths_to_offsets

_MAX_STAIRCASES = 20


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin that can fit it.

    Returns each item's bin ID (the index of the bin's first item) and its offset within the bin.
    """
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for item_idx, length in enumerate(lengths.tolist()):
        best_fit = bisect_left(open_bins, (length, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit)
            if best_fit < len(open_bins)
            else (capacity, item_idx)
        )
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return np.array(bin_ids, dtype=np.int64), np.array(offsets, dtype=np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the best lower bound on the bin count from two families of dual feasible functions.

    These transform lengths so that items that fit in a bin still do (Fekete and Schepers, 2001).
    The transformed total, divided by the capacity and rounded up, therefore bounds any packing.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cum_counts = lengths_to_offsets(counts)
    cum_volume = lengths_to_offsets(counts * sizes)

    # Items below the threshold count as zero; items above capacity - threshold count as a full bin.
    threshold = np.arange(capacity // 2 + 1)
    large_cutoff = capacity - threshold + 1
    threshold_totals = (
        cum_volume[large_cutoff]
        - cum_volume[threshold]
        + (cum_counts[-1] - cum_counts[large_cutoff]) * capacity
    )

    # Round down to multiples of 1/(k + 1) of a bin, each counted as 1/k. Exact multiples are unchanged.
    k = np.arange(1, _MAX_STAIRCASES + 1)
    steps, remainder = np.divmod(np.outer(k + 1, sizes), capacity)
    staircase_totals = (
        np.where(remainder == 0, np.outer(k, sizes), steps * capacity) @ counts
    )
    return int(
        max(
            -(-threshold_totals.max() // capacity),
            (-(-staircase_totals // (k * capacity))).max(),
        )
    )


def pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    """Repack with best-fit decreasing, unless the input packing already uses fewer sequences.

    A sequence's ID is the ``key`` of its first piece. ``filled`` is its length, and ``gap`` is
    the partition's sequence count minus its lower bound.
    """
    pieces = pieces.sort_by([("length", "descending"), ("key", "ascending")])
    keys, lengths, sequence_ids, offsets = (
        pieces[name].to_numpy() for name in ("key", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = pack_best_fit(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) <= np.count_nonzero(offsets == 0):
        sequence_ids, offsets = keys[bin_ids], new_offsets
    unique_ids, sequence_idx = np.unique(sequence_ids, return_inverse=True)
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "filled": np.bincount(sequence_idx, lengths).astype(np.int64)[sequence_idx],
            "gap": np.full(len(keys), len(unique_ids) - lower_bound(lengths, capacity)),
        }
    )
