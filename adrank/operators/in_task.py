"""Partition-local step of connected components, run in NumPy on a bounded number of edges.

It iterates until convergence, which would cost a sort or shuffle per iteration with DataFrames.
The module is pickled by value with the tasks, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lowest_connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node reachable through this partition's edges.

    Takes ``(a, b, a_priority, b_priority)`` and yields ``(node, root, priority)``.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints, nodes = _dictionary_encode(
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    )
    priority = np.empty(len(nodes), dtype=np.int64)
    priority[endpoints] = np.concatenate([edges["a_priority"], edges["b_priority"]])
    order = np.argsort(priority)
    a, b = np.split(np.argsort(order)[endpoints], 2)

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    nodes = nodes.take(order)
    priority = priority[order]
    yield pa.record_batch(
        {"node": nodes, "root": nodes.take(root), "priority": priority[root]}
    )


def _dictionary_encode(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the dictionary of distinct values."""
    encoded = values.combine_chunks().dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
