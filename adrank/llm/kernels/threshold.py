"""Top-k search of a block of integer vectors by the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_INITIAL_DEPTH = 8


class SortedLists:
    """Index of a block's rows, sorted by value in each dimension.

    ``max_query_sq_norm`` is an upper bound on the queries' squared norms. It allows scoring in
    floating point, which is several times faster, whenever the result is provably exact.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, max_query_sq_norm: float = np.inf
    ):
        self.ids, self.vectors = ids, vectors
        self.rising = np.argsort(vectors.T, axis=1)
        self.falling = self.rising[:, ::-1]
        self.factors = vectors.astype(
            _select_exact_dtype(max(max_query_sq_norm, _max_squared_norm(vectors)))
        )

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores, excluding ``query_id``, and the number of rows scored.

        Lists are scanned to increasing depths: descending where the query is positive, ascending
        where it is negative. Every row encountered is scored in full. The last values read give an
        upper bound on the score of any unseen row.
        """
        positive_dims = np.flatnonzero(query > 0)
        negative_dims = np.flatnonzero(query < 0)
        unseen = self.ids != query_id
        if not query.any():
            lowest_ids = np.sort(self.ids[unseen])[:k]
            return lowest_ids, np.zeros_like(lowest_ids), 0

        ids = scores = np.empty(0, dtype=np.int64)
        dimensions = np.concatenate([positive_dims, negative_dims])
        depth = 0
        num_scored = 0
        cast_query = query.astype(self.factors.dtype)
        while unseen.any():
            step = slice(depth, depth := max(_INITIAL_DEPTH, 2 * depth))
            scanned = np.concatenate(
                [self.falling[positive_dims, step], self.rising[negative_dims, step]]
            )
            rows = _select_unseen_rows(scanned, unseen)
            unseen[rows] = False
            num_scored += len(rows)

            new_scores = (self.factors.take(rows, axis=0) @ cast_query).astype(np.int64)
            if len(scores) == k:
                rows, new_scores = (
                    x[new_scores >= scores[-1]] for x in (rows, new_scores)
                )
            ids, scores = np.append(ids, self.ids[rows]), np.append(scores, new_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]

            # Compare strictly: an unseen row that ties the k-th score could still win on a lower id.
            upper_bound = (
                self.vectors[scanned[:, -1], dimensions].astype(object)
                @ query[dimensions]
            )
            if len(scores) == k and upper_bound < scores[-1]:
                break
        return ids, scores, num_scored


def search_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return ``(query_id, vec_id, score)`` for each query's top ``k`` rows in the block."""
    results = [np.empty((3, 0), dtype=np.int64)]
    if len(queries) and len(block):
        width = max(
            pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, block)
        )
        query_matrix, block_matrix = (
            _to_matrix(table["vector"], width) for table in (queries, block)
        )
        index = SortedLists(
            block["vec_id"].to_numpy(), block_matrix, _max_squared_norm(query_matrix)
        )
        for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix):
            ids, scores, _ = index.search(query, query_id, k)
            results.append(np.stack([np.full_like(ids, query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _select_unseen_rows(scanned: np.ndarray, unseen: np.ndarray) -> np.ndarray:
    """Return the unseen rows in ``scanned``, or all unseen rows if scoring them is cheaper."""
    if np.count_nonzero(unseen) <= scanned.shape[1]:
        return np.flatnonzero(unseen)
    is_scanned = np.zeros_like(unseen)
    is_scanned[scanned.ravel()] = True
    return np.flatnonzero(is_scanned & unseen)


def _max_squared_norm(vectors: np.ndarray) -> float:
    """Return the largest squared L2 norm among the vectors."""
    return np.square(vectors, dtype=float).sum(axis=1).max(initial=0)


def _select_exact_dtype(max_sq_norm: float) -> type:
    """Return the narrowest float dtype that keeps dot products exact, falling back to int64.

    By the Cauchy-Schwarz inequality, no partial sum exceeds the larger squared norm.
    """
    exact_dtypes = (
        dtype
        for dtype in (np.float32, np.float64)
        if max_sq_norm < 2 ** np.finfo(dtype).nmant
    )
    return next(exact_dtypes, np.int64)


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix = np.zeros(has_value.shape, dtype=np.int64)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
