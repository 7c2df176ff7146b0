"""Exact cosine k-NN search using a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adrank.llm.kernels.words import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128

# Keeps the inverse-distance weight finite for an example at distance 0.
_MIN_DISTANCE = 0.05
_DECIMALS = 12


def normalized_tfidf_vectors(
    vectors: pa.StructArray, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return L2-normalized TF-IDF vectors as ``(row, term, weight)``, dropping zero-IDF terms."""
    terms = vectors.field("terms")
    counts = vectors.field("counts")
    row = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())
    term = terms.flatten().to_numpy()
    weight = (1 + np.log(counts.flatten().to_numpy())) * idf[term]
    row, term, weight = (values[weight > 0] for values in (row, term, weight))
    return row, term, weight / np.sqrt(np.bincount(row, weight**2))[row]


class BlockMaxIndex:
    """Inverted index that splits each posting list into blocks and stores their maximum weights."""

    def __init__(
        self,
        ids: pa.Array,
        labels: np.ndarray,
        vectors: pa.StructArray,
        idf: np.ndarray,
    ):
        self.ids, self.labels, self.idf = ids, labels, idf
        example, term, weight = normalized_tfidf_vectors(vectors, idf)
        order = np.lexsort((example, term))
        self.example = example[order].astype(np.int32)
        self.weight = weight[order]
        self.blocks = len(ids) // BLOCK_SIZE + 1
        keys = term[order].astype(np.int64) * self.blocks + self.example // BLOCK_SIZE
        keys, self.run_start, self.run_size = np.unique(
            keys, return_index=True, return_counts=True
        )
        self.run_block = keys % self.blocks
        self.run_max = np.maximum.reduceat(self.weight, self.run_start)
        self.term_runs = lengths_to_offsets(
            np.bincount(keys // self.blocks, minlength=len(idf))
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` examples by positive cosine, and their cosines. Lower indices win ties.

        Blocks are scanned in descending order of upper bound until none can improve the top ``k``.
        """
        run_counts = self.term_runs[terms + 1] - self.term_runs[terms]
        runs = concat_ranges(self.term_runs[terms], run_counts)
        query_weights = np.repeat(weights, run_counts)
        upper_bounds = np.bincount(
            self.run_block[runs], query_weights * self.run_max[runs], self.blocks
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        upper_bounds = upper_bounds.round(_DECIMALS)

        neighbors = np.empty(0, dtype=np.int64)
        cosines = np.empty(0)
        batch_size = 4
        while len(pending):
            block_mask = np.zeros(self.blocks, dtype=bool)
            block_mask[pending[:batch_size]] = True
            run_mask = block_mask[self.run_block[runs]]
            postings = concat_ranges(
                self.run_start[runs[run_mask]], self.run_size[runs[run_mask]]
            )
            term_scores = self.weight[postings] * np.repeat(
                query_weights[run_mask], self.run_size[runs[run_mask]]
            )
            examples, inverse = np.unique(self.example[postings], return_inverse=True)
            neighbors = np.append(neighbors, examples)
            cosines = np.append(
                cosines, np.bincount(inverse, term_scores).round(_DECIMALS)
            )
            top_idx = np.lexsort((neighbors, -cosines))[:k]
            neighbors = neighbors[top_idx]
            cosines = cosines[top_idx]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(neighbors) == k:
                can_win_tie = (upper_bounds[pending] == cosines[-1]) & (
                    pending * BLOCK_SIZE < neighbors[-1]
                )
                pending = pending[(upper_bounds[pending] > cosines[-1]) | can_win_tie]
        return neighbors, cosines


def compute_knn_votes(
    index: BlockMaxIndex,
    vectors: pa.StructArray,
    k: int,
    excluded: np.ndarray | None = None,
) -> pa.StructArray:
    """Return each vector's k-NN ``vote``, with its ``evidence_ids`` and ``evidence_cosines``.

    The vote is the inverse-distance-weighted share of neighbors with label 1, or 0 with no neighbors.
    ``excluded`` gives one example index to skip per vector. Identical vectors reuse a cached search.
    """

    @cache
    def find_neighbors(
        terms: tuple[int, ...], weights: tuple[float, ...]
    ) -> tuple[np.ndarray, ...]:
        return index.nearest(
            np.array(terms), np.array(weights), k + (excluded is not None)
        )

    row, term, weight = normalized_tfidf_vectors(vectors, index.idf)
    row_offsets = lengths_to_offsets(np.bincount(row, minlength=len(vectors))).tolist()
    term = tuple(term.tolist())
    weight = tuple(weight.tolist())
    neighbor_counts = np.zeros(len(vectors), dtype=np.int64)
    all_neighbors = [np.empty(0, dtype=np.int64)]
    all_cosines = [np.empty(0)]
    for i in np.unique(row).tolist():
        row_slice = slice(row_offsets[i], row_offsets[i + 1])
        neighbors, cosines = find_neighbors(term[row_slice], weight[row_slice])
        if excluded is not None:
            neighbors, cosines = [
                x[neighbors != excluded[i]][:k] for x in (neighbors, cosines)
            ]
        neighbor_counts[i] = len(neighbors)
        all_neighbors.append(neighbors)
        all_cosines.append(cosines)

    neighbors, cosines = np.concatenate(all_neighbors), np.concatenate(all_cosines)
    query_idx = np.repeat(np.arange(len(vectors)), neighbor_counts)
    vote_weights = 1 / (1 - cosines + _MIN_DISTANCE)
    shares = (
        vote_weights
        * index.labels[neighbors]
        / np.bincount(query_idx, vote_weights)[query_idx]
    )
    votes = np.bincount(query_idx, shares, len(vectors)).astype(float)
    list_offsets = lengths_to_offsets(neighbor_counts).astype(np.int32)
    evidence = (index.ids.take(neighbors), cosines)
    return pa.StructArray.from_arrays(
        [
            votes,
            *(pa.ListArray.from_arrays(list_offsets, values) for values in evidence),
        ],
        ["vote", "evidence_ids", "evidence_cosines"],
    )


def votes_of_others(
    index: BlockMaxIndex, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map batches of ``(doc_id, label, vector)`` examples to leave-one-out ``(vote, label)``."""
    for batch in batches:
        self_idx = pc.index_in(batch["doc_id"], index.ids).fill_null(-1).to_numpy()
        votes = compute_knn_votes(index, batch["vector"], k, self_idx).field("vote")
        yield pa.record_batch({"vote": votes, "label": batch["label"]})
