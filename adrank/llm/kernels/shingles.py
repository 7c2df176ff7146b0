"""MinHash LSH sketches of word n-grams and exact Jaccard verification within a tile."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from adrank.llm.kernels.words import (
    chunks,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

# 2^64 divided by the golden ratio, the standard odd multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 4_000_000


def shingle_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit n-gram hashes and the number of n-grams per text.

    A text with fewer than ``n`` words yields one shorter n-gram. A text with no words yields none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.starts)
    distinct = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    padded = np.insert(word_hashes[words.codes], np.repeat(words.starts[1:], n - 1), 0)
    hashes = np.zeros(len(padded) - n + 1, dtype=np.uint64)
    for offset in range(n):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    counts = np.maximum(word_counts - n + 1, np.sign(word_counts))
    return (
        hashes[concat_ranges(lengths_to_offsets(word_counts + n - 1)[:-1], counts)],
        counts,
    )


def sketch_texts(
    batches: Iterator[pa.Array], n: int, num_bands: int, rows_per_band: int, seed: int
) -> Iterator[pa.Array]:
    """Yield each text's ``shingles`` count and LSH ``buckets``, one hash per MinHash band."""
    permutations = np.random.default_rng(seed).integers(
        0, 2**32, (num_bands, rows_per_band, 2), np.uint32
    )
    for texts in batches:
        for chunk in chunks(texts):
            hashes, counts = shingle_hashes(texts[chunk], n)
            values = (hashes >> 32).astype(np.uint32)
            starts = lengths_to_offsets(counts)[:-1][counts > 0]
            permuted = np.empty_like(values)
            buckets = np.empty((num_bands, len(starts)), dtype=np.uint64)
            for band, bucket in enumerate(buckets):
                bucket[:] = band << 32
                for mask, multiplier in permutations[band]:
                    np.bitwise_xor(values, mask, out=permuted)
                    permuted *= multiplier | 1
                    bucket += np.minimum.reduceat(permuted, starts)
                    bucket *= _HASH_MULTIPLIER
                    bucket ^= bucket >> 32
            offsets = (lengths_to_offsets(counts > 0) * num_bands).astype(np.int32)
            bucket_lists = pa.ListArray.from_arrays(
                offsets, buckets.T.ravel().view(np.int64)
            )
            yield pa.StructArray.from_arrays(
                [counts, bucket_lists], ["shingles", "buckets"]
            )


def verify_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs using exact Jaccard similarity.

    ``resident`` rows are compared with non-resident rows and, in lane 0, with each other. Two texts
    match if they share a bucket and their n-gram similarity is at least ``threshold``. Pairs are
    aggregated within the task: each matched ``node`` is returned with its number of matching
    documents (``links``) and the ``root`` of its connected component in this tile.
    """
    tile = tile.sort_by([("resident", "descending")])
    num_residents = pc.sum(tile["resident"]).as_py()
    buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1)
    is_candidate = np.zeros((num_residents, len(tile)), dtype=bool)
    for band in buckets.T:
        is_candidate |= band[:num_residents, None] == band
    is_candidate[:, :num_residents] &= tile["lane"][0].as_py() == 0
    a, b = np.nonzero(np.triu(is_candidate, 1))

    sizes, overlaps = _count_overlaps(
        *shingle_hashes(tile["text"].combine_chunks(), n), num_residents
    )
    is_similar = overlaps[a, b] / (sizes[a] + sizes[b] - overlaps[a, b]) >= threshold
    a, b = a[is_similar], b[is_similar]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    result = {
        "node": nodes,
        "root": nodes[_find_component_roots(a, b, len(tile))],
        "links": links.astype(np.int64),
    }
    return pa.table(result).filter(links > 0)


def _count_overlaps(
    hashes: np.ndarray, counts: np.ndarray, num_residents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle set sizes and the overlap of the first ``num_residents`` sets with every set."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_ids = np.repeat(np.arange(len(counts)), counts)[order]
    is_new_hash = np.append(True, hashes[1:] != hashes[:-1])
    is_distinct = is_new_hash | np.append(True, text_ids[1:] != text_ids[:-1])
    is_new_hash = is_new_hash[is_distinct]
    text_ids = text_ids[is_distinct]
    sizes = np.bincount(text_ids, minlength=len(counts))

    is_shared = ~(is_new_hash & np.append(is_new_hash[1:], True))
    column_ids = np.cumsum(is_new_hash[is_shared]) - 1
    text_ids = text_ids[is_shared]
    num_columns = column_ids.max(initial=-1) + 1
    width = _MATRIX_CELLS // len(counts)
    overlaps = np.zeros((num_residents, len(counts)))
    for start in range(0, num_columns, width):
        entries = slice(*np.searchsorted(column_ids, [start, start + width]))
        incidence = np.zeros(
            (len(counts), min(width, num_columns - start)), dtype=np.float32
        )
        incidence[text_ids[entries], column_ids[entries] - start] = 1
        overlaps += incidence[:num_residents] @ incidence.T
    return sizes, overlaps


def _find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
