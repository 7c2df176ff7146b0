"""Term extraction and counting. Terms are lowercase words and their prefix stems."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adrank.llm.kernels.words import (
    chunks,
    dictionary_encode_words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

STEM_LENGTHS = (4, 5, 6, 7)


class TermCounts(NamedTuple):
    """Sparse document-term matrix in coordinate format: ``(text, term, count)``.

    ``term`` indexes into ``vocabulary``, and ``words`` holds the word count of each text.
    """

    vocabulary: pa.Array
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    words: np.ndarray


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count the terms in ``vocabulary`` (all terms by default), sorted by text and term index."""
    raw_words = split_words(texts)
    lowercased = pc.utf8_lower(raw_words.distinct.cast(pa.string()))
    words = dictionary_encode_words(
        pc.split_pattern_regex(lowercased, r"[^\pL\pM\pN]+")
    )
    word_ids, terms = _with_stems(words.distinct)
    if vocabulary is None:
        vocabulary = terms.unique()
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    word_ids = word_ids[term_ids >= 0]
    term_ids = term_ids[term_ids >= 0]

    raw_word_ids, term_ids = _compose_term_pairs(
        words.codes, words.starts, word_ids, term_ids, len(words.distinct)
    )
    text_ids, term_ids = _compose_term_pairs(
        raw_words.codes,
        raw_words.starts,
        raw_word_ids,
        term_ids,
        len(raw_words.distinct),
    )
    keys, counts = np.unique(text_ids << 32 | term_ids, return_counts=True)
    text_ids, term_ids = np.divmod(keys, 2**32)
    return TermCounts(
        vocabulary,
        text_ids,
        term_ids.astype(np.int32),
        counts,
        np.diff(raw_words.starts),
    )


def tally_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map ``(text, label)`` to partial document frequencies ``(term, texts, positives)``."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            term_counts = count_terms(batch["text"][chunk])
            is_positive = batch["label"][chunk].to_numpy()[term_counts.text] == 1
            terms = term_counts.vocabulary
            doc_freq = np.bincount(term_counts.term, minlength=len(terms))
            positive_freq = np.bincount(
                term_counts.term[is_positive], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "texts": doc_freq, "positives": positive_freq}
            )


def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each ``text`` into one row per distinct ``term``, appended after the other columns."""
    for batch in batches:
        for chunk in chunks(batch["text"]):
            term_counts = count_terms(batch["text"][chunk])
            rows = batch.drop_columns("text")[chunk].take(term_counts.text)
            yield rows.append_column(
                "term", term_counts.vocabulary.take(term_counts.term)
            )


def term_vectors(
    batches: Iterator[pa.Array], vocabulary: list[str]
) -> Iterator[pa.Array]:
    """Yield a sparse vector per text: ``terms`` (ascending ``vocabulary`` indices) and ``counts``.

    An extra feature at index ``len(vocabulary)`` holds the text's total word count.
    """
    vocabulary_array = pa.array(vocabulary, pa.string())
    for texts in batches:
        for chunk in chunks(texts):
            term_counts = count_terms(texts[chunk], vocabulary_array)
            sizes = np.bincount(term_counts.text, minlength=len(term_counts.words))
            has_words = term_counts.words > 0
            ends = np.cumsum(sizes)[has_words]
            term_ids = np.insert(term_counts.term, ends, len(vocabulary_array))
            counts = np.insert(term_counts.count, ends, term_counts.words[has_words])
            offsets = lengths_to_offsets(sizes + has_words).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (term_ids, counts)
            ]
            yield pa.StructArray.from_arrays(lists, ["terms", "counts"])


def _with_stems(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return ``(word_ids, terms)`` for the words and their prefix stems, which end in a hyphen."""
    lengths = pc.utf8_length(words).to_numpy()
    word_ids, terms = [np.arange(len(words))], [words]
    for length in STEM_LENGTHS:
        word_ids.append(np.flatnonzero(lengths > length))
        stems = pc.utf8_slice_codeunits(words.take(word_ids[-1]), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "-", ""))
    return np.concatenate(word_ids), pa.concat_arrays(terms)


def _compose_term_pairs(
    codes: np.ndarray,
    offsets: np.ndarray,
    item_ids: np.ndarray,
    term_ids: np.ndarray,
    num_items: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Join ``(item_id, term_id)`` pairs to lists of items, returning ``(list_id, term_id)`` pairs.

    List i holds ``codes[offsets[i] : offsets[i + 1]]``, drawn from ``num_items`` distinct items.
    """
    terms_per_item = np.bincount(item_ids, minlength=num_items)
    matched = np.flatnonzero(terms_per_item[codes])
    list_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[matched]
    lengths = terms_per_item[codes[matched]]
    indices = concat_ranges(lengths_to_offsets(terms_per_item)[codes[matched]], lengths)
    return (
        np.repeat(list_ids, lengths),
        term_ids[np.argsort(item_ids, kind="stable")][indices],
    )
