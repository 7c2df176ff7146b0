"""Tokenize texts and split the token ids into pieces of bounded length."""

import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, compress, pairwise
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adrank.llm.kernels.words import (
    chunks,
    lengths_to_offsets,
    concat_ranges,
    remembering,
    split_words,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 2_000
_LETTERS = string.ascii_letters + "ßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿ"
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = " It's  one,\ttwo .\r\n3 4 " + " ".join(
    word + mark for word in (string.ascii_letters, _LETTERS) for mark in _PUNCTUATION
)

# Returns the concatenated token ids of all texts and the token count of each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def cut_pieces(
    definition: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Maps batches of ``(doc_id, text)`` to batches of ``(doc_id, piece, start, length, ids)``.
    """
    encode = _select_encoder(Tokenizer.from_str(definition))
    for batch in batches:
        for chunk in chunks(batch["text"]):
            ids, token_counts = encode(batch["text"][chunk])
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            token_counts = token_counts + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            byte_offsets = (
                lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(piece_lengths), buffers
                    ),
                }
            )


def _select_encoder(tokenizer: Tokenizer) -> Encoder:
    """Return the cheapest encoder whose ids match a direct tokenizer call on the probe text.

    If the tokenizer discards whitespace, each distinct word is encoded once. If it is also
    case-insensitive and splits off punctuation, variants of a word share one encoding.
    Other tokenizers fall back to one call per text.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    candidates = (
        _make_word_encoder(
            _normalize_words,
            partial(_encode_normalized, tokenizer, Tokenizer(tokenizer.model)),
        ),
        _make_word_encoder(lambda words: words, partial(_encode_words, tokenizer)),
    )
    probe = pa.array([_PROBE_TEXT])
    matching = (
        encoder
        for encoder in candidates
        if np.array_equal(encoder(probe)[0], encode_texts(probe)[0])
    )
    return next(matching, encode_texts)


def _make_word_encoder(
    normalize: Callable[[pa.Array], pa.Array],
    encode: Callable[[list[str]], list[bytes]],
) -> Encoder:
    """Build an encoder that assembles each text's ids from cached encodings of word parts.

    Each distinct word is passed through ``normalize`` and then split on whitespace into parts.
    """

    @remembering
    def encode_parts(parts: list[str]) -> list[bytes]:
        starts = range(0, len(parts), _WORDS_PER_CALL)
        return list(
            chain.from_iterable(
                encode(parts[start : start + _WORDS_PER_CALL]) for start in starts
            )
        )

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        parts = split_words(normalize(words.distinct))
        packed_ids = encode_parts(parts.distinct)
        ids = np.frombuffer(b"".join(packed_ids), ID_TYPE)
        token_counts = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // ID_TYPE.itemsize
        )
        for level in (parts, words):
            indices = concat_ranges(
                lengths_to_offsets(token_counts)[level.codes], token_counts[level.codes]
            )
            ids = ids[indices]
            token_counts = level.totals(token_counts)
        return ids, token_counts

    return encode_texts


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and insert a space before a trailing punctuation mark.

    Only words made of ``_LETTERS`` with at most one trailing mark are changed.
    """
    is_normalizable = pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
    )
    normalized = pc.ascii_lower(words)
    for mark in _PUNCTUATION:
        normalized = pc.replace_substring(normalized, mark, f" {mark}")
    return pc.if_else(is_normalizable, normalized, words)


def _encode_normalized(
    tokenizer: Tokenizer, model_alone: Tokenizer, words: list[str]
) -> list[bytes]:
    """Encode words, skipping unneeded normalization and pre-tokenization for those with only a-z."""
    fast_path_mask = [
        word.isascii() and word.isalpha() and word.islower() for word in words
    ]
    fast_path_ids = iter(
        _encode_words(model_alone, list(compress(words, fast_path_mask)))
    )
    slow_path_ids = iter(
        _encode_words(tokenizer, list(compress(words, map(not_, fast_path_mask))))
    )
    return [
        next(fast_path_ids if use_fast_path else slow_path_ids)
        for use_fast_path in fast_path_mask
    ]


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    packed_ids = np.array(encoding.ids, ID_TYPE).tobytes()
    byte_offsets = (
        np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)) * ID_TYPE.itemsize
    )
    return [packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())]
