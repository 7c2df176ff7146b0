"""Dictionary encoding of text batches, so each distinct word is processed once per batch."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4_000_000
WORD_CACHE_SIZE = 600_000


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text i consists of ``distinct[codes[starts[i] : starts[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.starts])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def chunks(texts: pa.Array) -> Iterator[slice]:
    """Group whole texts into slices of about ``CHUNK_BYTES`` to bound a task's working memory."""
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Texts must not be null."""
    return dictionary_encode_words(pc.ascii_split_whitespace(texts))


def dictionary_encode_words(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode lists of words, dropping empty strings."""
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    starts = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    if not is_nonempty.all():
        words = words.filter(is_nonempty)
        starts = lengths_to_offsets(is_nonempty)[starts]
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), starts)


def remembering(compute: Callable[[list[str]], list]) -> Callable[[pa.Array], list]:
    """Memoize ``compute`` per distinct word.

    The cache stops growing once full and never evicts, since common words tend to appear first.
    """
    cache = {}

    def lookup(distinct: pa.Array) -> list:
        words = distinct.to_numpy(zero_copy_only=False).tolist()
        values = list(map(cache.get, words))
        missing_indices = [i for i, value in enumerate(values) if value is None]
        missing_words = [words[i] for i in missing_indices]
        computed = compute(missing_words) if missing_words else []
        for i, value in zip(missing_indices, computed):
            values[i] = value
        if len(cache) < WORD_CACHE_SIZE:
            cache.update(zip(missing_words, computed))
        return values

    return lookup
