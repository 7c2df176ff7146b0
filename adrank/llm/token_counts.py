"""Greedy longest-match WordPiece token counts, for budgeting without generating token ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from adrank.llm.columns import text_or_empty, with_struct_fields
from adrank.llm.kernels.automaton import LongestMatchAutomaton, count_pieces


@dataclass(frozen=True)
class WordPieces:
    """A subword vocabulary, split into word-initial and continuation pieces.

    An empty string in ``word_starts`` represents a standalone start-of-word token.
    """

    word_starts: frozenset[str]
    continuations: frozenset[str]

    @classmethod
    def from_lines(cls, path: str, prefix: str = "##") -> WordPieces:
        """Load a vocabulary file with one piece per line. Continuations start with ``prefix``."""
        pieces = set(Path(path).read_text(encoding="utf-8").split("\n")) - {""}
        prefixed = {piece for piece in pieces if piece.startswith(prefix)}
        return cls(
            frozenset(pieces - prefixed),
            frozenset(piece[len(prefix) :] for piece in prefixed),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> WordPieces:
        """Load the text pieces of a SentencePiece model, which marks word starts with U+2581."""
        model = SentencePieceProcessor(model_file=path)
        pieces = {
            model.id_to_piece(i)
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        prefixed = {piece for piece in pieces if piece.startswith("▁")}
        return cls(
            frozenset(piece[1:] for piece in prefixed), frozenset(pieces - prefixed)
        )


def count_tokens(documents: DataFrame, vocab: WordPieces) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text, without a shuffle.

    Words are delimited by ASCII whitespace and tokenized by greedy longest match. A word that cannot
    be fully tokenized is unknown and counts as one token. Runtime is linear in the text length, so
    there is no limit on word length.

    Null or empty text yields zero counts. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Other columns pass through; any that share an
    output column's name are overwritten.
    """
    automaton = LongestMatchAutomaton(vocab.word_starts, vocab.continuations)

    @arrow_udf("n_words long, n_tokens long, n_unknown long")
    def piece_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return count_pieces(automaton, batches)

    return with_struct_fields(documents, piece_counts(text_or_empty("text")))
