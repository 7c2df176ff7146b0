import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adrank.llm.corpus import tokenizer_file
from adrank.llm.kernels.bins import lower_bound
from adrank.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from adrank.llm.queries import packed_sequences
from tests.llm.corpora import dicts, edge_case_rows, with_conflicting_columns


def min_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = {(*loads, first)} | {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(min_bin_count(rest, capacity, placement) for placement in placements)


def expected_pieces(texts, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in texts:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=7), st.integers(24, 31))
def test_lower_bound_never_exceeds_optimal_bin_count(lengths, capacity):
    bound = lower_bound(np.array(lengths), capacity)
    assert -(-sum(lengths) // capacity) <= bound <= min_bin_count(lengths, capacity)


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.array([34] * 30), 100) == 15
    assert lower_bound(np.array([80] * 10 + [21] * 4), 100) == 11


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_round_trip_through_packing(odd_documents, name):
    packed_df = pack_pieces(
        tokenize_pieces(odd_documents, tokenizer_file(name), 1, 512), 512
    )
    rows = dicts(packed_df)
    count_valid_sequences(rows, 512)
    sequences = {
        row["sequence_id"]: row["ids"] for row in dicts(assemble_sequences(packed_df))
    }
    actual = Counter(
        (r["doc_id"], r["piece"], r["start"], r["length"])
        + (
            sequences[r["sequence_id"]][
                4 * r["offset"] : 4 * (r["offset"] + r["length"])
            ],
        )
        for r in rows
    )
    assert actual == Counter(
        expected_pieces((row[:2] for row in edge_case_rows()), name, 512)
    )


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(0)
    lengths = [(rng.randint(15, 60),) for _ in range(1500)]
    pieces = with_conflicting_columns(spark.createDataFrame(lengths, "length long"))
    baseline = dicts(pack_pieces(pieces, 100, pieces_per_partition=60, exchanges=0))
    result = pack_pieces(pieces, 100, pieces_per_partition=60)
    exchanged = dicts(result)
    assert sorted((row["length"],) for row in exchanged) == sorted(lengths)
    assert count_valid_sequences(exchanged, 100) < count_valid_sequences(baseline, 100)
    assert sum(row["certified"] for row in exchanged) > sum(
        row["certified"] for row in baseline
    )
    assert all(row["key"] == row["row"] == "mine" for row in exchanged)


def test_handles_empty_input_and_rejects_oversized_pieces(spark, no_documents):
    pieces = tokenize_pieces(no_documents, tokenizer_file("word_bpe_49k.json"), 1, 8)
    assert not dicts(pack_pieces(pieces, 8))
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_pieces(spark.createDataFrame([(9,)], "length long"), 8)


def test_query_packs_all_tokens_with_little_padding(corpus):
    rows = dicts(packed_sequences(corpus.spark, corpus.folder))
    texts = [(row["doc_id"], row["text"]) for row in dicts(corpus.documents)]
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in expected_pieces(texts, "word_bpe_49k.json", 4096)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    assert (
        count_valid_sequences(rows, 4096)
        <= sum(row["length"] for row in rows) / 4096 + 2
    )
