from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from adrank.llm.__main__ import main
from adrank.llm.corpus import tokenizer_file
from adrank.llm.kernels.automaton import LongestMatchAutomaton
from adrank.llm.queries import word_piece_counts
from adrank.llm.token_counts import WordPieces, count_tokens
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    dicts,
    edge_case_rows,
    split_words,
)


def greedy_token_count(word, pieces, max_piece_length=16):
    start, count = 0, 0
    while start < len(word):
        allowed = pieces.continuations - {""} if count else pieces.word_starts
        match_ends = [
            end
            for end in range(start, min(start + max_piece_length, len(word)) + 1)
            if word[start:end] in allowed
        ]
        if not match_ends:
            return 0
        start, count = match_ends[-1], count + 1
    return count


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.frozensets(st.text("abc", max_size=6), max_size=12),
    st.frozensets(st.text("abc", max_size=5), max_size=20),
    st.lists(st.text("abc", min_size=1, max_size=14), max_size=20),
    st.booleans(),
)
def test_automaton_matches_greedy_reference(
    word_starts, continuations, words, include_letters
):
    letters = frozenset("abc" if include_letters else "")
    pieces = WordPieces(word_starts | letters, continuations | letters)
    automaton = LongestMatchAutomaton(pieces.word_starts, pieces.continuations)
    assert [automaton.count(word) for word in words] == [
        greedy_token_count(word, pieces) for word in words
    ]


def test_handles_edge_case_rows(odd_documents, no_documents, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "the\nka\nx\nlo\n##x\n##xxx\n##ka\n##lo\n##mi\n##ren\n"
    )
    pieces = WordPieces.from_lines(str(tmp_path / "vocab.txt"))
    result_df = count_tokens(odd_documents, pieces)
    rows = dicts(result_df)
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        counts = [greedy_token_count(word, pieces) for word in split_words(row["text"])]
        expected = (len(counts), sum(counts) + counts.count(0), counts.count(0))
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == expected
    assert_extra_columns_preserved(result_df, rows, "n_words")
    assert not dicts(count_tokens(no_documents, pieces))


def test_query_matches_word_piece_tokenizer(corpus):
    pieces = WordPieces.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    tokens = [
        "?",
        *(f"▁{p}" for p in pieces.word_starts),
        *(f"\0{p}" for p in pieces.continuations),
    ]
    vocabulary = {token: i for i, token in enumerate(tokens)}
    model = WordPiece(vocabulary, unk_token="?", continuing_subword_prefix="\0")
    expected = {
        row["doc_id"]: sum(
            len(model.tokenize(f"▁{word}")) for word in split_words(row["text"])
        )
        for row in dicts(corpus.documents)
    }
    rows = dicts(word_piece_counts(corpus.spark, corpus.folder))
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == expected


def test_query_runs_from_cli(corpus, tmp_path, caplog):
    caplog.set_level("INFO", logger="adrank")
    main(
        [
            "word_piece_counts",
            "--data-dir",
            corpus.folder,
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert (
        corpus.spark.read.parquet(str(tmp_path / "out")).count()
        == corpus.documents.count()
    )


def test_invalid_utf8_counts_as_unknown_word(spark):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.sql("SELECT string(unhex('6120FFFE2061')) AS text")
    counts_df = count_tokens(malformed_df, WordPieces(frozenset("a"), frozenset()))
    assert counts_df.drop("text").first() == (3, 3, 1)
