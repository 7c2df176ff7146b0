import random
from collections import Counter

from adrank.llm.quality import QualityRule, evaluate_quality, keep_good_documents
from adrank.llm.queries import QUALITY_VERDICTS_SQL, quality_verdicts
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    dicts,
    documents,
    get_physical_plan,
    generate_text,
    split_words,
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference_on_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "é#\t", "\n", "\r\n", " ", "😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    for row in dicts(
        evaluate_quality(
            documents(spark, list(enumerate([*texts, "w " * 6, "w " * 5])))
        )
    ):
        assert row.items() >= reference_metrics(row["text"]).items()


def test_handles_edge_case_rows(odd_documents, no_documents):
    result_df = evaluate_quality(odd_documents)
    rows = dicts(result_df)
    assert all(row.items() >= reference_metrics(row["text"]).items() for row in rows)
    assert [row["doc_id"] for row in rows if row["kept"]] == [1, 2, 6, 8, 8, None, -11]
    assert_extra_columns_preserved(result_df, rows, "kept", "n_words")
    filtered_df = keep_good_documents(odd_documents)
    assert (filtered_df.columns, filtered_df.count()) == (odd_documents.columns, 7)
    assert evaluate_quality(no_documents).count() == 0


def test_each_rule_flags_violations_and_boundary_values_pass(spark):
    words = generate_text(0, 100).split()
    texts = {
        (): " ".join(words[:10]),
        ("too_short",): " ".join(words[:9]),
        ("repeated_phrases",): " ".join(words[:44] + words[:5]),
        ("word_length",): " ".join(word * 5 for word in words[:20]),
        ("symbols",): " | ".join(words[:20]),
        ("exclamations",): "!! ".join(words[:20]),
        ("few_stop_words",): " ".join(
            word for word in generate_text(0, 200).split() if len(word) > 3
        ),
        ("repeated_lines",): "".join(
            f"{word} {i}\nyes\nno\n" for i, word in enumerate(words[:9])
        ),
        ("short_lines",): "\n".join(words),
    }
    boundary_text = " ".join(words[:45] + words[:5])
    rows = dicts(
        evaluate_quality(
            documents(spark, list(enumerate([*texts.values(), boundary_text])))
        )
    )
    assert [tuple(row["failed_rules"]) for row in rows] == [*texts, ()]


def test_accepts_custom_rules(spark):
    df = documents(spark, [(1, "one two"), (2, "one two three")])
    assert (
        keep_good_documents(df, [QualityRule("long", "n_words", at_most=2)])
        .first()
        .doc_id
        == 1
    )
    assert keep_good_documents(df, []).count() == 2


def test_query_is_projection_only_and_matches_sql_and_labels(corpus):
    verdicts_df = quality_verdicts(corpus.spark, corpus.folder)
    assert not any(
        node in get_physical_plan(verdicts_df)
        for node in ("Exchange", "Python", "Generate")
    )
    assert_matches_sql(verdicts_df, QUALITY_VERDICTS_SQL, corpus.folder)
    confusion_matrix = Counter(
        (r["quality"], r["kept"])
        for r in dicts(verdicts_df.join(corpus.labels, "doc_id"))
    )
    assert confusion_matrix[1, True] > 15 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 15 * confusion_matrix[0, True]
