"""Tests for toxicity scoring. All insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from adrank.llm.kernels.block_max import BlockMaxIndex
from adrank.llm.kernels.terms import count_terms
from adrank.llm.queries import toxicity_scores
from adrank.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    dicts,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)

INSULTS = ["zorp", "quxling", "wibbet", "jynx", "fozz"]
LABELS_SCHEMA = "doc_id long, toxic int"


def test_counts_lowercase_words_and_stems():
    result = count_terms(pa.array(["Éclair,éclair! a", "", "?!", "éclat"]))
    terms = result.vocabulary.take(result.term).to_pylist()
    assert set(zip(result.text, terms, result.count)) == {
        *((0, term, 2) for term in ("éclair", "écla-", "éclai-")),
        (0, "a", 1),
        (3, "éclat", 1),
        (3, "écla-", 1),
    }


def test_block_max_pruning_returns_exact_nearest_neighbors():
    rng = np.random.default_rng(0)
    counts = rng.poisson(1.5 / np.arange(1, 31), (3_000, 30))
    idf = rng.uniform(1, 5, 30)
    vectors = [{"terms": np.flatnonzero(row), "counts": row[row > 0]} for row in counts]
    index = BlockMaxIndex(
        pa.array(range(3_000)), np.zeros(3_000), pa.array(vectors), idf
    )
    tfidf = (counts > 0) * (1 + np.log(counts.clip(1))) * idf
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True).clip(1e-9)
    for query in tfidf[tfidf.any(axis=1)][:200]:
        cosines = (tfidf @ query).round(12)
        expected = np.argsort(-cosines, kind="stable")[:10]
        neighbors, neighbor_cosines = index.nearest(
            np.flatnonzero(query), query[query > 0], 10
        )
        assert list(neighbors) == list(expected)
        assert neighbor_cosines == pytest.approx(cosines[expected])


def test_classifies_unlabelled_texts_by_insults_despite_toxic_near_duplicates(spark):
    rng = random.Random(0)
    is_toxic = {doc_id: doc_id % 5 == 0 or 300 <= doc_id < 400 for doc_id in range(600)}

    def make_text(doc_id):
        body = generate_text(0 if 300 <= doc_id < 400 else doc_id)
        return (
            f"{body} {', '.join(rng.choices(INSULTS, k=3)).upper()}!"
            if is_toxic[doc_id]
            else body
        )

    corpus_df = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in is_toxic]
    ).repartition(3)
    train_labels = [(doc_id, int(is_toxic[doc_id])) for doc_id in range(400)]
    labels_df = spark.createDataFrame(
        [*train_labels, (0, 0), (401, None), (None, 1), (9999, 1)], LABELS_SCHEMA
    )
    model = fit_toxicity(corpus_df, labels_df)
    rows = dicts(score_toxicity(corpus_df.filter("doc_id >= 400"), model))
    assert sum(
        (row["score"] >= 0.5) == is_toxic[row["doc_id"]] for row in rows
    ) >= 0.95 * len(rows)
    for row in rows:
        ids, cosines = row["evidence_ids"], row["evidence_cosines"]
        assert (
            len(ids) == 10
            and max(ids) < 400
            and cosines == sorted(cosines, reverse=True)
        )
        assert is_toxic[ids[0]] or not is_toxic[row["doc_id"]]
        vote = np.average(
            [is_toxic[i] for i in ids], weights=1 / (1.05 - np.array(cosines))
        )
        odds = np.exp(model.slope * vote + model.intercept)
        assert row["score"] == pytest.approx(odds / (1 + odds))


def test_learns_insult_that_only_cooccurs_with_stronger_predictors(spark):
    def make_text(doc_id):
        insults = "quxlingest fozz" if doc_id % 10 == 0 else "quxlingest"
        return (
            f"{generate_text(doc_id)} {insults}"
            if doc_id % 5 == 0
            else generate_text(doc_id)
        )

    corpus_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(200)])
    labels_df = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(200)], LABELS_SCHEMA
    )
    model = fit_toxicity(corpus_df, labels_df)
    assert model.index.idf[model.vocabulary.index("fozz")] > 0
    [row] = dicts(score_toxicity(documents(spark, [(200, "fozz, you fozz")]), model))
    assert row["score"] >= 0.5


def test_near_duplicates_contribute_each_term_once(spark):
    clean_texts = [generate_text(seed) for seed in range(1, 61)]
    near_duplicates = [
        f"{generate_text(0, 200)} teapot {suffix}"
        for suffix in ("one", "one", "two", "three", "jynx")
    ]
    texts = [*clean_texts, *near_duplicates, "you jynx", "what a zorp", "zorp off"]
    labels_df = spark.createDataFrame(
        [(i, int(i >= len(clean_texts))) for i in range(len(texts))], LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, list(enumerate(texts))).repartition(3), labels_df
    )
    assert {"teapot", "jynx", "zorp"} & set(model.vocabulary) == {"jynx", "zorp"}


def test_handles_edge_case_rows(spark, odd_documents, no_documents):
    labels_df = spark.createDataFrame(
        [(1, 0), (3, 1), (4, 0), (6, 0), (8, 0)], LABELS_SCHEMA
    )
    result_df = score_toxicity(odd_documents, fit_toxicity(odd_documents, labels_df))
    rows = dicts(result_df)
    assert len(rows) == len(edge_case_rows())
    assert all(0 < row["score"] < 0.5 for row in rows)
    for row in rows:
        assert set(row["evidence_ids"]) == (
            {1, 6, 8} if split_words(row["text"]) else set()
        )
    assert_extra_columns_preserved(result_df, rows, "score")

    empty_model = fit_toxicity(no_documents, labels_df.limit(0))
    assert {
        row["score"] for row in dicts(score_toxicity(odd_documents, empty_model))
    } == {0.5}
    assert not dicts(score_toxicity(no_documents, empty_model))


def test_query_is_accurate_and_calibrated_on_held_out_labels(corpus):
    scores_df = toxicity_scores(corpus.spark, corpus.folder)
    rows = dicts(scores_df.join(corpus.labels, "doc_id", "left"))
    assert len(rows) == corpus.documents.count()
    held_out_rows = [
        row for row in rows if row["held_out"] and row["toxic"] is not None
    ]
    true_positives = sum(row["predicted"] and row["toxic"] for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row["predicted"] for row in held_out_rows)
    assert true_positives >= 0.6 * sum(row["toxic"] for row in held_out_rows)
    assert np.mean([(row["score"] - row["toxic"]) ** 2 for row in held_out_rows]) < 0.05
