import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from adrank.llm.mixing import mix_sources, explode_copies
from adrank.llm.queries import source_mixture, training_mix
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    dicts,
    edge_case_rows,
    split_words,
)


def capped_targets(sizes, weights, budget_ratio, cap):
    targets, budget = {}, budget_ratio * sum(sizes.values())
    while True:
        uncapped = {
            source: weights[source] for source in sizes if source not in targets
        }
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: cap * sizes[source]
            for source in uncapped
            if shares[source] > cap * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        budget -= sum(capped.values())


def assert_balanced(rows, weights=None, budget_ratio=1.5, cap=2):
    """Assert that each source is sampled close to its target and return the relative errors."""
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = weights or {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    targets = capped_targets(sizes, weights, budget_ratio, cap)
    relative_errors = []
    for source, group in rows_by_source.items():
        assert all(row["source_size"] == sizes[source] for row in group)
        assert all(row["target"] == pytest.approx(targets[source]) for row in group)
        assert all(
            math.floor(r["rate"]) <= r["copies"] <= math.ceil(r["rate"]) <= cap
            for r in group
        )
        expected_size = sum(row["size"] * row["rate"] for row in group)
        assert expected_size == pytest.approx(targets[source], abs=2e-6 * sizes[source])
        error = abs(sum(row["size"] * row["copies"] for row in group) - targets[source])
        assert error <= max(row["size"] for row in group) / 2 + 1e-6
        relative_errors.append(error / max(targets[source], 1))
    return relative_errors


def test_rates_follow_exponential_tilt_and_rounding_is_partition_independent(spark):
    rng = random.Random(0)
    sources = ["hot"] * 4 + [
        "rare",
        "up",
        "up",
        "up",
        "down",
        "down",
        None,
        "unweighted",
    ]
    rows = [
        (i, rng.choice(sources), 7 if i % 3 else int(rng.lognormvariate(4, 1.5)))
        for i in range(4000)
    ]
    sizes_df = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    weights = {"hot": 2.0, "rare": 9.0, "up": 6.0, "down": 0.1, None: 1.0}
    weights_df = spark.createDataFrame(
        list(weights.items()), "source string, weight double"
    )
    mixed_df = mix_sources(sizes_df, weights_df, 1.1, 3, col("tokens"))
    result = dicts(mixed_df)
    assert max(assert_balanced(result, weights | {"unweighted": 0}, 1.1, 3)) < 0.005

    for source in ("hot", "up", "down"):
        unclipped_rows = [
            row
            for row in result
            if row["source"] == source and row["size"] and 1e-99 < row["rate"] < 3
        ]
        tilts = [math.log(row["rate"]) / row["size"] for row in unclipped_rows]
        assert min(tilts) == pytest.approx(max(tilts))
    repartitioned_df = explode_copies(
        mix_sources(sizes_df.repartition(3), weights_df, 1.1, 3, col("tokens"))
    )
    expected = sorted(row["doc_id"] for row in result for _ in range(row["copies"]))
    assert sorted(row["doc_id"] for row in dicts(repartitioned_df)) == expected


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents, no_broadcast):
    result = training_mix(odd_documents)
    rows = dicts(result)
    assert len(rows) == len(edge_case_rows())
    assert all(row["size"] == len(split_words(row["text"])) for row in rows)
    assert all(row["copies"] == 1 for row in rows if not row["size"])
    assert_balanced(rows)
    assert_extra_columns_preserved(result, rows, "size", "target", "copies")
    assert training_mix(no_documents).count() == 0


def test_query_meets_source_targets_within_tolerance(corpus):
    rows = dicts(source_mixture(corpus.spark, corpus.folder))
    assert len(rows) == corpus.documents.count()
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert max(assert_balanced(rows)) < 0.01
