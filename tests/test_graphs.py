"""Check similarity joins, connected components and consensus scores against brute force on edge cases."""

import random
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from adrank.analytics import similarity
from adrank.learning.consensus import consensus_scores, reciprocal_terms
from adrank.models import TOP_PRODUCT
from adrank.operators.components import connected_components
from adrank.queries.learning import CONSENSUS_SCORES_SQL
from adrank.schemas import PRODUCT_KEY
from tests.comparing import assert_matches_sql, assert_rows_equal


def make_catalog_df(given, catalogs):
    rows = [
        (advertiser, str(product))
        for advertiser, products in catalogs.items()
        for product in products
    ]
    return given(product_views=rows).product_views.select(*PRODUCT_KEY)


@pytest.mark.parametrize("min_shared, min_jaccard", [(5, 0.25), (1, 0.1), (2, 0.6)])
def test_candidate_pruning_preserves_all_similar_pairs(
    given, monkeypatch, min_shared, min_jaccard
):
    monkeypatch.setattr(similarity, "BLOCK_SIZE", 7)
    rng = random.Random(3)
    popularity = [1 / rank for rank in range(1, 61)]
    catalogs = {
        f"a{i:03}": set(rng.choices(range(60), popularity, k=rng.randint(1, 60)))
        for i in range(150)
    }
    catalogs |= {"part": set(range(100, 105)), "whole": set(range(100, 120))}
    expected = [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(catalogs.items(), 2)
        if len(left & right) >= min_shared
        and len(left & right) / len(left | right) >= min_jaccard
    ]
    assert expected
    pairs_df = similarity.similar_catalogue_pairs(
        make_catalog_df(given, catalogs), min_shared, min_jaccard
    )
    assert_rows_equal(pairs_df, expected)


def test_products_shared_by_all_advertisers_generate_no_candidates(given):
    catalogs = {
        f"a{n}": [*range(6), *(f"{n}-{i}" for i in range(12))] for n in range(500)
    }
    entries_df = similarity.shared_product_entries(make_catalog_df(given, catalogs))
    assert similarity.candidate_pairs(entries_df, 5, 0.25).isEmpty()


@pytest.mark.parametrize("edges_per_task", [300, 1_000_000])
def test_connected_components_on_chain_star_and_pair_graphs(spark, edges_per_task):
    chain_df = spark.range(3000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    star_df = spark.range(10_001, 15_000).select("id", lit(10_000))
    pair_df = spark.range(20_000, 20_002).select("id", 40_001 - col("id"))
    components_df = connected_components(
        chain_df.union(star_df).union(pair_df), edges_per_task
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), count("*"))
        .drop("component")
    )
    assert_rows_equal(summary_df, [(0, 3001), (10_000, 5000), (20_000, 2)])


@pytest.mark.parametrize("entries_per_block", [1_000, 7])
def test_consensus_scores_match_pairwise_reference_on_long_rankings(
    given, entries_per_block
):
    rng = random.Random(4)
    tables = given(
        stored_top_product=[
            (date(2024, 11, day), "a", f"p{i}", i + rng.randrange(40))
            for day in (1, 2, 3)
            for i in rng.sample(range(300), 250)
        ]
    )
    scores_df = consensus_scores(
        tables.stored(TOP_PRODUCT), entries_per_block=entries_per_block
    )
    assert_matches_sql(scores_df, CONSENSUS_SCORES_SQL, tables.folder)


def make_ranking_rows(**lengths):
    rng = random.Random(5)
    return [
        (date(2024, 11, day), advertiser, f"p{i}", rng.randrange(9))
        for advertiser, length in lengths.items()
        for day in (1, 2, 3)
        for i in rng.sample(range(2 * length), length)
    ]


def test_extra_iterations_add_no_shuffles_for_small_advertisers(given, stages_of):
    rankings_df = given(stored_top_product=make_ranking_rows(a=20, b=3)).stored(
        TOP_PRODUCT
    )
    baseline_stages = stages_of(
        lambda: consensus_scores(rankings_df, iterations=1).collect()
    )
    assert len(
        stages_of(lambda: consensus_scores(rankings_df, iterations=3).collect())
    ) == len(baseline_stages)


def test_consensus_scores_handle_mixed_advertiser_sizes_across_arrow_batches(
    spark, given
):
    tables = given(stored_top_product=make_ranking_rows(a=1, b=12, c=40, d=2, e=1))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        scores_df = consensus_scores(tables.stored(TOP_PRODUCT), entries_per_block=2)
        assert_matches_sql(scores_df, CONSENSUS_SCORES_SQL, tables.folder)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("smallest, largest", [(2, 2), (0.01, 30), (1e-12, 1e9)])
def test_exponential_sum_approximates_reciprocal_with_few_terms(smallest, largest):
    terms = reciprocal_terms(smallest, largest)
    x = np.geomspace(smallest, largest, 1000)
    reciprocal = sum(term["weight"] * np.exp(-term["rate"] * x) for term in terms)
    assert len(terms) < 200 and np.abs(reciprocal * x - 1).max() < 1e-12
