"""Ranking models: each advertiser's top products per day, by click-through rate and by views.

``date`` is part of every key, so a single day and a date range use the same query plan.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    when,
)

from adrank.functions.dates import date_array
from adrank.models import LIST_SIZE, TOP_CTR, TOP_PRODUCT, Model, Rankings
from adrank.operators.counts import (
    count_views,
    pivot_event_counts,
    filter_product_ad_events,
    with_ctr,
    filter_has_product,
)
from adrank.operators.events import distinct_advertisers, filter_active, filter_days
from adrank.schemas import LIST_KEY


def ranking_order(*score_cols: str) -> list[Column]:
    """Return the ranking sort order: scores descending, nulls last, then product ID ascending."""
    return [*(desc_nulls_last(name) for name in score_cols), asc("product_id")]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Filtering directly on the row number lets Spark limit each group to ``k`` rows per task before
    the shuffle, so no task receives an entire large group. For ``k`` above 1000, raise
    ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimization.
    """
    if k < 1:
        raise ValueError(f"a list needs room for at least one product, not {k}")
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def filter_positive_ctr(scores: DataFrame) -> DataFrame:
    """Keep products with both a click and an impression; only these can be recommended."""
    return scores.filter(col("ctr") > 0)


def top_k_by_ctr(counts: DataFrame, k: int = LIST_SIZE) -> DataFrame:
    """Return each list's top ``k`` products by positive CTR, with no minimum sample size."""
    scores = filter_positive_ctr(with_ctr(filter_has_product(counts)))
    return top_k(scores, LIST_KEY, ranking_order("ctr"), k)


def top_k_by_views(counts: DataFrame, k: int = LIST_SIZE) -> DataFrame:
    """Return each list's top ``k`` products by views. A null ``product_id`` ranks last."""
    return top_k(
        counts, LIST_KEY, [col("product_id").isNull(), *ranking_order("views")], k
    )


def build_expected_lists(advertisers: DataFrame, days: Collection[date]) -> DataFrame:
    """Return one row per active advertiser for each date in ``days``."""
    date_col = explode(date_array(days)).alias("date")
    return distinct_advertisers(advertisers).select(date_col, "advertiser_id")


def placeholder_rows(lists: DataFrame, model: Model) -> DataFrame:
    """Build a placeholder row, meaning "no recommendations", for each of ``lists``."""
    placeholder_cols = [
        lit(value).cast(model.schema[name].dataType).alias(name)
        for name, value in model.placeholder.items()
    ]
    return lists.select(*LIST_KEY, *placeholder_cols)


def fill_missing_ctr(ranked: DataFrame, expected_lists: DataFrame) -> DataFrame:
    """Return ranked products for ``expected_lists`` only, with a placeholder for empty lists."""
    filled = expected_lists.join(ranked, list(LIST_KEY), "left").fillna(
        TOP_CTR.placeholder
    )
    return filled.select(*TOP_CTR.columns)


def fill_missing_product(ranked: DataFrame) -> DataFrame:
    """Drop rows with a null ``product_id``, leaving a placeholder if the list would be empty."""
    filtered = ranked.filter(col("product_id").isNotNull() | (col("rank") == 1))
    views = when(col("product_id").isNotNull(), col("views"))
    filled = filtered.withColumn("views", views).fillna(TOP_PRODUCT.placeholder)
    return filled.select(*TOP_PRODUCT.columns)


def top_ctr(
    ads_views: DataFrame,
    advertisers: DataFrame,
    days: Collection[date],
    k: int = LIST_SIZE,
) -> DataFrame:
    """Compute the ``TOP_CTR`` ranking. Every active advertiser gets a list for every day."""
    ranked = top_k_by_ctr(
        pivot_event_counts(filter_days(filter_product_ad_events(ads_views), days)), k
    )
    return fill_missing_ctr(ranked, build_expected_lists(advertisers, days))


def top_product(
    product_views: DataFrame,
    advertisers: DataFrame,
    days: Collection[date],
    k: int = LIST_SIZE,
) -> DataFrame:
    """Compute the ``TOP_PRODUCT`` ranking. Active advertisers get lists only on days with views."""
    ranked = top_k_by_views(count_views(filter_days(product_views, days)), k)
    return filter_active(fill_missing_product(ranked), advertisers, skewed=False)


def rank_log(
    model: Model,
    log: DataFrame,
    advertisers: DataFrame,
    days: Collection[date],
    k: int = LIST_SIZE,
) -> DataFrame:
    """Compute a model's ranking from its raw or staged event log."""
    return {TOP_CTR: top_ctr, TOP_PRODUCT: top_product}[model](
        log, advertisers, days, k
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_rankings(rankings: Rankings) -> DataFrame:
    """Union the rankings and add a ``model`` column. Metrics from other models are null."""
    return union_all(
        *(
            df.select(lit(model.name).alias("model"), "*")
            for model, df in rankings.items()
        )
    )
