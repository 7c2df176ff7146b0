"""Approximate aggregations using mergeable, bounded-size sketches.

Daily sketches are meant to be stored once and merged to query any period without the raw rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from adrank.functions.dates import trailing_period_end_dates, week_start
from adrank.functions.rates import total
from adrank.models import MODELS, Rankings
from adrank.operators.counts import ad_counts, with_ctr, filter_has_product
from adrank.operators.events import filter_active, filter_period
from adrank.operators.ranking import union_all, union_rankings
from adrank.schemas import LIST_KEY, PRODUCT_KEY

# Log2 of the sketch sizes, giving standard errors of 0.8% (HyperLogLog) and 0.4% (Theta).
HLL_BITS = 14
THETA_BITS = 16


def daily_product_sketches(
    product_views: DataFrame, advertisers: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute exact ``views`` and a HyperLogLog sketch of ``products`` per advertiser and day."""
    sketches = (
        filter_period(filter_has_product(product_views), start, end)
        .groupBy(*LIST_KEY)
        .agg(
            count("*").alias("views"),
            hll_sketch_agg("product_id", HLL_BITS).alias("products"),
        )
    )
    return filter_active(sketches, advertisers, skewed=False)


def trailing_distinct_products(
    sketches: DataFrame, start: date, end: date, period_days: int = 7
) -> DataFrame:
    """Sum views and estimate distinct products over the trailing period ending on each day."""
    return (
        sketches.withColumn(
            "date",
            explode(trailing_period_end_dates(col("date"), period_days, start, end)),
        )
        .groupBy(*LIST_KEY)
        .agg(
            F.sum("views").alias("views"),
            hll_sketch_estimate(hll_union_agg("products")).alias("products"),
        )
    )


def heavy_hitter_products(
    product_views: DataFrame, advertisers: DataFrame, share: float = 0.02
) -> DataFrame:
    """Return every product above ``share`` of its advertiser's views, and none below half of that.

    Each task keeps one frequent-items sketch per advertiser, regardless of catalogue size.
    The sketch overcounts by less than a quarter of ``share``, and never undercounts.
    """
    max_reported = int(2 / share)
    max_tracked = int(20 / share)
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(max_reported), lit(max_tracked)
    )
    sketches = (
        filter_period(filter_has_product(product_views))
        .groupBy("advertiser_id")
        .agg(top_products.alias("leaders"), count("*").alias("advertiser_views"))
    )
    return (
        filter_active(sketches, advertisers, skewed=False)
        .select(
            "advertiser_id",
            inline("leaders").alias("product_id", "estimated_views"),
            "advertiser_views",
        )
        .filter(col("estimated_views") >= 0.75 * share * col("advertiser_views"))
    )


def ctr_quantiles(
    ads_views: DataFrame,
    advertisers: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate daily CTR percentiles of products with impressions, within 0.01% rank error."""
    quantiles = percentile_approx("ctr", [pct / 100 for pct in percentiles], 10_000)
    product_ctrs = with_ctr(ad_counts(ads_views)).filter(col("impression") > 0)
    return (
        filter_active(product_ctrs, advertisers)
        .groupBy("date")
        .agg(count("*").alias("products"), quantiles.alias("ctr"))
        .withColumn("pct", lit(list(percentiles)))
        .select("date", "products", inline(arrays_zip("pct", "ctr")))
        .select("date", "pct", "products", "ctr")
    )


def daily_ranking_sketches(rankings: Rankings) -> DataFrame:
    """Compute exact row counts and Theta sketches of advertisers and keys per model and day."""
    return (
        union_rankings(rankings)
        .groupBy("model", "date")
        .agg(
            count("*").alias("stored_rows"),
            theta_sketch_agg(xxhash64("advertiser_id"), THETA_BITS).alias(
                "advertisers"
            ),
            theta_sketch_agg(xxhash64(*PRODUCT_KEY), THETA_BITS).alias("keys"),
        )
    )


def estimated_stats(sketches: DataFrame) -> DataFrame:
    """Estimate distinct advertisers and model matches per week and overall (null ``week_start``).

    Keys only match within a day, so intersections are estimated per day and then summed.
    """
    shared_keys = theta_sketch_estimate(theta_intersection_agg("keys"))
    advertiser_sketch = theta_union_agg("advertisers", THETA_BITS)
    daily_stats = sketches.groupBy("date").agg(
        F.sum("stored_rows").alias("stored_rows"),
        advertiser_sketch.alias("advertisers"),
        when(count("*") == len(MODELS), shared_keys).alias("matches"),
    )
    aggregates = [
        total("stored_rows").alias("stored_rows"),
        theta_sketch_estimate(advertiser_sketch).alias("total_advertisers"),
        total("matches").alias("model_matches"),
    ]
    weekly_stats = daily_stats.groupBy(week_start("date").alias("week_start")).agg(
        *aggregates
    )
    return union_all(weekly_stats, daily_stats.agg(*aggregates))
