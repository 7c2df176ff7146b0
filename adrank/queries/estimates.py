"""Approximate metrics computed from bounded-size sketches."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import sketches
from adrank.queries.defaults import FIRST_DAY, LAST_DAY
from adrank.session import new_scratch_dir
from adrank.sources.tables import Tables, write_table


def approx_distinct_products(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    period_days: int = 7,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct viewed products per advertiser over a trailing ``period_days`` window.

    This tracks how much of a catalogue gets traffic. Each window merges one stored sketch per
    advertiser and day, so ``products`` has about 1% error, while ``views`` is exact.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir or new_scratch_dir(spark, "sketches")
    since = first - timedelta(days=period_days - 1)
    daily_df = sketches.daily_product_sketches(
        tables.product_views, tables.advertisers, since, last
    )
    stored_df = write_table(daily_df, f"{out_dir}/product_sketches")
    return sketches.trailing_distinct_products(stored_df, first, last, period_days)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view counts for products with over 2% of their advertiser's views.

    This finds heavy hitters without counting the long tail. The error in each count is under 1% of
    ``advertiser_views``, and products just below the threshold may be included.
    """
    tables = Tables(spark, data_dir)
    return sketches.heavy_hitter_products(tables.product_views, tables.advertisers)


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of product CTR across the network.

    A day-over-day shift suggests a change in tracking or traffic rather than in a single campaign.
    All products with impressions are included, even those with no clicks.
    """
    tables = Tables(spark, data_dir)
    return sketches.ctr_quantiles(tables.ads_views, tables.advertisers)


def approx_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the advertiser count and model matches, per week and overall.

    Unlike ``stats``, which joins the full tables, this covers any period from one stored sketch per
    model and day, with about 1% error. The row with a null ``week_start`` covers all dates.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir or new_scratch_dir(spark, "sketches")
    daily_df = sketches.daily_ranking_sketches(tables.rankings)
    return sketches.estimated_stats(
        write_table(daily_df, f"{out_dir}/ranking_sketches")
    )
