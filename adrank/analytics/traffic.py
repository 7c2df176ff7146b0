"""Ad network traffic reports: totals, top products, trends and anomalies."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
)

from adrank.functions.dates import preceding_days_window, week_start
from adrank.operators.counts import (
    CTR_EVENT_TYPES,
    TRAFFIC_COLUMNS,
    count_traffic,
    is_ctr_event,
    pivot_event_counts,
    view_counts,
    with_ctr,
)
from adrank.operators.events import Logs, filter_active, filter_period
from adrank.operators.ranking import ranking_order, top_k
from adrank.schemas import KEY, LIST_KEY, PRODUCT_KEY

DAYS_PER_WEEK = 7

# Aggregation levels of the (week, advertiser) cube, indexed by Spark's grouping id.
GRAINS = ["week_advertiser", "week", "advertiser", "total"]


def traffic_cube(logs: Logs) -> DataFrame:
    """Count clicks, impressions, views and distinct products in a (week, advertiser) cube."""
    weekly = count_traffic(
        filter_period(logs.ads_views.filter(is_ctr_event())),
        filter_period(logs.product_views),
        by=[week_start("date").alias("week_start"), *PRODUCT_KEY],
    )
    cube = (
        filter_active(weekly, logs.advertisers)
        .cube("week_start", "advertiser_id")
        .agg(
            lit(GRAINS)[grouping_id()].alias("grain"),
            *(F.sum(name).alias(name) for name in TRAFFIC_COLUMNS),
            count_distinct("product_id").alias("products"),
        )
    )
    return with_ctr(cube).select(
        "grain",
        "week_start",
        "advertiser_id",
        *CTR_EVENT_TYPES,
        "ctr",
        "views",
        "products",
    )


def network_top_products(
    product_views: DataFrame, advertisers: DataFrame, k: int = 100
) -> DataFrame:
    """Return each day's most viewed products network-wide, with the top advertiser for each."""
    top_advertiser = min_by("advertiser_id", struct(-col("views"), "advertiser_id"))
    products = (
        filter_active(view_counts(product_views), advertisers)
        .groupBy("date", "product_id")
        .agg(
            F.sum("views").alias("views"),
            count("*").alias("advertiser_count"),
            top_advertiser.alias("top_advertiser"),
        )
    )
    return top_k(products, ["date"], ranking_order("views"), k)


def trending_products(
    product_views: DataFrame,
    advertisers: DataFrame,
    start: date,
    end: date,
    min_views: int = 4,
    min_lift: float = 3,
) -> DataFrame:
    """Find products with daily views well above the prior week's mean, using add-one smoothing."""
    prior_views = coalesce(
        F.sum("views").over(preceding_days_window(PRODUCT_KEY, DAYS_PER_WEEK)), lit(0)
    )
    trending = (
        view_counts(product_views, last=end)
        .select(
            *KEY,
            "views",
            prior_views.alias("prior_views"),
            (DAYS_PER_WEEK * (col("views") + 1) / (prior_views + DAYS_PER_WEEK)).alias(
                "lift"
            ),
            (count("*").over(preceding_days_window(PRODUCT_KEY)) == 0).alias("is_new"),
        )
        .filter(col("date") >= start)
        .filter((col("views") >= min_views) & (col("lift") >= min_lift))
    )
    return filter_active(trending, advertisers)


def ctr_anomalies(
    ads_views: DataFrame, advertisers: DataFrame, max_z: float = 4
) -> DataFrame:
    """Find advertiser-days whose clicks deviate strongly from what the prior week's CTR predicts.

    Clicks are modelled as Poisson counts. Days with less than one expected click are excluded.
    """
    counts = pivot_event_counts(
        filter_period(ads_views.filter(is_ctr_event())), LIST_KEY
    )
    daily = filter_active(counts, advertisers, skewed=False)
    prior_week = preceding_days_window(["advertiser_id"], DAYS_PER_WEEK)
    baseline_ctr = try_divide(
        *(F.sum(name).over(prior_week) for name in ("click", "impression"))
    )
    expected_clicks = col("impression") * baseline_ctr
    z_score = try_divide(col("click") - expected_clicks, sqrt(expected_clicks))
    return daily.withColumns(
        {"expected_click": F.round(expected_clicks, 6), "z_score": F.round(z_score, 6)}
    ).filter((col("expected_click") >= 1) & (F.abs("z_score") > max_z))
