"""Audit the input logs for dropped rows, unranked traffic and late-arriving events."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, lit, when

from adrank.functions.dates import is_valid_event_date, parse_event_date
from adrank.functions.text import normalize_id, is_blank
from adrank.models import MODELS, TOP_CTR
from adrank.operators.counts import CTR_EVENT_TYPES, ad_counts, sum_by, is_ctr_event
from adrank.operators.events import (
    Logs,
    distinct_advertisers,
    filter_active,
    filter_period,
    mark_active,
)
from adrank.operators.ranking import build_expected_lists, union_all
from adrank.schemas import LIST_KEY
from adrank.sources.tables import write_table

COUNTED = "counted"


def both_logs(logs: Logs) -> DataFrame:
    """Union the raw rows of both logs, adding the log name as ``source``."""
    return union_all(
        *(logs.of(model).withColumn("source", lit(model.log)) for model in MODELS)
    )


def with_outcome(logs: Logs) -> DataFrame:
    """Add an ``outcome`` to each log row: the first validation rule it fails, or ``counted``."""
    date_error = when(parse_event_date(col("date")).isNull(), "bad_date").otherwise(
        "not_midnight"
    )
    is_non_ctr_ad = (col("source") == TOP_CTR.log) & (
        col("type").isNull() | ~is_ctr_event()
    )
    outcome = (
        when(~is_valid_event_date(col("date")), date_error)
        .when(is_blank(col("advertiser_id")), "no_advertiser")
        .when(~col("active"), "inactive")
        .when(is_blank(col("product_id")), "no_product")
        .when(is_non_ctr_ad, "other_type")
        .otherwise(COUNTED)
    )
    flagged_events = mark_active(both_logs(logs), logs.advertisers)
    return flagged_events.withColumn("outcome", outcome).drop("active")


def audit_dropped_logs(logs: Logs, output_dir: str) -> DataFrame:
    """Quarantine dropped rows and count all rows by source, arrival date and outcome.

    Dropped rows are written to ``<output_dir>/quarantine``. The logs are classified only once:
    the ``counted`` total is all rows minus quarantined rows, which needs only a single-column scan.
    """
    rejected = with_outcome(logs).filter(col("outcome") != COUNTED)
    quarantined = write_table(rejected, f"{output_dir}/quarantine")

    group_keys = ["source", col("received_at").cast("date").alias("received_on")]
    row_count = count("*").alias("row_count")
    dropped_counts = quarantined.groupBy(*group_keys, "outcome").agg(row_count)
    total_counts = both_logs(logs).groupBy(*group_keys).agg(row_count)
    signed_counts = union_all(
        total_counts, dropped_counts.withColumn("row_count", -col("row_count"))
    )
    valid_counts = sum_by(
        signed_counts, ["source", "received_on"], ["row_count"]
    ).filter("row_count > 0")
    return dropped_counts.unionByName(valid_counts.withColumn("outcome", lit(COUNTED)))


def inactive_advertiser_traffic(logs: Logs, stored_top_ctr: DataFrame) -> DataFrame:
    """Report inactive advertisers that have traffic, with the date they were last ranked.

    ``likely_id`` is an active id that matches after normalization, which suggests a misspelling.
    """
    is_ad = col("source") == TOP_CTR.log
    traffic = (
        both_logs(logs)
        .filter(~is_blank(col("advertiser_id")))
        .groupBy("advertiser_id")
        .agg(count_if(is_ad).alias("ad_rows"), count_if(~is_ad).alias("view_rows"))
    )
    active = distinct_advertisers(logs.advertisers)
    last_ranked = stored_top_ctr.groupBy("advertiser_id").agg(
        F.max("date").alias("last_ranked")
    )
    normalized_id = normalize_id(col("advertiser_id"))
    active_id_lookup = active.groupBy(normalized_id.alias("spelling")).agg(
        F.min("advertiser_id").alias("likely_id")
    )
    return (
        traffic.join(active, "advertiser_id", "left_anti")
        .join(last_ranked, "advertiser_id", "left")
        .withColumn("spelling", normalized_id)
        .join(active_id_lookup, "spelling", "left")
        .drop("spelling")
    )


def placeholder_causes(
    ads_views: DataFrame, advertisers: DataFrame, days: Collection[date]
) -> DataFrame:
    """Report the underlying traffic and the cause of each placeholder-only ``TOP_CTR`` list."""
    no_clicks = col("click") == 0
    no_impressions = col("impression") == 0
    totals = (
        ad_counts(ads_views, min(days), max(days))
        .groupBy(*LIST_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in CTR_EVENT_TYPES),
            count_if(~no_clicks & ~no_impressions).alias("rankable"),
        )
    )
    cause = (
        when(no_clicks & no_impressions, "no_events")
        .when(no_clicks, "no_clicks")
        .when(no_impressions, "no_impressions")
        .otherwise("different_products")
    )
    return (
        build_expected_lists(advertisers, days)
        .join(totals, list(LIST_KEY), "left")
        .fillna(0)
        .filter(col("rankable") == 0)
        .select(*LIST_KEY, *CTR_EVENT_TYPES, cause.alias("cause"))
    )


def late_arrival_profile(logs: Logs) -> DataFrame:
    """Compute each event date's completeness by days of delay. Early rows count as on time."""
    delay = greatest(datediff(col("received_at").cast("date"), "date"), lit(0))
    advertiser_counts = (
        filter_period(both_logs(logs))
        .filter(col("received_at").isNotNull())
        .groupBy("source", "date", delay.alias("delay_days"), "advertiser_id")
        .count()
    )
    day_window = Window.partitionBy("source", "date")
    cumulative_rows = F.sum("row_count").over(day_window.orderBy("delay_days"))
    return (
        filter_active(advertiser_counts, logs.advertisers, skewed=False)
        .groupBy("source", "date", "delay_days")
        .agg(F.sum("count").alias("row_count"), count("*").alias("advertiser_count"))
        .withColumn(
            "completeness", cumulative_rows / F.sum("row_count").over(day_window)
        )
    )
