"""Audit the result tables for advertiser coverage, malformed lists and missing lists."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    lead,
    lit,
    row_number,
)

from adrank.functions.dates import date_ordered_window, shift_date
from adrank.functions.rates import safe_ctr
from adrank.functions.text import is_blank, is_placeholder
from adrank.models import LIST_SIZE, TOP_CTR, TOP_PRODUCT, Model, Rankings
from adrank.operators.events import distinct_advertisers, filter_active
from adrank.operators.ranking import union_rankings
from adrank.operators.skew import lookup_join
from adrank.operators.stored_lists import (
    MODEL_LIST_KEY,
    list_audit_aggregates,
    drop_placeholders,
)

CTR_TOLERANCE = 1e-9


def advertiser_directory(rankings: Rankings, advertisers: DataFrame) -> DataFrame:
    """Summarize recommendation dates and product counts for every stored or active advertiser."""
    date_stats = (
        _stored_lists(rankings)
        .groupBy("advertiser_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_if(col("model") == TOP_CTR.name).alias("ctr_days"),
            count_if(col("model") == TOP_PRODUCT.name).alias("product_days"),
        )
    )
    product_counts = (
        drop_placeholders(rankings)
        .groupBy("advertiser_id")
        .agg(count_distinct("product_id").alias("products"))
    )
    return (
        distinct_advertisers(advertisers)
        .withColumn("active", lit(True))
        .join(
            date_stats.join(product_counts, "advertiser_id", "left"),
            "advertiser_id",
            "full",
        )
        .filter(~is_blank(col("advertiser_id")))
        .fillna({"active": False, "ctr_days": 0, "product_days": 0, "products": 0})
    )


def stored_list_audit(rankings: Rankings, k: int = LIST_SIZE) -> DataFrame:
    """Find lists that exceed ``k``, mix placeholders with products, or have invalid metrics."""
    flagged = {
        model: df.withColumn("bad", _has_invalid_metrics(model))
        for model, df in rankings.items()
    }
    return (
        union_rankings(flagged)
        .groupBy(*MODEL_LIST_KEY)
        .agg(*list_audit_aggregates(k), count_if("bad").alias("bad_rows"))
        .filter(col("over_limit") | col("mixed") | (col("bad_rows") > 0))
    )


def missing_list_spans(
    rankings: Rankings, advertisers: DataFrame, run_date: date
) -> DataFrame:
    """Find date gaps in each active advertiser's lists, from its first list to ``run_date``.

    ``outage_days`` counts days on which the model stored no lists at all. It is derived from the
    number of remaining runs at each end of a gap, which avoids exploding gaps into daily rows.
    """
    lists = _stored_lists(rankings).filter(col("date") <= run_date)
    date_desc_window = Window.partitionBy("model").orderBy(desc("date"))
    runs = (
        lists.select("model", "date")
        .distinct()
        .withColumn("runs_left", row_number().over(date_desc_window))
    )
    window = date_ordered_window("model", "advertiser_id")
    last_missing = coalesce(shift_date(lead("date").over(window), -1), lit(run_date))
    runs_in_gap = col("runs_left") - lead("runs_left", default=0).over(window) - 1
    missing_days = datediff(last_missing, "date")
    return (
        lookup_join(
            filter_active(lists, advertisers, skewed=False), runs, ["model", "date"]
        )
        .select(
            "model",
            "advertiser_id",
            shift_date("date", 1).alias("first_missing"),
            last_missing.alias("last_missing"),
            missing_days.alias("missing_days"),
            (missing_days - runs_in_gap).alias("outage_days"),
        )
        .filter(col("missing_days") > 0)
    )


def _stored_lists(rankings: Rankings) -> DataFrame:
    return union_rankings(rankings).select(*MODEL_LIST_KEY).distinct()


def _has_invalid_metrics(model: Model) -> Column:
    """Flag non-placeholder rows with a null or zero metric, or a CTR inconsistent with counts."""
    violations = [coalesce(name, lit(0)) == 0 for name in model.metrics]
    if model == TOP_CTR:
        violations.append(F.abs(col("ctr") - safe_ctr()) > CTR_TOLERANCE)
    return ~is_placeholder() & reduce(or_, violations)
