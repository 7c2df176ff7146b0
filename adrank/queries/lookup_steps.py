"""Queries that expose each lookup step, from the result tables to a response."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adrank.functions import dates
from adrank.models import MODELS, TOP_CTR, TOP_PRODUCT
from adrank.operators import lookups, ranking
from adrank.operators.lookups import HISTORY_DAYS
from adrank.operators.ordering import add_row_numbers
from adrank.operators.requests import requests_for
from adrank.operators.stored_lists import collect_product_lists
from adrank.queries.common_sql import CTR_RECORDS_EXPR, STORED_CTES, VIEW_RECORDS_EXPR
from adrank.queries.defaults import ADVERTISER, RUN_DATE
from adrank.sources.tables import Tables


def select_model(
    spark: SparkSession, data_dir: str, model: str = TOP_PRODUCT.name
) -> DataFrame:
    """Return a model's result table, matching the model name exactly."""
    return lookups.select_model(Tables(spark, data_dir).rankings, model)


SELECT_MODEL_SQL = "SELECT * FROM stored_top_product"


def union_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both result tables, tagging each row with its model."""
    return ranking.union_rankings(Tables(spark, data_dir).rankings)


UNION_RANKINGS_SQL = f"WITH {STORED_CTES} SELECT * FROM stored"


def filter_advertiser(
    spark: SparkSession, data_dir: str, advertiser_id: str = ADVERTISER
) -> DataFrame:
    """Return all stored rows for one advertiser."""
    return lookups.filter_advertiser(union_rankings(spark, data_dir), advertiser_id)


FILTER_ADVERTISER_SQL = f"{UNION_RANKINGS_SQL} WHERE advertiser_id = '{ADVERTISER}'"


def filter_advertiser_day(
    spark: SparkSession,
    data_dir: str,
    advertiser_id: str = ADVERTISER,
    day: date = RUN_DATE,
) -> DataFrame:
    """Return one advertiser's stored rows for a single day."""
    return lookups.filter_advertiser_day(
        union_rankings(spark, data_dir), advertiser_id, day
    )


FILTER_ADVERTISER_DAY_SQL = f"{FILTER_ADVERTISER_SQL} AND date = '{RUN_DATE}'"


def filter_since(
    spark: SparkSession,
    data_dir: str,
    advertiser_id: str = ADVERTISER,
    since: date = RUN_DATE - timedelta(days=HISTORY_DAYS),
) -> DataFrame:
    """Return one advertiser's stored rows dated on or after ``since``."""
    return lookups.filter_since(union_rankings(spark, data_dir), advertiser_id, since)


FILTER_SINCE_SQL = f"{FILTER_ADVERTISER_SQL} AND date >= DATE '{RUN_DATE}' - 7"


def shift_date(
    spark: SparkSession, data_dir: str, days: int = HISTORY_DAYS
) -> DataFrame:
    """Return each history request's date and the start of its lookback window."""
    requests_df = requests_for(Tables(spark, data_dir).api_requests, "history")
    return requests_df.select(
        "request_id", "date", dates.shift_date("date", -days).alias("since")
    )


SHIFT_DATE_SQL = """
SELECT request_id, requested_at::DATE AS date, requested_at::DATE - 7 AS since
FROM api_requests WHERE route = 'history'"""


def project_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the history response columns from the ``TOP_CTR`` table."""
    return lookups.select_history_columns(
        Tables(spark, data_dir).stored(TOP_CTR), TOP_CTR
    )


PROJECT_RESULT_SQL = (
    "SELECT date, product_id, click, impression, ctr FROM stored_top_ctr"
)


def sort_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the ``TOP_CTR`` table by date, then CTR, both descending, and add global row numbers."""
    stored_df = Tables(spark, data_dir).stored(TOP_CTR)
    return add_row_numbers(lookups.sort_history(stored_df, TOP_CTR), "position")


SORT_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY date DESC, ctr DESC NULLS LAST, product_id, advertiser_id)
           AS position, *
FROM stored_top_ctr"""


def collect_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each stored list's product ids into an array, in rank order."""
    return collect_product_lists(union_rankings(spark, data_dir))


COLLECT_PRODUCTS_SQL = f"WITH {STORED_CTES} SELECT * FROM stored_lists"


def nest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both models' records into one nested row per advertiser and day."""
    agg_exprs = (
        lookups.collect_history_records(model).alias(model.table) for model in MODELS
    )
    return (
        union_rankings(spark, data_dir).groupBy("date", "advertiser_id").agg(*agg_exprs)
    )


NEST_RECORDS_SQL = f"""
WITH {STORED_CTES}
SELECT date, advertiser_id, {CTR_RECORDS_EXPR} AS top_ctr, {VIEW_RECORDS_EXPR} AS top_product
FROM stored GROUP BY date, advertiser_id"""
