"""Queries that run the store's read and write steps individually."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from adrank.functions import dates
from adrank.models import TOP_CTR, TOP_PRODUCT, Model
from adrank.operators.ranking import rank_log, union_rankings
from adrank.operators.upsert import upsert_days
from adrank.plans.daily import stage_log
from adrank.queries.common_sql import LOG_CTES, STORED_CTES
from adrank.queries.defaults import FIRST_DAY, LAST_DAY, RUN_DATE
from adrank.session import new_scratch_dir
from adrank.sources.store import Store
from adrank.sources.tables import Tables


def write_staged(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage a day's ad events for active advertisers as CSV files and return the staged rows."""
    return _stage_and_scan(Tables(spark, data_dir), TOP_CTR, run_date)


WRITE_STAGED_SQL = f"""
WITH {LOG_CTES}
SELECT advertiser_id, product_id, type, date, received_at FROM ad_rows WHERE date = '{RUN_DATE}'"""


def scan_staged(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage a day's product views and read them back as typed columns, as the model does."""
    return _stage_and_scan(Tables(spark, data_dir), TOP_PRODUCT, run_date)


SCAN_STAGED_SQL = f"""
WITH {LOG_CTES}
SELECT advertiser_id, product_id, date, received_at FROM view_rows WHERE date = '{RUN_DATE}'"""


def write_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Write a ``TOP_CTR`` snapshot for each day in a date range and return the written rows."""
    days = dates.day_range(start_date, end_date)
    return _build_snapshot_store(Tables(spark, data_dir), TOP_CTR, days).scan_snapshots(
        TOP_CTR, days
    )


WRITE_DAILY_SNAPSHOT_SQL = f"WITH {LOG_CTES} SELECT * FROM ctr_ranking"


def scan_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Write ``TOP_PRODUCT`` snapshots for a date range and scan only the one for ``run_date``."""
    store = _build_snapshot_store(
        Tables(spark, data_dir), TOP_PRODUCT, dates.day_range(start_date, end_date)
    )
    return store.scan_snapshots(TOP_PRODUCT, [run_date])


SCAN_DAILY_SNAPSHOT_SQL = (
    f"WITH {LOG_CTES} SELECT * FROM view_ranking WHERE date = '{RUN_DATE}'"
)


def format_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot label and stored row count for each model and day."""
    label = dates.format_run_date(col("date"), prefix="run_date=").alias("label")
    stored_df = union_rankings(Tables(spark, data_dir).rankings)
    return stored_df.groupBy("model", label).agg(count("*").alias("stored_rows"))


FORMAT_RUN_DATE_SQL = f"""
WITH {STORED_CTES}
SELECT model, 'run_date=' || date AS label, count(*) AS stored_rows FROM stored GROUP BY ALL"""


def scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the stored rankings into new date-partitioned result tables and read them back."""
    store = Store(spark, new_scratch_dir(spark, "store"))
    store.create_result_tables()
    store.import_rankings(Tables(spark, data_dir).rankings)
    return union_rankings(store.rankings())


SCAN_RESULTS_SQL = f"WITH {STORED_CTES} SELECT * FROM stored"


def create_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate new result tables and return the row count per partition."""
    results_df = scan_results(spark, data_dir)
    return results_df.groupBy("model", "date").agg(count("*").alias("stored_rows"))


CREATE_RESULT_TABLES_SQL = f"""
WITH {STORED_CTES} SELECT model, date, count(*) AS stored_rows FROM stored GROUP BY ALL"""


def upsert_top_ctr(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ``TOP_CTR`` table with a day's new ranking upserted, without writing it."""
    return _upsert_daily_ranking(Tables(spark, data_dir), TOP_CTR, run_date)


UPSERT_TOP_CTR_SQL = f"""
WITH {LOG_CTES}, fresh AS (FROM ctr_ranking WHERE date = '{RUN_DATE}')
FROM fresh UNION ALL FROM stored_top_ctr ANTI JOIN fresh USING (date, advertiser_id, product_id)"""


def upsert_top_product(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ``TOP_PRODUCT`` table with a day's new ranking upserted, without writing it."""
    return _upsert_daily_ranking(Tables(spark, data_dir), TOP_PRODUCT, run_date)


UPSERT_TOP_PRODUCT_SQL = f"""
WITH {LOG_CTES}, fresh AS (FROM view_ranking WHERE date = '{RUN_DATE}')
FROM fresh
UNION ALL FROM stored_top_product ANTI JOIN fresh USING (date, advertiser_id, product_id)"""


def _stage_and_scan(tables: Tables, model: Model, run_date: date) -> DataFrame:
    logs = tables.logs
    store = Store(tables.spark, new_scratch_dir(tables.spark, "store"))
    stage_log(store, model, logs.of(model), logs.advertisers, run_date)
    return store.scan_staged(model)


def _build_snapshot_store(tables: Tables, model: Model, days: list[date]) -> Store:
    logs = tables.logs
    store = Store(tables.spark, new_scratch_dir(tables.spark, "store"))
    store.write_snapshots(
        model, rank_log(model, logs.of(model), logs.advertisers, days), days
    )
    return store


def _upsert_daily_ranking(tables: Tables, model: Model, run_date: date) -> DataFrame:
    logs = tables.logs
    updates_df = rank_log(model, logs.of(model), logs.advertisers, [run_date])
    return upsert_days(tables.stored(model), updates_df, [run_date])
