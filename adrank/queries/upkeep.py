"""Maintenance jobs for a store and its database, each run on a copy of the tables."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from adrank.models import MODELS, TOP_CTR, TOP_PRODUCT, Model
from adrank.operators.ranking import union_rankings
from adrank.plans import archive, loads, purge
from adrank.plans.reconcile import reconcile
from adrank.queries.common_sql import STATS_CTES, STORED_CTES
from adrank.queries.defaults import RUN_DATE
from adrank.session import run_concurrently, small_splits, new_scratch_dir
from adrank.sources.database import Database
from adrank.sources.partitioned_table import PartitionedTable
from adrank.sources.store import Store
from adrank.sources.tables import Tables


def archive_old_lists(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[date, ...] = (RUN_DATE - timedelta(weeks=1), RUN_DATE),
    output_dir: str | None = None,
) -> DataFrame:
    """Archive lists older than a week as of each run date and return all-time statistics.

    Lookups never read these lists, yet they make up a growing share of the result tables. Each
    advertiser's model matches and list changes still cover all dates, using a summary of the
    archive.
    """
    store = _copy_result_tables(Tables(spark, data_dir), output_dir)
    for run_date in run_dates:
        archive.archive_old_lists(store, run_date)
    return archive.compute_all_time_stats(store)


ARCHIVE_OLD_LISTS_SQL = f"""
WITH {STORED_CTES}, {STATS_CTES}
SELECT advertiser_id,
       count(*) FILTER (date >= DATE '{RUN_DATE}' - 7) AS live_rows,
       count(*) FILTER (date < DATE '{RUN_DATE}' - 7) AS archived_rows,
       count(*) - count(DISTINCT (date, product_id)) AS matches,
       coalesce(max(changes), 0) AS changes
FROM stored LEFT JOIN change_counts USING (advertiser_id) GROUP BY advertiser_id"""


def purge_former_advertisers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete former advertisers from copies of the logs, snapshots, results and requests.

    A former advertiser has stored lists but is not in the active list. Returns row counts before
    and after the purge for every table and advertiser. Rows without an advertiser are retained.
    """
    tables = Tables(spark, data_dir)
    store = _copy_result_tables(tables, output_dir)
    table_specs = {
        "ads_views": (tables.ads_views, _date_partition_value("received_at")),
        "product_views": (tables.product_views, _date_partition_value("received_at")),
        "ctr_snapshots": (tables.snapshot_lines(TOP_CTR), col("snapshot_id")),
        "product_snapshots": (tables.snapshot_lines(TOP_PRODUCT), col("snapshot_id")),
        "api_requests": (tables.api_requests, _date_partition_value("requested_at")),
    }

    def copy_table(name: str) -> PartitionedTable:
        df, partition_expr = table_specs[name]
        output_df = df.withColumn("part", partition_expr)
        table = PartitionedTable(
            spark, f"{store.root}/{name}", output_df.schema, (), "part"
        )
        table.without_regrouping().replace(output_df)
        return table

    result_tables = {f"stored_{model.table}": store.table(model) for model in MODELS}
    with small_splits(spark):
        table_copies = run_concurrently(spark, copy_table, table_specs) | result_tables
    return purge.purge_former_advertisers(store, table_copies, tables.advertisers)


_ADVERTISER_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS source, nullif(advertiser_id, '') AS advertiser_id FROM {name}"
    for name in (
        *("ads_views", "product_views", "ctr_snapshots", "product_snapshots"),
        *("stored_top_ctr", "stored_top_product", "api_requests"),
    )
)
PURGE_FORMER_ADVERTISERS_SQL = f"""
WITH {STORED_CTES},
former AS (
    SELECT DISTINCT advertiser_id, true AS erased
    FROM stored ANTI JOIN advertisers USING (advertiser_id))
SELECT source, advertiser_id, count(*) AS rows_before, count(*) - count(erased) AS rows_after
FROM ({_ADVERTISER_ROWS}) LEFT JOIN former USING (advertiser_id) GROUP BY ALL"""


def reconcile_published_tables(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the rows that differ between the serving database and the result tables.

    ``republish`` flags the days that republishing would fix; these are also written to the output
    directory. The database is read from ``url`` if given, and otherwise from its dump.
    """
    tables = Tables(spark, data_dir)
    published = (
        Database(spark, url, properties or {}).rankings() if url else tables.published
    )
    target_dir = output_dir or new_scratch_dir(spark, "reconciled")
    return reconcile(tables.rankings, published, target_dir).differences


RECONCILE_PUBLISHED_TABLES_SQL = f"""
WITH {STORED_CTES},
published AS (
    SELECT 'TOP_CTR' AS model, * FROM published_top_ctr
    UNION ALL BY NAME
    SELECT 'TOP_PRODUCT' AS model, * FROM published_top_product),
compared AS (
    SELECT model, date, advertiser_id, product_id,
           CASE WHEN p.model IS NULL THEN 'missing' WHEN s.model IS NULL THEN 'extra'
                WHEN s IS DISTINCT FROM p THEN 'different' END AS issue,
           s.click AS stored_click, s.impression AS stored_impression,
           s.ctr AS stored_ctr, s.views AS stored_views,
           p.click AS published_click, p.impression AS published_impression,
           p.ctr AS published_ctr, p.views AS published_views
    FROM stored s FULL JOIN published p USING (model, date, advertiser_id, product_id))
SELECT *, bool_or(issue <> 'extra') OVER (PARTITION BY model, date) AS republish
FROM compared WHERE issue IS NOT NULL"""


def reload_dated_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each day's latest pending file as its snapshot and rerun only the load step for each.

    This repairs the result tables without re-ranking. A snapshot with an incomplete key in any row
    fails to load and is reported; the others still load. Returns the union of both result tables.
    """
    tables = Tables(spark, data_dir)
    store = _copy_result_tables(tables, output_dir)

    def reload_snapshots(model: Model) -> None:
        days = loads.keep_as_snapshots(tables.snapshot_lines(model), store, model)
        loads.load_days(store, model, days)

    run_concurrently(spark, reload_snapshots, MODELS)
    return union_rankings(store.rankings())


RELOAD_DATED_SNAPSHOTS_SQL = f"""
WITH {STORED_CTES},
lines AS (
    SELECT *, max(date) OVER file AS day,
           bool_and(coalesce(date IS NOT NULL AND advertiser_id <> '' AND product_id <> '', false))
               OVER file AS sound
    FROM (SELECT 'TOP_CTR' AS model, * FROM ctr_snapshots
          UNION ALL BY NAME
          SELECT 'TOP_PRODUCT' AS model, * FROM product_snapshots)
    WINDOW file AS (PARTITION BY model, snapshot_id)),
kept AS (FROM lines QUALIFY sound AND snapshot_id = max(snapshot_id) OVER (PARTITION BY model, day))
SELECT model, date, advertiser_id, product_id, click, impression, ctr, views
FROM (FROM stored UNION ALL BY NAME FROM kept)
QUALIFY row_number() OVER (PARTITION BY model, date, advertiser_id, product_id
                           ORDER BY day DESC NULLS LAST, line_id DESC) = 1"""


def _copy_result_tables(tables: Tables, output_dir: str | None) -> Store:
    store = Store(tables.spark, output_dir or new_scratch_dir(tables.spark, "store"))
    store.import_rankings(tables.rankings)
    return store


def _date_partition_value(timestamp_col: str) -> Column:
    return coalesce(col(timestamp_col).cast("date").cast("string"), lit("undated"))
