"""Data quality audits of the logs, result tables and pending snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import distortions, log_audits, table_audits
from adrank.functions.dates import day_range
from adrank.models import TOP_CTR, TOP_PRODUCT
from adrank.operators import repeats, snapshot_lines
from adrank.queries.common_sql import LOG_CTES, VALID_LINES_CTE, STORED_CTES
from adrank.queries.defaults import FIRST_DAY, LAST_DAY, RUN_DATE
from adrank.session import new_scratch_dir
from adrank.sources.tables import Tables

_BOTH_LOGS_CTE = """
both_logs AS (
    SELECT 'ads_views' AS source, * FROM ads_views
    UNION ALL BY NAME
    SELECT 'product_views' AS source, * FROM product_views)"""


def log_drop_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count log rows by validation outcome and quarantine the dropped rows.

    The rankings silently drop invalid rows, so a broken tracker would otherwise go unnoticed.
    Counts are grouped by log, arrival date and ``outcome``, and sum to each log's row count.
    """
    out_dir = output_dir or new_scratch_dir(spark, "audit")
    return log_audits.audit_dropped_logs(Tables(spark, data_dir).logs, out_dir)


LOG_DROP_AUDIT_SQL = rf"""
WITH {LOG_CTES}, {_BOTH_LOGS_CTE}
SELECT source, received_at::DATE AS received_on,
       CASE WHEN date < '0001' OR try_cast(left(date, 10) AS DATE) IS NULL
              OR NOT regexp_full_match(
                     date, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN 'bad_date'
            WHEN date[12:] NOT IN ('', '00:00:00') THEN 'not_midnight'
            WHEN coalesce(advertiser_id, '') = '' THEN 'no_advertiser'
            WHEN active.advertiser_id IS NULL THEN 'inactive'
            WHEN coalesce(product_id, '') = '' THEN 'no_product'
            WHEN source = 'ads_views' AND coalesce(type, '') NOT IN ('click', 'impression')
            THEN 'other_type'
            ELSE 'counted' END AS outcome,
       count(*) AS row_count
FROM both_logs LEFT JOIN active USING (advertiser_id) GROUP BY ALL"""


def unlisted_advertiser_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise traffic from inactive or misspelt advertiser ids.

    This traffic produces no recommendations. ``last_ranked`` identifies former advertisers that
    still send events; ``likely_id`` is an active id that differs only in case or space padding.
    """
    tables = Tables(spark, data_dir)
    return log_audits.inactive_advertiser_traffic(tables.logs, tables.stored(TOP_CTR))


_ASCII_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
UNLISTED_ADVERTISER_TRAFFIC_SQL = f"""
WITH {LOG_CTES}, {_BOTH_LOGS_CTE},
unlisted AS (
    SELECT advertiser_id, count(*) FILTER (source = 'ads_views') AS ad_rows,
           count(*) FILTER (source = 'product_views') AS view_rows
    FROM both_logs ANTI JOIN active USING (advertiser_id) WHERE advertiser_id <> '' GROUP BY ALL)
SELECT *,
       (SELECT max(date) FROM stored_top_ctr WHERE advertiser_id = unlisted.advertiser_id)
           AS last_ranked,
       (SELECT min(advertiser_id) FROM active
        WHERE translate(trim(advertiser_id, ' '), {_ASCII_LOWERCASE_ARGS})
            = translate(trim(unlisted.advertiser_id, ' '), {_ASCII_LOWERCASE_ARGS})) AS likely_id
FROM unlisted"""


def placeholder_causes(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Classify why an active advertiser has no ``TOP_CTR`` products on a given day.

    Placeholder metrics are always 0. This returns one row per placeholder with the actual clicks
    and impressions, and a ``cause`` that distinguishes a paused campaign from broken tracking.
    """
    tables = Tables(spark, data_dir)
    days = day_range(first, last)
    return log_audits.placeholder_causes(tables.ads_views, tables.advertisers, days)


PLACEHOLDER_CAUSES_SQL = f"""
WITH {LOG_CTES},
hidden AS (
    SELECT date, advertiser_id, coalesce(sum(click), 0)::BIGINT AS click,
           coalesce(sum(impression), 0)::BIGINT AS impression
    FROM (SELECT * FROM days, active) LEFT JOIN ad_counts USING (date, advertiser_id)
    GROUP BY ALL HAVING coalesce(max(ctr), 0) = 0)
SELECT *, CASE WHEN click + impression = 0 THEN 'no_events' WHEN click = 0 THEN 'no_clicks'
               WHEN impression = 0 THEN 'no_impressions' ELSE 'different_products' END AS cause
FROM hidden"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each day's events by arrival delay.

    Use this to decide how long to wait for late data before a rerun. ``completeness`` is the
    cumulative share of events received, per log, event date and delay in days.
    """
    return log_audits.late_arrival_profile(Tables(spark, data_dir).logs)


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {LOG_CTES},
delays AS (
    SELECT source, date, greatest(received_at::DATE - date, 0)::INT AS delay_days,
           count(*) AS row_count, count(DISTINCT advertiser_id) AS advertiser_count
    FROM (SELECT 'ads_views' AS source, * FROM ad_rows
          UNION ALL BY NAME
          SELECT 'product_views' AS source, * FROM view_rows)
    WHERE received_at IS NOT NULL GROUP BY ALL)
SELECT *, sum(row_count) OVER (PARTITION BY source, date ORDER BY delay_days)
        / sum(row_count) OVER (PARTITION BY source, date) AS completeness
FROM delays"""


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded files that duplicate an earlier file in the same feed.

    Ingestion does not deduplicate records, so these files would double-count their events. Returns
    one row per duplicate, with the id of the original file.
    """
    return repeats.find_duplicate_uploads(Tables(spark, data_dir).csv_uploads)


RESENT_UPLOADS_SQL = """
SELECT file_id, feed, min(file_id) OVER (PARTITION BY feed, body) AS first_file_id
FROM csv_uploads WHERE feed IS NOT NULL AND body IS NOT NULL QUALIFY file_id > first_file_id"""


def redelivery_impact(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Find recommendations that would change if redelivered log rows were deduplicated.

    Both models count every row, so this shows whether to run ``drop-repeats`` on the logs first.
    Returns one row per entry that duplicates add to or remove from a list.
    """
    return distortions.redelivery_impact(
        Tables(spark, data_dir).logs, day_range(first, last)
    )


_DEDUP_CLAUSE = """
QUALIFY received_at IS NULL OR row_number() OVER (PARTITION BY logged) = 1"""
REDELIVERY_IMPACT_SQL = f"""
WITH cleaned AS (
    WITH ads_views AS (FROM main.ads_views logged {_DEDUP_CLAUSE}),
    product_views AS (FROM main.product_views logged {_DEDUP_CLAUSE}),
    {LOG_CTES}
    SELECT model, date, advertiser_id, product_id FROM rankings),
as_logged AS (WITH {LOG_CTES} SELECT model, date, advertiser_id, product_id FROM rankings)
SELECT *, 'lifted' AS effect FROM (FROM as_logged EXCEPT FROM cleaned)
UNION ALL
SELECT *, 'displaced' FROM (FROM cleaned EXCEPT FROM as_logged)"""


def split_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product ids that are likely variants of another id from the same advertiser.

    Ids are matched exactly, so a product logged as both ``007`` and ``7`` has its views split and
    may drop out of its list or appear twice. Returns one row per variant, for the advertiser to
    correct upstream.
    """
    tables = Tables(spark, data_dir)
    return distortions.split_product_ids(tables.product_views, tables.advertisers)


SPLIT_PRODUCT_IDS_SQL = rf"""
WITH {LOG_CTES},
products AS (
    SELECT advertiser_id, product_id, sum(views)::BIGINT AS views FROM view_counts GROUP BY ALL)
SELECT *, first(product_id) OVER (family ORDER BY views DESC, product_id) AS main_id,
       (sum(views) OVER family)::BIGINT AS joint_views
FROM products
WINDOW family AS (PARTITION BY advertiser_id,
                  regexp_replace(translate(trim(product_id, ' '), {_ASCII_LOWERCASE_ARGS}), '^0*(\d+)$', '\1'))
QUALIFY product_id <> main_id"""


def advertiser_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recommendation dates and coverage for each stored or active advertiser.

    Returns one row per advertiser, showing which are active but never ranked, no longer active, or
    only have placeholders. Placeholders count towards the day totals but not ``products``.
    """
    tables = Tables(spark, data_dir)
    return table_audits.advertiser_directory(tables.rankings, tables.advertisers)


ADVERTISER_DIRECTORY_SQL = f"""
WITH {LOG_CTES}, {STORED_CTES}
SELECT advertiser_id, count(active.advertiser_id) > 0 AS active,
       min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) FILTER (model = 'TOP_CTR') AS ctr_days,
       count(DISTINCT date) FILTER (model = 'TOP_PRODUCT') AS product_days,
       count(DISTINCT product_id) FILTER (product_id <> '-') AS products
FROM stored FULL JOIN active USING (advertiser_id) WHERE advertiser_id <> '' GROUP BY ALL"""


def stored_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored lists that are too long, mix products and placeholders, or have invalid metrics.

    A single run never writes such a list, so each indicates a rerun or a faulty load. Valid lists
    are omitted. ``trim_stored_lists`` repairs the first two violations.
    """
    return table_audits.stored_list_audit(Tables(spark, data_dir).rankings)


STORED_LIST_AUDIT_SQL = f"""
WITH {STORED_CTES}
SELECT model, date, advertiser_id, count(*) AS row_count, count(*) > 20 AS over_limit,
       bool_or(product_id = '-') AND bool_or(product_id <> '-') AS mixed,
       count(*) FILTER (product_id <> '-' AND NOT coalesce(
           views > 0,
           click > 0 AND impression > 0 AND ctr > 0 AND abs(ctr - click / impression) <= 1e-9,
           false)) AS bad_rows
FROM stored GROUP BY model, date, advertiser_id HAVING over_limit OR mixed OR bad_rows > 0"""


def missing_list_spans(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find contiguous date ranges in which an active advertiser has no stored list.

    Gaps are detected from the advertiser's first list through the run date. ``outage_days`` counts
    the days on which the model stored nothing for any advertiser, which a backfill can repair.
    """
    tables = Tables(spark, data_dir)
    return table_audits.missing_list_spans(
        tables.rankings, tables.advertisers, run_date
    )


MISSING_LIST_SPANS_SQL = f"""
WITH {LOG_CTES}, {STORED_CTES},
expected AS (
    SELECT model, advertiser_id,
           unnest(generate_series(min(date), DATE '{RUN_DATE}', INTERVAL 1 DAY))::DATE AS date
    FROM stored SEMI JOIN active USING (advertiser_id) GROUP BY model, advertiser_id),
missing AS (
    SELECT *, date - row_number() OVER (PARTITION BY model, advertiser_id ORDER BY date)::INT AS run
    FROM expected ANTI JOIN stored USING (model, advertiser_id, date))
SELECT model, advertiser_id, min(date) AS first_missing, max(date) AS last_missing,
       count(*)::INT AS missing_days, (count(*) - count(ran))::INT AS outage_days
FROM missing LEFT JOIN (SELECT DISTINCT model, date, true AS ran FROM stored) USING (model, date)
GROUP BY model, advertiser_id, run"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows each pending ``TOP_PRODUCT`` snapshot would insert, update or leave stale.

    This is a dry run of a load. Each valid file is compared independently with the stored rows for
    its dates. Returns one row per key that differs, with the old and new view counts.
    """
    tables = Tables(spark, data_dir)
    snapshot_df = tables.snapshot_lines(TOP_PRODUCT)
    stored_df = tables.stored(TOP_PRODUCT)
    return snapshot_lines.snapshot_diff(snapshot_df, stored_df, TOP_PRODUCT)


SNAPSHOT_DIFF_SQL = f"""
WITH {VALID_LINES_CTE},
filed AS (
    SELECT snapshot_id, date, advertiser_id, product_id, views AS new_views, true AS in_file
    FROM sound_lines WHERE model = 'TOP_PRODUCT'
    QUALIFY line_id = max(line_id)
            OVER (PARTITION BY snapshot_id, date, advertiser_id, product_id)),
held AS (
    SELECT snapshot_id, date, advertiser_id, product_id, views AS old_views, true AS in_table
    FROM stored_top_product JOIN (SELECT DISTINCT snapshot_id, date FROM filed) USING (date))
SELECT snapshot_id, date, advertiser_id, product_id,
       CASE WHEN in_file AND in_table THEN 'update' WHEN in_file THEN 'insert' ELSE 'stale' END
           AS effect,
       old_views, new_views
FROM filed FULL JOIN held USING (snapshot_id, date, advertiser_id, product_id)
WHERE effect <> 'update' OR old_views IS DISTINCT FROM new_views"""
