"""Queries for evaluating the two ranking models and tuning the list size."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import evaluation
from adrank.analytics.evaluation import ONE_DAY
from adrank.queries.common_sql import LOG_CTES
from adrank.queries.defaults import FIRST_DAY, LAST_DAY
from adrank.sources.tables import Tables

_SCORED_CTE = """
scored AS (
    SELECT 'TOP_CTR' AS model, date, advertiser_id, product_id, ctr AS score, rank FROM best_by_ctr
    UNION ALL
    SELECT 'TOP_PRODUCT', date, advertiser_id, product_id, views, rank FROM best_by_views)"""

_NEXT_DAY_CTES = """
next_ads AS (SELECT * REPLACE (date - 1 AS date) FROM ad_counts),
next_views AS (SELECT * REPLACE (date - 1 AS date) FROM view_counts)"""


def next_day_backtest(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY - ONE_DAY,
) -> DataFrame:
    """Backtest both models' daily lists against the next day's clicks and views.

    Lists are computed from one day's data but served the next day, so they are evaluated on that
    day. Returns one row per model and day, aggregated over all active advertisers.
    """
    return evaluation.next_day_backtest(Tables(spark, data_dir).logs, first, last)


NEXT_DAY_BACKTEST_SQL = f"""
WITH {LOG_CTES}, {_SCORED_CTE}, {_NEXT_DAY_CTES},
sums AS (
    SELECT model, date, count(rank) AS listed, coalesce(sum(click), 0)::BIGINT AS next_click,
           coalesce(sum(impression), 0)::BIGINT AS next_impression,
           coalesce(sum(views), 0)::BIGINT AS next_views
    FROM (SELECT unnest(['TOP_CTR', 'TOP_PRODUCT']) AS model, date FROM days)
    LEFT JOIN (FROM scored WHERE rank <= 20) USING (model, date)
    LEFT JOIN next_ads USING (date, advertiser_id, product_id)
    LEFT JOIN next_views USING (date, advertiser_id, product_id)
    WHERE date < '{LAST_DAY}' GROUP BY ALL)
SELECT *, coalesce(next_click / nullif(next_impression, 0), 0) AS next_ctr,
       coalesce(next_views / (SELECT sum(views) FROM next_views WHERE date = sums.date), 0)
           AS view_share
FROM sums"""


def list_size_sweep(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY - ONE_DAY,
) -> DataFrame:
    """Compute next-day view coverage of ``TOP_PRODUCT`` lists for each list size up to 50.

    Use this to tune the list size setting: once ``coverage`` plateaus, longer lists add little.
    """
    tables = Tables(spark, data_dir)
    return evaluation.list_size_sweep(
        tables.product_views, tables.advertisers, first, last
    )


LIST_SIZE_SWEEP_SQL = f"""
WITH {LOG_CTES}, {_NEXT_DAY_CTES},
tested AS (FROM days WHERE date < '{LAST_DAY}'),
entries AS (
    SELECT rank, next_views.views
    FROM best_by_views SEMI JOIN tested USING (date)
    LEFT JOIN next_views USING (date, advertiser_id, product_id))
SELECT list_size::INT AS list_size, count(rank) AS listed,
       coalesce(sum(views), 0)::BIGINT AS covered_views,
       coalesce(sum(views) / (SELECT sum(views) FROM next_views SEMI JOIN tested USING (date)), 0)
           AS coverage
FROM range(1, 51) sizes(list_size) LEFT JOIN entries ON rank <= list_size GROUP BY list_size"""


def cutoff_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lists where a score tie at the cutoff was broken by product id.

    Frequent ties mean the scores are too coarse, biasing the ranking towards low ids.
    ``tied_kept`` and ``tied_cut`` count the tied products on either side of the cutoff.
    """
    return evaluation.cutoff_ties(Tables(spark, data_dir).logs)


CUTOFF_TIES_SQL = f"""
WITH {LOG_CTES}, {_SCORED_CTE}
SELECT model, date, advertiser_id, score, count(*) FILTER (rank <= 20) AS tied_kept,
       count(*) FILTER (rank > 20) AS tied_cut
FROM scored GROUP BY ALL HAVING tied_kept > 0 AND tied_cut > 0"""


def ctr_view_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between the two models' scores for each advertiser.

    ``rho`` is the Spearman correlation of CTR and views over all products with impressions. A value
    near 1 means one model is redundant. It is null when either score is constant.
    """
    return evaluation.ctr_view_spearman_correlation(Tables(spark, data_dir).logs)


CTR_VIEW_CORRELATION_SQL = f"""
WITH {LOG_CTES},
shown AS (
    SELECT advertiser_id, product_id, sum(click) / sum(impression) AS rate
    FROM ad_counts GROUP BY ALL HAVING sum(impression) > 0),
paired AS (
    SELECT advertiser_id, product_id, rate, coalesce(sum(views), 0) AS views
    FROM shown LEFT JOIN view_counts USING (advertiser_id, product_id) GROUP BY ALL),
ranked AS (
    SELECT advertiser_id,
           rank() OVER by_rate + count(*) OVER by_rate AS x,
           rank() OVER by_views + count(*) OVER by_views AS y
    FROM paired
    WINDOW by_rate AS (PARTITION BY advertiser_id ORDER BY rate),
           by_views AS (PARTITION BY advertiser_id ORDER BY views))
SELECT advertiser_id, count(*) AS products,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS rho
FROM ranked GROUP BY ALL"""


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each advertiser's views are among its top products.

    A list of 20 works well when a few products dominate, but poorly for a long tail. Each row has
    the top-20 view share, the number of products needed to reach 80% of views, and the median views
    per product.
    """
    tables = Tables(spark, data_dir)
    return evaluation.view_concentration(tables.product_views, tables.advertisers)


VIEW_CONCENTRATION_SQL = f"""
WITH {LOG_CTES},
totals AS (SELECT advertiser_id, product_id, sum(views)::BIGINT AS n FROM view_counts GROUP BY ALL),
running AS (
    SELECT *, row_number() OVER best AS place, sum(n) OVER best AS so_far,
           sum(n) OVER (PARTITION BY advertiser_id) AS overall
    FROM totals WINDOW best AS (PARTITION BY advertiser_id ORDER BY n DESC, product_id))
SELECT advertiser_id, sum(n)::BIGINT AS views, count(*) AS products,
       sum(n) FILTER (place <= 20) / sum(n) AS top20_share,
       min(place) FILTER (5 * so_far >= 4 * overall) AS products_for_80,
       median(n) AS median_views
FROM running GROUP BY ALL"""
