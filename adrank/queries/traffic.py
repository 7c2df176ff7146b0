"""Reports on ad network traffic and on relationships between advertisers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import groups, similarity, traffic
from adrank.operators.counts import count_by_type
from adrank.operators.events import filter_active, filter_period
from adrank.queries.common_sql import LOG_CTES, STORED_CTES
from adrank.queries.defaults import LAST_DAY, SECOND_WEEK
from adrank.sources.tables import Tables


def event_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active advertisers' ad events by day, product and type, including types no model uses.

    Hovers, conversions and misspellings such as ``Click`` are excluded from the click-through rate.
    Counting each as a separate type shows how much data goes unused.
    """
    tables = Tables(spark, data_dir)
    return filter_active(
        count_by_type(filter_period(tables.ads_views)), tables.advertisers
    )


EVENT_COUNTS_BY_TYPE_SQL = f"""
WITH {LOG_CTES}
SELECT date, advertiser_id, product_id, type, count(*) AS event_count
FROM ad_rows WHERE product_id IS NOT NULL AND type IS NOT NULL GROUP BY ALL"""


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, impressions, views and distinct products in a week by advertiser cube.

    One table serves a dashboard at all four aggregation levels, identified by ``grain``. Subtotals
    have to be computed here because distinct product counts are not additive.
    """
    return traffic.traffic_cube(Tables(spark, data_dir).logs)


TRAFFIC_CUBE_SQL = f"""
WITH {LOG_CTES},
used AS (
    SELECT *, date_trunc('week', date)::DATE AS week_start
    FROM (FROM ad_rows WHERE type IN ('click', 'impression') UNION ALL BY NAME FROM view_rows))
SELECT CASE WHEN week_start IS NULL AND advertiser_id IS NULL THEN 'total'
            WHEN week_start IS NULL THEN 'advertiser'
            WHEN advertiser_id IS NULL THEN 'week' ELSE 'week_advertiser' END AS grain,
       week_start, advertiser_id, count(*) FILTER (type = 'click') AS click,
       count(*) FILTER (type = 'impression') AS impression,
       coalesce(click / nullif(impression, 0), 0) AS ctr,
       count(*) FILTER (type IS NULL) AS views, count(DISTINCT product_id) AS products
FROM used GROUP BY CUBE (week_start, advertiser_id) HAVING count(*) > 0"""


def network_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 100 most viewed product ids network-wide, each with its top advertiser.

    Resellers share product ids, so this shows what is in demand across the network, and how many
    advertisers compete for it.
    """
    tables = Tables(spark, data_dir)
    return traffic.network_top_products(tables.product_views, tables.advertisers)


NETWORK_TOP_PRODUCTS_SQL = f"""
WITH {LOG_CTES},
products AS (
    SELECT date, product_id, sum(views)::BIGINT AS views, count(*) AS advertiser_count,
           first(advertiser_id ORDER BY views DESC, advertiser_id) AS top_advertiser
    FROM view_counts GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY date ORDER BY views DESC, product_id)::INT AS rank
FROM products QUALIFY rank <= 100"""


def trending_products(
    spark: SparkSession,
    data_dir: str,
    start_date: date = SECOND_WEEK,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Return products whose daily views spike above their baseline over the previous seven days.

    A trending product may still be far from its advertiser's top 20. It needs at least four views
    and a ``lift`` of at least three; ``is_new`` flags products with no earlier views.
    """
    tables = Tables(spark, data_dir)
    return traffic.trending_products(
        tables.product_views, tables.advertisers, start_date, end_date
    )


TRENDING_PRODUCTS_SQL = f"""
WITH {LOG_CTES}
SELECT today.*,
       coalesce(sum(earlier.views) FILTER (earlier.date >= today.date - 7), 0)::BIGINT
           AS prior_views,
       7 * (today.views + 1) / (prior_views + 7) AS lift, count(earlier.date) = 0 AS is_new
FROM view_counts today LEFT JOIN view_counts earlier
  ON earlier.advertiser_id = today.advertiser_id AND earlier.product_id = today.product_id
 AND earlier.date < today.date
WHERE today.date BETWEEN '{SECOND_WEEK}' AND '{LAST_DAY}' AND today.views >= 4
GROUP BY today.date, today.advertiser_id, today.product_id, today.views HAVING lift >= 3"""


def ctr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advertiser-days whose clicks deviate from what the previous week's CTR predicts.

    Bots inflate clicks and broken tracking drops them; either invalidates that day's ``TOP_CTR``
    list. A day is flagged if its absolute z-score exceeds four.
    """
    tables = Tables(spark, data_dir)
    return traffic.ctr_anomalies(tables.ads_views, tables.advertisers)


CTR_ANOMALIES_SQL = f"""
WITH {LOG_CTES},
daily AS (
    SELECT date, advertiser_id, count(*) FILTER (type = 'click') AS click,
           count(*) FILTER (type = 'impression') AS impression
    FROM ad_rows GROUP BY ALL),
predicted AS (
    SELECT *, impression * (
        SELECT sum(click) / nullif(sum(impression), 0) FROM daily earlier
        WHERE advertiser_id = daily.advertiser_id
          AND date BETWEEN daily.date - 7 AND daily.date - 1) AS expected
    FROM daily)
SELECT * EXCLUDE (expected), round(expected, 6) AS expected_click,
       round((click - expected) / nullif(sqrt(expected), 0), 6) AS z_score
FROM predicted WHERE expected_click >= 1 AND abs(z_score) > 4"""


def similar_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of advertisers whose viewed products overlap strongly.

    These are competitors, or one business with two accounts. A pair needs at least five ``shared``
    products and a ``jaccard`` similarity of at least 0.25. Each pair appears once, lower id first.
    """
    tables = Tables(spark, data_dir)
    return similarity.similar_advertisers(tables.product_views, tables.advertisers)


SIMILAR_ADVERTISERS_SQL = f"""
WITH {LOG_CTES},
catalogues AS (
    SELECT *, count(*) OVER (PARTITION BY advertiser_id) AS size
    FROM (SELECT DISTINCT advertiser_id, product_id FROM view_counts))
SELECT a.advertiser_id AS advertiser_a, b.advertiser_id AS advertiser_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM catalogues a JOIN catalogues b
  ON a.product_id = b.product_id AND a.advertiser_id < b.advertiser_id
GROUP BY advertiser_a, advertiser_b, a.size, b.size HAVING shared >= 5 AND jaccard >= 0.25"""


def advertiser_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of advertisers linked by shared recommended products.

    Competitors affect each other's clicks, so an A/B test of a model should treat a group as one
    unit. Each stored advertiser is returned with its group's lowest id and size.
    """
    return groups.advertiser_groups(Tables(spark, data_dir).rankings)


ADVERTISER_GROUPS_SQL = f"""
WITH RECURSIVE {STORED_CTES},
holdings AS (SELECT DISTINCT advertiser_id, product_id FROM placed),
links AS (
    SELECT DISTINCT a.advertiser_id AS member, b.advertiser_id AS neighbour
    FROM holdings a JOIN holdings b USING (product_id)),
reach(advertiser_id, member) AS (
    SELECT advertiser_id, advertiser_id FROM stored
    UNION
    SELECT advertiser_id, neighbour FROM reach JOIN links USING (member))
SELECT advertiser_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
