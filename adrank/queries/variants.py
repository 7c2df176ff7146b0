"""Alternative strategies for ranking an advertiser's products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import variants
from adrank.queries.common_sql import LOG_CTES, STORED_CTES
from adrank.queries.defaults import FIRST_DAY, LAST_DAY
from adrank.sources.tables import Tables


def rolling_week_top_ctr(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Rank products daily by click-through rate over a trailing seven-day window.

    Most advertisers have too few clicks in one day for a stable ranking. Seven-day totals vary less
    from day to day and still produce a list on a day without traffic.
    """
    tables = Tables(spark, data_dir)
    return variants.rolling_top_ctr(
        tables.ads_views, tables.advertisers, start_date, end_date
    )


ROLLING_WEEK_TOP_CTR_SQL = f"""
WITH {LOG_CTES},
weeks AS (
    SELECT days.date, advertiser_id, product_id,
           sum(click)::BIGINT AS click, sum(impression)::BIGINT AS impression
    FROM days JOIN ad_counts ON ad_counts.date BETWEEN days.date - 6 AND days.date GROUP BY ALL)
SELECT *, click / impression AS ctr,
       row_number() OVER (PARTITION BY date, advertiser_id ORDER BY ctr DESC, product_id)::INT
           AS rank
FROM weeks WHERE click > 0 AND impression > 0 QUALIFY rank <= 20"""


def decayed_top_product(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Rank each advertiser's products by exponentially decayed views, with a one-week half-life.

    Unlike a single day's views, the ``score`` rewards sustained demand, and unlike a fixed window
    it discounts old views gradually. Returns one list of up to 20 products per advertiser.
    """
    tables = Tables(spark, data_dir)
    return variants.decayed_top_product(tables.product_views, tables.advertisers, as_of)


DECAYED_TOP_PRODUCT_SQL = f"""
WITH {LOG_CTES},
scores AS (
    SELECT advertiser_id, product_id, count(*) AS views,
           round(sum(pow(0.5, (DATE '{LAST_DAY}' - date) / 7)), 6) AS score
    FROM view_rows WHERE product_id IS NOT NULL AND date <= '{LAST_DAY}' GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY advertiser_id
                             ORDER BY score DESC, product_id)::INT AS rank
FROM scores QUALIFY rank <= 20"""


def confident_top_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products daily by the lower bound of a 95% confidence interval for click-through rate.

    ``TOP_CTR`` ranks one click on one impression above 90 clicks on 100. The Wilson lower bound
    accounts for sample size as well as rate, and reverses that order.
    """
    tables = Tables(spark, data_dir)
    return variants.confident_top_ctr(tables.ads_views, tables.advertisers)


CONFIDENT_TOP_CTR_SQL = f"""
WITH {LOG_CTES},
trials AS (SELECT *, least(ctr, 1) AS p, impression AS n, 1.96e0 AS z FROM ad_counts WHERE ctr > 0)
SELECT date, advertiser_id, product_id, click, impression,
       round((p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
             / (1 + z * z / n), 9) AS lower_bound,
       row_number() OVER (PARTITION BY date, advertiser_id
                          ORDER BY lower_bound DESC, product_id)::INT AS rank
FROM trials QUALIFY rank <= 20"""


def blended_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both models' stored lists into one that favours products ranked highly by both.

    This suits advertisers that do not want to choose a model. Rates and views cannot be summed, so
    ranks are combined with a Borda count: rank 1 earns 20 ``points`` and rank 20 earns 1.
    """
    return variants.blended_recommendations(Tables(spark, data_dir).rankings)


BLENDED_RECOMMENDATIONS_SQL = f"""
WITH {STORED_CTES},
scores AS (
    SELECT date, advertiser_id, product_id, sum(21 - rank)::INT AS points,
           count(*)::INT AS model_count
    FROM placed WHERE rank <= 20 GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY date, advertiser_id
                             ORDER BY points DESC, product_id)::INT AS rank
FROM scores QUALIFY rank <= 20"""


def unadvertised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advertiser's most viewed products that have no ad impressions.

    Without impressions they can never enter ``TOP_CTR``, despite visitor interest. Up to 20 are
    returned per advertiser as the best candidates for new ads.
    """
    return variants.unadvertised_products(Tables(spark, data_dir).logs)


UNADVERTISED_PRODUCTS_SQL = f"""
WITH {LOG_CTES},
candidates AS (
    SELECT advertiser_id, product_id, count(*) AS views, count(DISTINCT date) AS view_days
    FROM view_rows
    ANTI JOIN (FROM ad_rows WHERE type = 'impression') USING (advertiser_id, product_id)
    WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY advertiser_id
                             ORDER BY views DESC, product_id)::INT AS rank
FROM candidates QUALIFY rank <= 20"""
