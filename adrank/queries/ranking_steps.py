"""Queries that expose each step of the ranking pipeline, for inspecting intermediate results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from adrank.functions import dates
from adrank.models import TOP_CTR
from adrank.operators import counts, events, ordering, ranking
from adrank.queries.common_sql import LOG_CTES
from adrank.queries.defaults import FIRST_DAY, LAST_DAY, RUN_DATE
from adrank.schemas import PRODUCT_KEY
from adrank.sources.tables import Tables

_AD_COLUMNS = "advertiser_id, product_id, type, date, received_at"


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the ad log with its event count and parsed timestamp."""
    counts_df = (
        Tables(spark, data_dir)
        .ads_views.groupBy("date")
        .agg(count("*").alias("events"))
    )
    return counts_df.withColumn("parsed", dates.parse_event_date(col("date")))


PARSE_EVENT_DATE_SQL = r"""
SELECT date, count(*) AS events,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND date >= '0001'
            THEN try_cast(date AS TIMESTAMP) END AS parsed
FROM ads_views GROUP BY date"""


def resolve_run_date(
    spark: SparkSession, data_dir: str, run_date: date | None = RUN_DATE
) -> DataFrame:
    """Return the resolved run date (today if ``None``) and its ad event count."""
    resolved_date = dates.resolve_run_date(run_date)
    events_df = events.filter_run_date(Tables(spark, data_dir).ads_views, resolved_date)
    return events_df.agg(
        lit(resolved_date).alias("run_date"), count("*").alias("events")
    )


RESOLVE_RUN_DATE_SQL = f"""
WITH {LOG_CTES}
SELECT DATE '{RUN_DATE}' AS run_date, count(*) AS events FROM dated_ads WHERE date = '{RUN_DATE}'"""


def filter_run_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the run date's ad events for all advertisers, active or not."""
    return events.filter_run_date(Tables(spark, data_dir).ads_views, run_date)


FILTER_RUN_DATE_SQL = (
    f"WITH {LOG_CTES} SELECT {_AD_COLUMNS} FROM dated_ads WHERE date = '{RUN_DATE}'"
)


def distinct_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct active advertiser ids, excluding null and empty values."""
    return events.distinct_advertisers(Tables(spark, data_dir).advertisers)


DISTINCT_ADVERTISERS_SQL = f"WITH {LOG_CTES} SELECT * FROM active"


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product views for active advertisers."""
    tables = Tables(spark, data_dir)
    return events.filter_active(tables.product_views, tables.advertisers)


FILTER_ACTIVE_SQL = (
    f"WITH {LOG_CTES} FROM product_views SEMI JOIN active USING (advertiser_id)"
)


def filter_events(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the run date's ad events for active advertisers."""
    tables = Tables(spark, data_dir)
    return events.filter_events(tables.ads_views, tables.advertisers, run_date)


FILTER_EVENTS_SQL = (
    f"WITH {LOG_CTES} SELECT {_AD_COLUMNS} FROM ad_rows WHERE date = '{RUN_DATE}'"
)


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ad events per day, advertiser, product and type, including inactive advertisers."""
    return counts.count_by_type(events.filter_period(Tables(spark, data_dir).ads_views))


COUNT_BY_TYPE_SQL = f"""
WITH {LOG_CTES}
SELECT date, advertiser_id, product_id, type, count(*) AS event_count FROM dated_ads
WHERE advertiser_id IS NOT NULL AND product_id IS NOT NULL AND type IS NOT NULL GROUP BY ALL"""


def pivot_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and impressions per day, active advertiser and product."""
    tables = Tables(spark, data_dir)
    return events.filter_active(counts.ad_counts(tables.ads_views), tables.advertisers)


PIVOT_EVENT_COUNTS_SQL = f"WITH {LOG_CTES} SELECT * EXCLUDE (ctr) FROM ad_counts"


def count_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per day, active advertiser and product."""
    tables = Tables(spark, data_dir)
    return events.filter_active(
        counts.view_counts(tables.product_views), tables.advertisers
    )


COUNT_VIEWS_SQL = f"WITH {LOG_CTES} SELECT * FROM view_counts"


def safe_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily counts with their CTR, which is 0 when there are no impressions."""
    return counts.with_ctr(pivot_event_counts(spark, data_dir))


SAFE_CTR_SQL = f"WITH {LOG_CTES} SELECT * FROM ad_counts"


def filter_positive_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts for products with a positive CTR, the candidates for ``TOP_CTR``."""
    return ranking.filter_positive_ctr(safe_ctr(spark, data_dir))


FILTER_POSITIVE_CTR_SQL = f"{SAFE_CTR_SQL} WHERE ctr > 0"


def sort_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort viewed products by advertiser, then views descending, and add global row numbers."""
    tables = Tables(spark, data_dir)
    totals_df = counts.view_counts(tables.product_views, by=PRODUCT_KEY)
    active_df = events.filter_active(totals_df, tables.advertisers)
    return ordering.add_row_numbers(
        ordering.sort_by_score(active_df, "views"), "position"
    )


SORT_BY_SCORE_SQL = f"""
WITH {LOG_CTES}
SELECT row_number() OVER (ORDER BY advertiser_id, views DESC, product_id) AS position, *
FROM (SELECT advertiser_id, product_id, sum(views)::BIGINT AS views
      FROM view_counts GROUP BY ALL)"""


def top_k_by_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by positive CTR per advertiser and day, with their ranks."""
    return ranking.top_k_by_ctr(pivot_event_counts(spark, data_dir))


TOP_K_BY_CTR_SQL = f"WITH {LOG_CTES} SELECT * FROM best_by_ctr WHERE rank <= 20"


def top_k_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by views per advertiser and day, with their ranks."""
    return ranking.top_k_by_views(count_views(spark, data_dir))


TOP_K_BY_VIEWS_SQL = f"WITH {LOG_CTES} SELECT * FROM best_by_views WHERE rank <= 20"


def stamp_run_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the expected ``TOP_CTR`` list keys: each active advertiser with the run date."""
    return events.with_run_date(distinct_advertisers(spark, data_dir), run_date)


STAMP_RUN_DATE_SQL = f"WITH {LOG_CTES} SELECT *, DATE '{RUN_DATE}' AS date FROM active"


def placeholder_rows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return a ``TOP_CTR`` placeholder row for each active advertiser on the run date."""
    return ranking.placeholder_rows(stamp_run_date(spark, data_dir, run_date), TOP_CTR)


PLACEHOLDER_ROWS_SQL = f"""
SELECT date, advertiser_id, '-' AS product_id, 0::BIGINT AS click, 0::BIGINT AS impression,
       0::DOUBLE AS ctr
FROM ({STAMP_RUN_DATE_SQL})"""


def fill_missing_ctr(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return a period's ``TOP_CTR`` lists, with placeholders for active advertisers without one."""
    tables = Tables(spark, data_dir)
    return ranking.top_ctr(
        tables.ads_views, tables.advertisers, dates.day_range(first, last)
    )


FILL_MISSING_CTR_SQL = f"WITH {LOG_CTES} SELECT * FROM ctr_ranking"


def fill_missing_product(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Return a period's ``TOP_PRODUCT`` lists, with placeholders where no view has a product id."""
    tables = Tables(spark, data_dir)
    days = dates.day_range(first, last)
    return ranking.top_product(tables.product_views, tables.advertisers, days)


FILL_MISSING_PRODUCT_SQL = f"WITH {LOG_CTES} SELECT * FROM view_ranking"


def top_ctr(spark: SparkSession, data_dir: str, run_date: date = RUN_DATE) -> DataFrame:
    """Compute the run date's ``TOP_CTR`` ranking from the log without writing any output."""
    tables = Tables(spark, data_dir)
    return ranking.top_ctr(tables.ads_views, tables.advertisers, [run_date])


TOP_CTR_SQL = f"{FILL_MISSING_CTR_SQL} WHERE date = '{RUN_DATE}'"


def top_product(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the run date's ``TOP_PRODUCT`` ranking from the log without writing any output."""
    tables = Tables(spark, data_dir)
    return ranking.top_product(tables.product_views, tables.advertisers, [run_date])


TOP_PRODUCT_SQL = f"{FILL_MISSING_PRODUCT_SQL} WHERE date = '{RUN_DATE}'"
