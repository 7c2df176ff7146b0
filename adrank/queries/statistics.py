"""Statistics over the result tables: day-over-day list changes and agreement between models."""

from pyspark.sql import DataFrame, SparkSession

from adrank.analytics import list_trends
from adrank.models import TOP_CTR
from adrank.operators import changes
from adrank.operators import stats as figures
from adrank.queries.common_sql import STATS_CTES, STORED_CTES
from adrank.sources.tables import Tables


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the advertiser count, top five advertisers by list changes, and model match count.

    The single row covers all stored dates. It shows the service's reach, whose recommendations are
    least stable, and how often both models pick the same product for the same advertiser and day.
    """
    return figures.stats(Tables(spark, data_dir).rankings)


STATS_SQL = f"WITH {STORED_CTES}, {STATS_CTES} SELECT * FROM figures"


def union_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct advertisers across both models' result tables."""
    return figures.union_advertisers(Tables(spark, data_dir).rankings)


UNION_ADVERTISERS_SQL = f"WITH {STORED_CTES} SELECT DISTINCT advertiser_id FROM stored"


def total_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct advertisers across both models' result tables."""
    return figures.total_advertisers(Tables(spark, data_dir).rankings)


TOTAL_ADVERTISERS_SQL = (
    f"WITH {STORED_CTES}, {STATS_CTES} SELECT total_advertisers FROM figures"
)


def join_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the two models' rankings, keeping the metrics of both."""
    return figures.join_models(Tables(spark, data_dir).rankings)


JOIN_MODELS_SQL = """
SELECT * FROM stored_top_ctr JOIN stored_top_product USING (date, advertiser_id, product_id)"""


def model_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that both models recommend."""
    return figures.model_matches(Tables(spark, data_dir).rankings)


MODEL_MATCHES_SQL = f"SELECT count(*) AS model_matches FROM ({JOIN_MODELS_SQL})"


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two models' shared products and Jaccard similarity per advertiser and day.

    This breaks down the match count in ``stats``. Where ``jaccard`` is near 1, the choice of model
    hardly matters; where it is near 0, an A/B test is worth running.
    """
    return list_trends.model_agreement(Tables(spark, data_dir).rankings)


MODEL_AGREEMENT_SQL = f"""
WITH {STORED_CTES},
sides AS (
    SELECT date, advertiser_id,
           coalesce(list(product_id) FILTER (model = 'TOP_CTR'), []) AS by_ctr,
           coalesce(list(product_id) FILTER (model = 'TOP_PRODUCT'), []) AS by_views,
           list_sort(list_intersect(by_ctr, by_views)) AS matched
    FROM stored GROUP BY date, advertiser_id)
SELECT date, advertiser_id, len(by_ctr) AS ctr_rows, len(by_views) AS product_rows,
       len(matched) AS matches, matched, matches / (ctr_rows + product_rows - matches) AS jaccard
FROM sides"""


def daily_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each stored ``TOP_CTR`` list into a sorted array of product ids."""
    return changes.daily_product_sets(Tables(spark, data_dir).stored(TOP_CTR))


DAILY_PRODUCT_SETS_SQL = f"WITH {STORED_CTES}, {STATS_CTES} SELECT * FROM product_sets"


def pair_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each stored ``TOP_CTR`` list with the next calendar day's list."""
    return changes.pair_next_day(daily_product_sets(spark, data_dir))


PAIR_NEXT_DAY_SQL = f"WITH {STORED_CTES}, {STATS_CTES} SELECT * FROM day_pairs"


def filter_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ``TOP_CTR`` lists whose next-day list is different or missing."""
    return changes.filter_changed(pair_next_day(spark, data_dir))


FILTER_CHANGED_SQL = (
    f"{PAIR_NEXT_DAY_SQL} WHERE products IS DISTINCT FROM next_products"
)


def list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added to and removed from each stored ``TOP_CTR`` list the next day.

    This explains the change counts in ``stats`` and shows which ads would have to be swapped. If
    the next calendar day has no list, the list counts as changed and all its products as removed.
    """
    return changes.list_changes(Tables(spark, data_dir).stored(TOP_CTR))


LIST_CHANGES_SQL = f"""
SELECT *, products IS DISTINCT FROM next_products AS changed,
       [id FOR id IN coalesce(next_products, []) IF NOT list_contains(products, id)] AS entering,
       [id FOR id IN products IF NOT list_contains(coalesce(next_products, []), id)] AS leaving
FROM ({PAIR_NEXT_DAY_SQL})"""


def count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the day-over-day changes to each advertiser's ``TOP_CTR`` list."""
    return changes.count_changes(Tables(spark, data_dir).stored(TOP_CTR))


COUNT_CHANGES_SQL = f"WITH {STORED_CTES}, {STATS_CTES} SELECT * FROM change_counts"


def top_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five advertisers whose ``TOP_CTR`` lists change most often."""
    return changes.top_changers(Tables(spark, data_dir).stored(TOP_CTR))


TOP_CHANGERS_SQL = f"WITH {STORED_CTES}, {STATS_CTES} SELECT * FROM changers"


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored product's rank in its list and its rank change since the previous day.

    The tables store scores but not ranks, so rank changes have to be derived. ``previous_rank`` is
    null for a product that was not listed on the previous calendar day.
    """
    return list_trends.rank_movements(Tables(spark, data_dir).rankings)


RANK_MOVEMENTS_SQL = f"""
WITH {STORED_CTES},
earlier AS (
    SELECT model, date + 1 AS date, advertiser_id, product_id, rank AS previous_rank FROM placed)
SELECT model, date, advertiser_id, product_id, rank, previous_rank,
       previous_rank - rank AS places_gained
FROM placed LEFT JOIN earlier USING (model, date, advertiser_id, product_id)"""


def product_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks of consecutive days on which each product was recommended.

    Long streaks indicate consistent performers and short ones indicate noise. Any day without the
    product ends a streak, even a day on which the model did not run.
    """
    return list_trends.recommendation_streaks(Tables(spark, data_dir).rankings)


PRODUCT_STREAKS_SQL = f"""
WITH {STORED_CTES},
starts AS (
    SELECT *, CASE WHEN lag(date) OVER series IS DISTINCT FROM date - 1 THEN date END AS start
    FROM placed WINDOW series AS (PARTITION BY model, advertiser_id, product_id ORDER BY date)),
runs AS (
    SELECT *, max(start) OVER (PARTITION BY model, advertiser_id, product_id ORDER BY date)
              AS first_date
    FROM starts)
SELECT model, advertiser_id, product_id, first_date, max(date) AS last_date,
       count(*)::INT AS streak_days, max(coalesce(ctr, views)) AS best_score
FROM runs GROUP BY ALL"""
