"""Alternative product ranking methods. All return a ``rank`` column and none adds placeholders."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from adrank.functions.dates import decay_factor, trailing_period_end_dates
from adrank.functions.rates import capped_clicks, wilson_lower_bound
from adrank.models import LIST_SIZE, Rankings
from adrank.operators.counts import CTR_EVENT_TYPES, ad_counts, sum_by, view_counts
from adrank.operators.events import Logs, filter_active, filter_period
from adrank.operators.ranking import ranking_order, top_k, top_k_by_ctr
from adrank.operators.spreading import repartition_for_expansion
from adrank.operators.stored_lists import (
    MODEL_LIST_KEY,
    drop_placeholders,
    stored_ranking_order,
)
from adrank.schemas import KEY, LIST_KEY, PRODUCT_KEY


def rolling_top_ctr(
    ads_views: DataFrame,
    advertisers: DataFrame,
    start: date,
    end: date,
    period_days: int = 7,
    k: int = LIST_SIZE,
) -> DataFrame:
    """Rank products daily by CTR over a trailing period, which gives more stable lists."""
    lookback_start = start - timedelta(days=period_days - 1)
    daily = ad_counts(ads_views, lookback_start, end)
    # The event count is an upper bound on the daily rows, and only needs a scan of the dates.
    max_rows = period_days * filter_period(ads_views, lookback_start, end).count()
    # Repartition by product first so each daily count is shuffled once, not once per period.
    periods = repartition_for_expansion(daily, PRODUCT_KEY, max_rows).withColumn(
        "date", explode(trailing_period_end_dates(col("date"), period_days, start, end))
    )
    ranked = top_k_by_ctr(sum_by(periods, KEY, CTR_EVENT_TYPES), k)
    return filter_active(ranked, advertisers, skewed=False)


def decayed_top_product(
    product_views: DataFrame,
    advertisers: DataFrame,
    as_of: date,
    half_life_days: float = 7,
    k: int = LIST_SIZE,
) -> DataFrame:
    """Rank each advertiser's products by all views up to ``as_of``, with exponential time decay."""
    weight = decay_factor("date", lit(as_of), half_life_days)
    scores = (
        view_counts(product_views, last=as_of)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("views").alias("views"),
            F.round(F.sum(col("views") * weight), 6).alias("score"),
        )
    )
    ranked = top_k(scores, ["advertiser_id"], ranking_order("score"), k)
    return filter_active(ranked, advertisers, skewed=False)


def confident_top_ctr(
    ads_views: DataFrame, advertisers: DataFrame, z: float = 1.96, k: int = LIST_SIZE
) -> DataFrame:
    """Rank products daily by the Wilson lower bound on CTR, which penalizes small samples."""
    lower_bound = wilson_lower_bound(capped_clicks(), col("impression"), z)
    clicked = ad_counts(ads_views).filter(capped_clicks() > 0)
    scores = clicked.withColumn("lower_bound", F.round(lower_bound, 9))
    ranked = top_k(scores, LIST_KEY, ranking_order("lower_bound"), k)
    return filter_active(ranked, advertisers, skewed=False)


def blended_recommendations(rankings: Rankings, k: int = LIST_SIZE) -> DataFrame:
    """Merge both models' stored lists by Borda count: rank ``n`` scores ``k + 1 - n`` points."""
    scores = (
        top_k(drop_placeholders(rankings), MODEL_LIST_KEY, stored_ranking_order(), k)
        # At most 2 * k rows per list remain, so the aggregation and top-k can share one shuffle.
        .repartition(*LIST_KEY)
        .groupBy(*KEY)
        .agg(
            F.sum(k + 1 - col("rank")).cast("int").alias("points"),
            count("*").cast("int").alias("model_count"),
        )
    )
    return top_k(scores, LIST_KEY, ranking_order("points"), k)


def unadvertised_products(logs: Logs, k: int = LIST_SIZE) -> DataFrame:
    """Return each advertiser's most viewed products that have no ad impressions."""
    viewed = (
        view_counts(logs.product_views)
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("views").alias("views"), count("*").alias("view_days"))
    )
    advertised = ad_counts(logs.ads_views, by=PRODUCT_KEY).filter("impression > 0")
    unadvertised = viewed.join(advertised, list(PRODUCT_KEY), "left_anti")
    ranked = top_k(unadvertised, ["advertiser_id"], ranking_order("views"), k)
    return filter_active(ranked, logs.advertisers, skewed=False)
