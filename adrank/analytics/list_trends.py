"""Compare stored recommendation lists across models and over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    lag,
    row_number,
    sort_array,
    when,
)

from adrank.functions.dates import date_ordered_window, shift_date
from adrank.models import TOP_CTR, TOP_PRODUCT, Rankings
from adrank.operators.ordering import rank_in_groups
from adrank.operators.ranking import union_rankings
from adrank.operators.stored_lists import (
    MODEL_LIST_KEY,
    model_score,
    drop_placeholders,
    stored_ranking_order,
)
from adrank.schemas import KEY, LIST_KEY, PRODUCT_KEY


def model_agreement(rankings: Rankings) -> DataFrame:
    """Return both models' shared products and Jaccard similarity, per advertiser and day."""
    products = (
        union_rankings(rankings)
        .groupBy(*KEY)
        .agg(
            bool_or(col("model") == TOP_CTR.name).alias("by_ctr"),
            bool_or(col("model") == TOP_PRODUCT.name).alias("by_views"),
        )
    )
    in_both = col("by_ctr") & col("by_views")
    return products.groupBy(*LIST_KEY).agg(
        count_if("by_ctr").alias("ctr_rows"),
        count_if("by_views").alias("product_rows"),
        count_if(in_both).alias("matches"),
        sort_array(collect_list(when(in_both, col("product_id")))).alias("matched"),
        (count_if(in_both) / count("*")).alias("jaccard"),
    )


def rank_movements(rankings: Rankings) -> DataFrame:
    """Compare each product's rank in its list with its rank on the previous calendar day."""
    window = date_ordered_window("model", *PRODUCT_KEY)
    has_previous_day = lag("date").over(window) == shift_date("date", -1)
    return (
        rank_in_groups(
            drop_placeholders(rankings), MODEL_LIST_KEY, stored_ranking_order()
        )
        .select("model", *KEY, "rank")
        .withColumn("previous_rank", when(has_previous_day, lag("rank").over(window)))
        .withColumn("places_gained", col("previous_rank") - col("rank"))
    )


def recommendation_streaks(rankings: Rankings) -> DataFrame:
    """Return each streak of consecutive days a product was recommended, with its best score."""
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    streak_id = date_sub(
        "date", row_number().over(date_ordered_window("model", *PRODUCT_KEY))
    )
    return (
        drop_placeholders(rankings)
        .withColumn("run", streak_id)
        .groupBy("model", *PRODUCT_KEY, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("streak_days"),
            F.max(model_score()).alias("best_score"),
        )
        .drop("run")
    )
