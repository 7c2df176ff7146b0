"""Detect data quality issues that pass the log filters and bias the rankings."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from adrank.functions.text import normalize_id, strip_leading_zeros
from adrank.models import LIST_SIZE, MODELS, Model
from adrank.operators.counts import view_counts
from adrank.operators.events import Logs, filter_active
from adrank.operators.ranking import rank_log, union_rankings
from adrank.operators.repeats import deduplicate_events
from adrank.operators.skew import salted_join
from adrank.schemas import KEY, PRODUCT_KEY
from adrank.session import materialize


def redelivery_impact(
    logs: Logs, days: Collection[date], k: int = LIST_SIZE
) -> DataFrame:
    """Return the list entries that change when redelivered events are deduplicated.

    ``effect`` is ``lifted`` for an entry that is listed only when duplicates are counted, and
    ``displaced`` for one that is listed only after deduplication.
    """

    def diff_rankings(model: Model) -> DataFrame:
        def get_ranked_keys(log: DataFrame, flag_column: str) -> DataFrame:
            ranking = rank_log(model, log, logs.advertisers, days, k)
            return ranking.select(*KEY, lit(True).alias(flag_column))

        raw_keys = get_ranked_keys(logs.of(model), "as_logged")
        deduplicated_keys = get_ranked_keys(
            deduplicate_events(logs.of(model)), "cleaned"
        )
        effect = when(col("cleaned").isNull(), "lifted").otherwise("displaced")
        return (
            raw_keys.join(deduplicated_keys, list(KEY), "full")
            .filter(col("as_logged").isNull() | col("cleaned").isNull())
            .select(*KEY, effect.alias("effect"))
        )

    return union_rankings({model: diff_rankings(model) for model in MODELS})


def split_product_ids(product_views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Find product ids that are likely variants of a more viewed id of the same advertiser.

    Variants differ only in surrounding spaces, ASCII letter case, or a number's leading zeros.
    ``main_id`` is the most viewed variant (lowest id on a tie), and ``joint_views`` is the total
    across all variants.
    """
    normalized_id = strip_leading_zeros(normalize_id(col("product_id")))
    products = materialize(
        view_counts(product_views, by=PRODUCT_KEY).withColumn("spelling", normalized_id)
    )
    variant_groups = (
        products.groupBy("advertiser_id", "spelling")
        .agg(
            min_by("product_id", struct(-col("views"), "product_id")).alias("main_id"),
            F.sum("views").alias("joint_views"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    active_groups = filter_active(variant_groups, advertisers)
    return (
        salted_join(
            products,
            active_groups,
            ["advertiser_id", "spelling"],
            spread_by="product_id",
        )
        .filter(col("product_id") != col("main_id"))
        .select(*PRODUCT_KEY, "views", "main_id", "joint_views")
    )
