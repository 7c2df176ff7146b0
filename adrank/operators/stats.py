"""Statistics over both result tables. Placeholders are counted as regular products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from adrank.functions.arrays import nest_records
from adrank.models import TOP_CTR, TOP_PRODUCT, Rankings
from adrank.operators.changes import TOP_CHANGERS_LIMIT, top_changers
from adrank.operators.ranking import union_all, union_rankings
from adrank.schemas import KEY


def union_advertisers(rankings: Rankings) -> DataFrame:
    """Return the distinct advertisers across both models and all dates."""
    return union_rankings(rankings).select("advertiser_id").distinct()


def total_advertisers(rankings: Rankings) -> DataFrame:
    """Return one row with the number of distinct advertisers across both tables."""
    return union_advertisers(rankings).agg(count("*").alias("total_advertisers"))


def join_models(rankings: Rankings) -> DataFrame:
    """Inner join the two models' rankings on ``KEY``, keeping the metrics of both."""
    return rankings[TOP_CTR].join(rankings[TOP_PRODUCT], list(KEY))


def model_matches(rankings: Rankings) -> DataFrame:
    """Return one row with the number of keys present in both tables."""
    return join_models(rankings).agg(count("*").alias("model_matches"))


def stats(rankings: Rankings, n: int = TOP_CHANGERS_LIMIT) -> DataFrame:
    """Return one row with the advertiser count, ``TOP_CTR`` top changers and model match count."""
    combined_stats = union_all(
        total_advertisers(rankings),
        top_changers(rankings[TOP_CTR], n),
        model_matches(rankings),
    )
    changers = nest_records(
        ["advertiser_id", "changes"],
        key=[-col("changes"), col("advertiser_id")],
        where=col("changes").isNotNull(),
    )
    return combined_stats.agg(
        F.max("total_advertisers").alias("total_advertisers"),
        changers.alias("top_changers"),
        F.max("model_matches").alias("model_matches"),
    )
