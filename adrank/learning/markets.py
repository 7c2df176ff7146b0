"""Assign advertisers to markets based on catalogue overlap.

A market is identified by a large advertiser, its leader. Each product votes for the largest
advertisers that list it, and each advertiser gets a weighted membership in its products' top-voted
markets. Votes are downweighted by the product's advertiser count and the leader's catalogue size,
so an advertiser that sells everything does not dominate all markets. Advertisers are joined only
to their own products' votes, which avoids an all-pairs join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, sqrt

from adrank.operators.ranking import top_k
from adrank.operators.skew import salted_join
from adrank.session import materialize

# Every advertiser has a small weight in this market. Its empty ID cannot match an advertiser's.
GLOBAL_MARKET = ""
GLOBAL_MARKET_WEIGHT = 0.01

LEADERS_PER_PRODUCT = 4
MARKETS_PER_ADVERTISER = 4


def assign_markets(catalogues: DataFrame) -> DataFrame:
    """Return each advertiser's catalogue ``size`` and its ``weight`` in each assigned ``market``."""
    catalogue_sizes = materialize(
        catalogues.groupBy("advertiser_id").agg(count("*").alias("size"))
    )
    entries = materialize(
        salted_join(catalogues, catalogue_sizes, ["advertiser_id"], "product_id")
    )
    votes = (
        salted_join(
            entries, _compute_leader_votes(entries), ["product_id"], "advertiser_id"
        )
        .filter(col("market") != col("advertiser_id"))
        .groupBy("advertiser_id", "size", "market")
        .agg(F.sum("vote").cast("double").alias("votes"))
    )
    top_markets = top_k(
        votes, ["advertiser_id"], [desc("votes"), "market"], MARKETS_PER_ADVERTISER
    )
    weight = col("votes") / F.sum("votes").over(Window.partitionBy("advertiser_id"))
    return top_markets.select(
        "advertiser_id", "size", "market", weight.alias("weight")
    ).union(
        catalogue_sizes.select(
            "advertiser_id", "size", lit(GLOBAL_MARKET), lit(GLOBAL_MARKET_WEIGHT)
        )
    )


def _compute_leader_votes(entries: DataFrame) -> DataFrame:
    """Compute each product's votes as decimals, so sums are order-independent and stable on retry."""
    leaders = top_k(
        entries, ["product_id"], [desc("size"), "advertiser_id"], LEADERS_PER_PRODUCT
    )
    vote = (1 / col("count") / sqrt("size")).cast("decimal(19, 18)")
    return leaders.join(entries.groupBy("product_id").count(), "product_id").select(
        "product_id", col("advertiser_id").alias("market"), vote.alias("vote")
    )
