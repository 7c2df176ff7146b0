"""Suggest products that an advertiser has no views for yet but is likely to get views for next.

Candidates are the most popular products in the advertiser's markets that are not in its catalogue,
with the network-wide ranking as a fallback. Advertisers are never compared pairwise, so the cost is
linear in total catalogue size, even when a product or a market covers much of the network.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, least, lit, sequence

from adrank.functions.rates import safe_divide, total
from adrank.learning.markets import GLOBAL_MARKET, assign_markets
from adrank.learning.training import EvaluationResult, write_report
from adrank.operators.counts import filter_has_product
from adrank.operators.events import filter_active, filter_period
from adrank.operators.ordering import rank_in_groups
from adrank.operators.ranking import ranking_order, top_k
from adrank.operators.skew import salted_join
from adrank.schemas import PRODUCT_KEY
from adrank.session import materialize

PLACES_PER_BLOCK = 10_000


def suggest_products(
    product_views: DataFrame,
    advertisers: DataFrame,
    first: date,
    last: date,
    output_dir: str,
    k: int = 10,
) -> EvaluationResult:
    """Suggest from views before ``first`` and evaluate on new pairs from ``first`` to ``last``.

    The report compares the targets found with those reachable with ``k`` products per advertiser.
    """
    counts = (
        filter_period(filter_has_product(product_views), last=last)
        .groupBy(*PRODUCT_KEY)
        .agg(count_if(col("date") < first).alias("views"))
    )
    pairs = materialize(filter_active(counts, advertisers))
    train_pairs = pairs.filter(col("views") > 0)
    suggestions = materialize(suggest_from_catalogues(train_pairs, k))

    targets = (
        pairs.filter(col("views") == 0)
        .join(
            train_pairs.select("advertiser_id").distinct(), "advertiser_id", "left_semi"
        )
        .join(train_pairs.select("product_id").distinct(), "product_id", "left_semi")
    )
    metrics = (
        targets.join(suggestions, list(PRODUCT_KEY), "left")
        .groupBy("advertiser_id")
        .agg(count("*").alias("targets"), count("rank").alias("found"))
        .withColumn("reachable", least("targets", lit(k)))
        .agg(*(total(name).alias(name) for name in ("targets", "found", "reachable")))
        .withColumns(
            {
                f"share_{name}": safe_divide(name, "targets")
                for name in ("found", "reachable")
            }
        )
    )
    return EvaluationResult(suggestions, write_report(metrics, output_dir))


def suggest_from_catalogues(catalogues: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` top new products per advertiser, based on all advertisers' ``views``."""
    memberships = materialize(assign_markets(catalogues))
    popularity = materialize(_score_market_popularity(catalogues, memberships))
    market_rankings = rank_in_groups(popularity, ["market"], ranking_order("score"))
    candidates = (
        salted_join(
            _candidate_ranks(memberships, k),
            market_rankings,
            ["market", "rank"],
            "advertiser_id",
        )
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum(col("weight") * col("score")).alias("score"))
    )
    new_candidates = candidates.join(catalogues, list(PRODUCT_KEY), "left_anti")
    return top_k(new_candidates, ["advertiser_id"], ranking_order("score"), k)


def _score_market_popularity(
    catalogues: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Score each product in a market by the weighted share of members that carry it."""
    markets = (
        memberships.select("market").filter(col("market") != GLOBAL_MARKET).distinct()
    )
    leaders = markets.selectExpr("market AS advertiser_id", "market", "1D AS weight")
    member_weights = memberships.drop("size").unionByName(leaders)
    market_sizes = member_weights.groupBy("market").agg(
        (F.sum("weight") + 1).alias("members")
    )
    product_weights = (
        salted_join(
            catalogues, member_weights, ["advertiser_id"], "product_id"
        ).groupBy("market", "product_id")
        # Dampen views: the number of advertisers is far more predictive than one advertiser's volume.
        .agg(F.sum(col("weight") * F.pow("views", 0.25)).alias("holders"))
    )
    shares = salted_join(
        materialize(product_weights), market_sizes, ["market"], "product_id"
    )
    return shares.selectExpr("market", "product_id", "holders / members AS score")


def _candidate_ranks(memberships: DataFrame, k: int) -> DataFrame:
    """Explode each membership into ranks 1 to ``size + k``, which cover its top new products.

    Ranks are generated in blocks so that a very large catalogue is spread over many tasks.
    """
    max_rank = col("size") + k
    block_end = least(col("start") + PLACES_PER_BLOCK - 1, max_rank)
    return (
        memberships.withColumn(
            "start", explode(sequence(lit(1), max_rank, lit(PLACES_PER_BLOCK)))
        )
        .repartition("advertiser_id", "start")
        .withColumn("rank", explode(sequence("start", block_end)))
        .drop("size", "start")
    )
