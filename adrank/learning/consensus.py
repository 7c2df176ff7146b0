"""Aggregate daily rankings into one strength per product with the Bradley-Terry model.

Each pair of products in a list is a comparison (a game), won by the product with more views. Each
minorise-maximise (MM) iteration needs, per entry, the sum of ``1 / (own + other strength)`` over
its list. Computing that sum in a separable form avoids generating the pairs, so the cost is linear
in the number of entries and neither a long list nor a large advertiser has to fit in one task.

Advertisers are independent, so those below a size threshold are shuffled once and fitted within
a partition. Only the larger ones need a shuffle in every iteration.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    collect_list,
    exp,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from adrank.functions.arrays import json_literal
from adrank.functions.text import is_placeholder
from adrank.learning.strengths import fit_advertisers, reciprocal_terms
from adrank.operators.skew import lookup_join, salted_join
from adrank.schemas import KEY, LIST_KEY, PRODUCT_KEY
from adrank.session import materialize

BLOCKS_PER_TASK = 50

_SCORES_SCHEMA = "advertiser_id string, product_id string, games bigint, wins double, strength double"


def consensus_scores(
    stored_top_product: DataFrame, iterations: int = 10, entries_per_block: int = 1_000
) -> DataFrame:
    """Compute each product's ``games``, ``wins`` (0.5 per tie) and ``strength`` over all dates.

    Advertisers with more than ``BLOCKS_PER_TASK * entries_per_block`` entries are split across
    tasks, as are their long lists. This does not affect the result.
    """
    entries = (
        stored_top_product.filter(~is_placeholder()).select(*KEY, "views").dropna()
    )
    entry_counts = entries.groupBy("advertiser_id").count()
    is_large = col("count") > BLOCKS_PER_TASK * entries_per_block
    large_advertisers = materialize(entry_counts.filter(is_large).drop("count"))
    if large_advertisers.isEmpty():
        return _fit_per_partition(entries, iterations)
    unskewed_entries, skewed_entries = (
        lookup_join(entries, large_advertisers, ["advertiser_id"], how)
        for how in ("left_anti", "left_semi")
    )
    skewed_scores = _fit_distributed(
        materialize(skewed_entries), iterations, entries_per_block
    )
    return _fit_per_partition(unskewed_entries, iterations).unionByName(skewed_scores)


def _fit_per_partition(entries: DataFrame, iterations: int) -> DataFrame:
    return (
        entries.repartition("advertiser_id")
        .withColumns(_game_stats(lit(1)))
        .drop("views")
        .sortWithinPartitions("advertiser_id", "date")
        .mapInArrow(partial(fit_advertisers, iterations=iterations), _SCORES_SCHEMA)
    )


def _fit_distributed(
    entries: DataFrame, iterations: int, entries_per_block: int
) -> DataFrame:
    tie_groups = (
        entries.groupBy(*LIST_KEY, "views")
        .count()
        .withColumns(_game_stats(col("count")))
    )
    num_blocks = ceil((col("games") + 1) / entries_per_block)
    block_id = pmod(xxhash64("product_id"), num_blocks)
    block_assignment = struct(
        "date", block_id.alias("block"), num_blocks.alias("blocks")
    )
    scores = materialize(
        salted_join(entries, tie_groups, [*LIST_KEY, "views"], "product_id")
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
            collect_list(block_assignment).alias("seats"),
        )
        .withColumn("strength", lit(1.0))
    )
    for _ in range(iterations):
        min_strength, max_strength = scores.agg(
            F.min("strength"), F.max("strength")
        ).first()
        terms = reciprocal_terms(2 * (min_strength or 1), 2 * (max_strength or 1))
        scores = materialize(_update_strengths(scores, terms))
    return scores.drop("seats")


def _update_strengths(scores: DataFrame, terms: list[dict[str, float]]) -> DataFrame:
    """Run one MM iteration, using ``1 / (a + b) = sum(weight * exp(-rate * a) * exp(-rate * b))``.

    The terms are passed as data, not inlined in the plan, so iterations reuse the generated code.
    """
    terms_array = json_literal(terms, "array<struct<rate:double,weight:double>>")
    entries = scores.select(*PRODUCT_KEY, "strength", inline("seats"))
    strength = col("strength")
    term_values = zip_with(
        "moments", terms_array["rate"], lambda moment, r: moment * exp(-r * strength)
    )
    # The moments include the product itself, so subtract the self-comparison.
    reciprocal_sum = aggregate(term_values, -1 / (2 * strength), _add)
    entries_with_moments = entries.join(
        _compute_moments(entries, terms_array), [*LIST_KEY, "block"]
    )
    opponent_sums = entries_with_moments.groupBy(*PRODUCT_KEY).agg(
        F.sum(reciprocal_sum).alias("opposition")
    )

    # The prior adds one win and one loss against an opponent of strength 1.
    updated_strength = (col("wins") + 1) / (2 / (strength + 1) + col("opposition"))
    updated_scores = scores.join(opponent_sums, list(PRODUCT_KEY)).withColumn(
        "strength", updated_strength
    )
    return updated_scores.drop("opposition")


def _compute_moments(entries: DataFrame, terms: Column) -> DataFrame:
    """Sum ``weight * exp(-rate * strength)`` per list and term, replicated to every ``block``."""

    def compute_block_moment(term: Column) -> Column:
        exp_sum = aggregate(
            "strengths", lit(0.0), lambda acc, s: acc + exp(-term["rate"] * s)
        )
        return term["weight"] * exp_sum

    zeros = array_repeat(lit(0.0), size(terms))
    moments = aggregate("by_block", zeros, lambda a, b: zip_with(a, b, _add))
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    return (
        entries.groupBy(*LIST_KEY, "block", "blocks")
        .agg(collect_list("strength").alias("strengths"))
        .groupBy(*LIST_KEY, "blocks")
        .agg(collect_list(transform(terms, compute_block_moment)).alias("by_block"))
        .withColumn("moments", moments)
        .select(*LIST_KEY, "moments", block_ids.alias("block"))
    )


def _add(a: Column, b: Column) -> Column:
    return a + b


def _game_stats(product_count: Column) -> dict[str, Column]:
    """Return per-product games and wins in a list; each row covers ``product_count`` tied products."""
    list_window = Window.partitionBy(*LIST_KEY)
    views_window = list_window.orderBy("views")
    tie_count = F.sum(product_count).over(
        views_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return {
        "games": F.sum(product_count).over(list_window) - 1,
        "wins": F.sum(product_count).over(views_window) - (tie_count + 1) / 2,
    }
