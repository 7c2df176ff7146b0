"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Per-document sampling rates minimize relative entropy to a uniform rate of 1, subject to lying
between 0 and a cap and meeting each source's token target. The solution is ``min(cap, exp(tilt *
size))`` with one exponential tilt per source. The tilts minimize a convex dual whose gradient is
sampled tokens minus the target, and whose Hessian is diagonal. Rates change fastest for long
documents, so few documents need to be dropped or repeated to meet the targets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from adrank.llm.columns import (
    WORD_PATTERN,
    count_matches,
    text_or_empty,
    record,
    unwrap_rows,
    wrap_rows,
)
from adrank.llm.kernels.rounding import round_to_copies
from adrank.llm.numbering import (
    with_group_position,
    row_hash,
    with_random_fraction,
    slice_offsets,
)
from adrank.monitoring import logger
from adrank.session import materialize

TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 60


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and the number of ``copies`` to sample.

    The token budget is ``total_share`` of the total size, split according to each ``source``'s
    ``weight`` in ``weights``. Targets are capped at ``max_copies`` times the source size, and any
    excess is redistributed to the other sources. ``size`` is a document's token count and defaults
    to its word count. ``copies`` is the sampling rate rounded up or down so that each source misses
    its target by at most half the size of its longest document.

    Null is treated as a regular source, and a source without a weight gets no tokens. A null or
    empty text has size 0 and one copy. Among documents with the same source and size, a seeded hash
    of ``doc_id`` (or of all columns if it is null) determines which are rounded up. Duplicate rows
    count as separate documents. Empty input produces empty output. Other columns pass through,
    except that those named like the new columns are overwritten.
    """
    if total_share < 0 or max_copies < 1:
        raise ValueError(
            "the share must not be negative, and at least one copy must be allowed"
        )
    size = (
        count_matches(text_or_empty("text"), WORD_PATTERN)
        if size is None
        else coalesce(size, lit(0))
    )
    stratum_key = record(source=struct("source"), size=size.cast("long"))
    wrapped = with_random_fraction(wrap_rows(documents, group=stratum_key), seed)

    # Documents in a (source, size) stratum share a rate, so the solver only needs their count.
    offsets = materialize(slice_offsets(wrapped))
    first_slices = offsets.filter(col("first") == 0)
    strata = materialize(
        first_slices.select("group.*", col("group_size").alias("documents"))
    )
    tilts = _solve_tilts(
        strata,
        _compute_source_targets(strata, weights, total_share, max_copies),
        max_copies,
    )
    quotas = _allocate_quotas(strata, tilts, max_copies)

    numbered = with_group_position(wrapped, offsets.join(quotas, "group"), row_hash())
    copies = expr("int((quota + group_size - 1 - position) div group_size)")
    mixed = numbered.withColumns({"size": col("group.size"), "copies": copies})
    return unwrap_rows(mixed, "size", "source_size", "target", "rate", "copies")


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    repeats = explode(array_repeat(lit(0), col("copies")))
    return unwrap_rows(wrap_rows(mixed, repeat=repeats))


def _compute_source_targets(
    strata: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise tokens per unit weight until capped targets meet the budget."""
    size = col("size")
    tokens = col("size") * col("documents")
    weights_by_source = weights.groupBy(struct("source").alias("source"))
    source_stats = materialize(
        strata.groupBy("source")
        .agg(
            F.sum(tokens).alias("source_size"),
            F.min(when(size > 0, size)).alias("shortest"),
            F.max(when(size > 0, size)).alias("longest"),
            try_divide(F.sum(tokens * size.cast("double")), F.sum(tokens)).alias(
                "typical"
            ),
        )
        .join(weights_by_source.agg(F.max("weight").alias("weight")), "source", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    max_tokens = col("source_size") * float(max_copies)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level >= max_tokens
        remaining = F.sum("source_size") * total_share - F.sum(
            when(is_capped, max_tokens).otherwise(0)
        )
        next_level = source_stats.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return source_stats.withColumn("target", least(max_tokens, weight * level))
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _solve_tilts(strata: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for all sources' tilts with Newton's method, bisecting when a step leaves its bracket."""
    tilt, low, high, excess = (col(name) for name in ("tilt", "low", "high", "excess"))
    sampled_tokens = col("documents") * col("size") * _sampling_rate(max_copies)
    newton_tilt = tilt - try_divide(excess, col("curvature"))
    converged = F.abs(excess) <= TOLERANCE * col("source_size")

    state = _initial_tilts(targets, max_copies)
    for step in range(MAX_NEWTON_STEPS):
        evaluated = materialize(
            strata.join(state, "source")
            .groupBy(*state.columns)
            .agg(
                (F.sum(sampled_tokens) - col("target")).alias("excess"),
                F.sum(
                    when(
                        _sampling_rate(max_copies) < max_copies,
                        sampled_tokens * col("size"),
                    )
                ).alias("curvature"),
            )
        )
        if not evaluated.filter(~converged).count():
            logger.info("the mixing rates converged after %d Newton steps", step)
            return evaluated
        bracketed = evaluated.withColumns(
            {
                "low": when(excess < 0, tilt).otherwise(low),
                "high": when(excess > 0, tilt).otherwise(high),
            }
        )
        next_tilt = when(converged, tilt).when(
            (low < newton_tilt) & (newton_tilt < high), newton_tilt
        )
        midpoint = signum(tilt) * sqrt(low * high)
        state = bracketed.withColumn("tilt", next_tilt.otherwise(midpoint)).select(
            *state.columns
        )
    raise RuntimeError(f"the mixing rates did not converge in {MAX_NEWTON_STEPS} steps")


def _initial_tilts(targets: DataFrame, max_copies: int) -> DataFrame:
    """Bracket each source's tilt and estimate it by assuming all documents have the typical size."""
    ratio = try_divide("target", "source_size")

    def estimate_tilt(size_col: str) -> Column:
        return coalesce(log(greatest(ratio, lit(1e-300))) / col(size_col), lit(0.0))

    min_size_tilt = estimate_tilt("shortest")
    max_size_tilt = estimate_tilt("longest")
    return targets.select(
        "source",
        "source_size",
        "target",
        when(ratio.isin(0, max_copies), min_size_tilt)
        .otherwise(estimate_tilt("typical"))
        .alias("tilt"),
        least(min_size_tilt, max_size_tilt).alias("low"),
        greatest(min_size_tilt, max_size_tilt).alias("high"),
    )


def _allocate_quotas(strata: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """Allocate an integer number of copies to each (source, size) stratum.

    A task receives one row per distinct size in a source, so its input is bounded by the size of
    that source's longest document.
    """
    rates = strata.join(tilts, "source").select(
        *strata.columns,
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
    )
    schema = rates.withColumn("quota", lit(None).cast("long")).schema
    quotas = rates.groupBy("source").applyInArrow(round_to_copies, schema)
    stratum_key = struct("source", "size").alias("group")
    return quotas.select(stratum_key, "source_size", "target", "rate", "quota")
