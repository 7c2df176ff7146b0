"""Stratified sharding that preserves the corpus's source mix through proportional interleaving."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, struct

from adrank.llm.columns import unwrap_rows, wrap_rows
from adrank.llm.numbering import (
    with_group_position,
    row_hash,
    with_random_fraction,
    slice_offsets,
)
from adrank.session import materialize


def assign_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Each source is shuffled by a seeded hash of ``doc_id``. Document r of n in a source gets the
    fractional rank (r + 1/2) / n. All documents are sorted by this rank and split into shards whose
    row counts differ by at most one. Every shard, and every contiguous range of slots within it,
    therefore has the same source proportions as the corpus.

    Null is treated as a separate source. Rows without an id are shuffled by a hash of all their
    columns; otherwise the text does not affect the order. Duplicate rows each get their own slot.
    Ties in fractional rank are broken by the seeded hash. Empty input gives empty output. Other
    columns pass through; existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = with_random_fraction(wrap_rows(documents, group=struct(source_col)), seed)
    offsets = materialize(slice_offsets(rows))
    ranked = with_group_position(rows, offsets, row_hash()).withColumn(
        "tie", struct("fraction", "group")
    )

    # Derive the fractional ranks from the counts to avoid rescanning the documents.
    last_position = col("first") + col("slice_size") - 1
    ranks = offsets.withColumn("position", explode(sequence("first", last_position)))
    interleaved = with_group_position(
        _interleave_sources(ranked, "row", "tie"),
        slice_offsets(_interleave_sources(ranks)),
        "tie",
    )

    sharded = interleaved.withColumn(
        "shard", expr(f"int(position * {num_shards} div group_size)")
    )
    shard_start = expr(f"(shard * group_size + {num_shards - 1}) div {num_shards}")
    return unwrap_rows(
        sharded.withColumn("slot", col("position") - shard_start), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write Parquet partitioned as ``shard=<s>/part=<p>`` and sorted by slot.

    Splitting shards into parts lets multiple tasks write each shard in parallel. ``path`` must not
    already exist. An existing ``part`` column is overwritten.
    """
    parts = sharded.withColumn("part", expr(f"slot div {rows_per_part}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _interleave_sources(ranked: DataFrame, *passthrough_cols: str) -> DataFrame:
    fractional_rank = (col("position") + 0.5) / col("group_size")
    return ranked.select(
        *passthrough_cols, lit(0).alias("group"), fractional_rank.alias("fraction")
    )
