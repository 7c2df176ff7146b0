"""Row numbering and ranking that avoid shuffling a table or large group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from adrank.functions.arrays import json_literal
from adrank.operators.ranking import ranking_order
from adrank.operators.skew import lookup_join
from adrank.session import materialize, get_checkpoint_dir

MAX_ROWS_PER_WINDOW = 100_000

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def sort_by_score(scores: DataFrame, score_col: str = "score") -> DataFrame:
    """Sort by advertiser, then score descending. Range partitioning splits up large advertisers."""
    return scores.orderBy("advertiser_id", *ranking_order(score_col))


def add_row_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers to sorted rows, preserving partitioning and order.

    A row's number is its position in its partition plus the row count of all preceding partitions.
    Checkpointing fixes the sort's sampled range boundaries, which could otherwise change on retry.
    """
    get_checkpoint_dir(sorted_df.sparkSession)
    checkpointed = sorted_df.withColumns(
        {
            "_partition": spark_partition_id(),
            "_position": monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
        }
    ).checkpoint()
    sizes = dict(checkpointed.groupBy("_partition").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = json_literal(list(offsets), "array<bigint>")[col("_partition")]
    return checkpointed.select(
        (offset + col("_position")).alias(output_col), *sorted_df.columns
    )


def rank_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank``. Group columns must be non-null.

    Groups with at most ``max_rows_per_window`` rows use a window function. Larger groups are
    numbered using a distributed sort.
    """
    window_rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    large_groups = (
        df.groupBy(*group_cols).count().filter(col("count") > max_rows_per_window)
    )
    if large_groups.isEmpty():
        return df.withColumn("rank", window_rank)

    large_groups = materialize(large_groups)
    large_group_rows = lookup_join(df, large_groups, group_cols, "left_semi")
    numbered = add_row_numbers(
        large_group_rows.orderBy(*group_cols, *order_by), "_line"
    )
    group_offsets = numbered.groupBy(*group_cols).agg(F.min("_line").alias("_start"))
    ranked = lookup_join(numbered, group_offsets, group_cols).select(
        *df.columns, (col("_line") - col("_start") + 1).cast("int").alias("rank")
    )
    small_group_rows = lookup_join(df, large_groups, group_cols, "left_anti")
    return ranked.unionByName(small_group_rows.withColumn("rank", window_rank))
