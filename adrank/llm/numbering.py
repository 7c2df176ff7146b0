"""Distributed row numbering for groups of any size, without sampling or one task per group.

Rows have a ``group`` and a ``fraction`` uniformly distributed between 0 and 1. Each group is
partitioned into equal slices of that range. A row's number is the row count of earlier slices plus
its position within its own slice, so tasks process only slices and the result is deterministic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from adrank.llm.columns import align_key_type

SLICES_PER_PARTITION = 16


def seeded_fraction(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) determined only by ``seed`` and ``keys``."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def row_hash() -> Column:
    """Hash a wrapped row to break ties on id, keeping the order stable across task retries."""
    return xxhash64(col("row").cast("string"))


def with_random_fraction(df: DataFrame, seed: int) -> DataFrame:
    """Add ``fraction`` to wrapped rows by hashing ``doc_id``, or all columns if it is null.

    The two cases use separate scans, so other columns can be pruned when counting rows with an id.
    """
    has_id = isnotnull("row.doc_id")
    by_id = df.filter(has_id).withColumn(
        "fraction", seeded_fraction(seed, "row.doc_id")
    )
    by_content = df.filter(~has_id).withColumn(
        "fraction", seeded_fraction(seed, row_hash())
    )
    return by_id.union(by_content)


def slice_offsets(df: DataFrame) -> DataFrame:
    """Return the offset (``first``), ``slice_size`` and ``group_size`` per ``group`` and ``slice``."""
    group_window = Window.partitionBy("group")
    slice_size = col("slice_size")
    return (
        _with_slice(df)
        .groupBy("group", "slice")
        .agg(count("*").alias("slice_size"))
        .withColumn(
            "first", F.sum(slice_size).over(group_window.orderBy("slice")) - slice_size
        )
        .withColumn("group_size", F.sum(slice_size).over(group_window))
    )


def with_group_position(
    df: DataFrame, offsets: DataFrame, *tiebreakers: Column | str
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group and the columns from ``offsets``."""
    slice_window = Window.partitionBy("group", "slice").orderBy(
        "fraction", *tiebreakers
    )
    return (
        align_key_type(_with_slice(df), offsets, "group")
        .join(offsets, ["group", "slice"])
        .withColumn("position", col("first") + row_number().over(slice_window) - 1)
    )


def _with_slice(df: DataFrame) -> DataFrame:
    num_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn("slice", floor(col("fraction") * num_slices))
