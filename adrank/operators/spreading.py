"""Repartitioning ahead of operations that increase the row count, such as explode."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 2_000_000


def repartition_for_expansion(
    df: DataFrame, key: Sequence[str], num_output_rows: int
) -> DataFrame:
    """Repartition ``df`` by ``key`` into enough partitions for ``num_output_rows`` expanded rows.

    Spark sizes tasks by input bytes and cannot account for a downstream explode. Setting the
    partition count explicitly keeps the rows per task stable as the data grows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(num_output_rows / ROWS_PER_TASK)), *key
    )
