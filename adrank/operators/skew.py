"""Many-to-one joins that handle skewed join keys.

These joins never force a broadcast. If the lookup table is within the broadcast threshold, a plain
join is used and Spark broadcasts it, avoiding a shuffle. Otherwise, salting distributes each key's
rows across several partitions, and the lookup rows are replicated for each salt value. Salting also
prevents downstream steps from reusing the join's partitioning, so adaptive query execution can
split any partition that is still too large.

Both joins support ``inner``, ``left``, ``left_semi`` and ``left_anti`` for ``how``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from adrank.functions.arrays import json_literal

NUM_SALTS = 32

# salted_join splits hot keys into slices of about 1 / NUM_SLICES of all rows, based on a sample.
NUM_SLICES = 1000
SAMPLE_FRACTION = 0.01


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a much smaller ``lookup``, replicated ``NUM_SALTS`` times if not broadcast.

    ``rows`` is scanned only once, so it can be expensive to compute or a streaming DataFrame.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, list(on), how)
    return _join_with_salts(rows, lookup, on, how, lit(NUM_SALTS), spread_by="*")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that may be just as large.

    Only hot keys are salted, in proportion to their frequency, so replication adds at most
    ``NUM_SLICES`` lookup rows. Detecting hot keys triggers an extra, eager scan of ``rows``.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, list(on), how)
    # Cast the join keys on both sides: equal values hash the same only if their types match.
    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    hot_keys = _estimate_hot_key_salts(rows.select(key_hash.alias("key")))
    salts_by_key = map_from_entries(
        json_literal(hot_keys, "array<struct<key:bigint,salts:int>>")
    )
    num_salts = coalesce(try_element_at(salts_by_key, key_hash), lit(1))
    return _join_with_salts(rows, lookup, on, how, num_salts, spread_by)


def _estimate_hot_key_salts(key_hashes: DataFrame) -> list[dict[str, int]]:
    """Estimate each hot key's salt count. Sampling affects partition balance, never the result."""
    counts = key_hashes.sample(SAMPLE_FRACTION, seed=0).rollup("key").count()
    top_counts = dict(counts.orderBy(desc("count")).take(NUM_SLICES))
    sample_size = top_counts.pop(None, 0)
    salts = {
        key: min(count, count * NUM_SLICES // sample_size)
        for key, count in top_counts.items()
    }
    return [
        {"key": key, "salts": num_salts}
        for key, num_salts in salts.items()
        if num_salts > 1
    ]


def _join_with_salts(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    num_salts: Column,
    spread_by: str,
) -> DataFrame:
    """Join on the keys plus a salt hashed from ``spread_by`` and the partition ID.

    Including the partition ID also distributes identical rows. The salt does not depend on row
    order within a partition, so a retried task assigns the same salts.
    """
    salt = pmod(xxhash64(spark_partition_id(), spread_by), num_salts)
    salted = rows.withColumn("_salt", salt.cast("int"))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
