"""Key-based upserts of incoming rows into stored data."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count_if,
    lit,
    max_by,
    struct,
)

from adrank.schemas import KEY


def upsert(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str] = KEY
) -> DataFrame:
    """Insert new keys and update existing ones with the incoming values, including nulls.

    Rows are never deleted, so a list can exceed its size limit or keep a placeholder alongside
    products. A null or duplicate incoming key fails the job when the result is evaluated. This
    validation reuses the merge aggregation, so it needs no extra pass.
    """
    value_cols = [name for name in stored.columns if name not in key]
    merged = (
        stored.withColumn("_incoming", lit(False))
        .unionByName(incoming.withColumn("_incoming", lit(True)))
        .groupBy(*key)
        .agg(
            count_if("_incoming").alias("_arrivals"),
            *(max_by(name, "_incoming").alias(name) for name in value_cols),
        )
    )
    is_invalid = reduce(or_, (col(name).isNull() for name in key), col("_arrivals") > 1)
    error_msg = concat(
        lit("null or repeated key in upsert: "), struct(*key).cast("string")
    )
    return merged.filter(assert_true(~is_invalid, error_msg).isNull()).select(
        *stored.columns
    )


def upsert_days(
    stored: DataFrame, incoming: DataFrame, days: Collection[date]
) -> DataFrame:
    """Upsert a ranking for the given ``days``. Other dates pass through without a shuffle."""
    is_affected = col("date").isin(*days)
    return stored.filter(~is_affected).unionByName(
        upsert(stored.filter(is_affected), incoming)
    )
