"""Tests for data skew handling and deterministic results after task retries."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, spark_partition_id, struct

from adrank.llm.columns import wrap_rows
from adrank.llm.numbering import (
    with_group_position,
    seeded_fraction,
    with_random_fraction,
    slice_offsets,
)
from adrank.llm.packing import pack_pieces
from adrank.llm.sharding import assign_shards
from adrank.session import materialize
from tests.comparing import assert_rows_equal, rows_of
from tests.llm.corpora import dicts, get_physical_plan


def test_numbering_distributes_skewed_group_across_tasks(spark, no_broadcast):
    df = spark.range(8_000).withColumns(
        {"group": lit(0), "fraction": seeded_fraction(0, "id")}
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = dicts(
            with_group_position(df, slice_offsets(df)).withColumn(
                "task", spark_partition_id()
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(row["position"] for row in rows) == list(range(8_000))
    assert max(Counter(row["task"] for row in rows).values()) < 2_000


def test_slices_are_balanced_and_text_is_scanned_only_for_null_ids(spark):
    df = spark.range(6_000).selectExpr(
        "if(id % 3 > 0, id, NULL) AS doc_id", "hex(id) AS text"
    )
    offsets_df = slice_offsets(
        with_random_fraction(wrap_rows(materialize(df), group=lit(0)), seed=0)
    )
    scans = [
        line
        for line in get_physical_plan(offsets_df).splitlines()
        if "FileScan" in line
    ]
    assert [("IsNull(doc_id)" in scan, "text:string" in scan) for scan in scans] == [
        (False, False),
        (True, True),
    ]
    sizes = [row["slice_size"] for row in dicts(offsets_df)]
    assert sum(sizes) == 6_000 and max(sizes) < 100


def test_numbering_shuffles_rows_once(spark, no_broadcast):
    df = materialize(spark.range(9).toDF("doc_id"))
    wrapped_df = with_random_fraction(wrap_rows(df, group=struct("doc_id")), seed=0)
    plan = get_physical_plan(
        with_group_position(wrapped_df, materialize(slice_offsets(wrapped_df)))
    )
    assert plan.count("Exchange") == 2, "one for the rows, and one for the offsets"


@pytest.mark.parametrize(
    "arrange", [lambda df: assign_shards(df, 3), lambda df: pack_pieces(df, 50, 200, 1)]
)
def test_task_retries_do_not_change_results(spark, arrange):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    df = spark.range(500, numPartitions=2).selectExpr(
        "id AS doc_id", "id % 3 AS source", "id % 37 + 1 AS length"
    )
    assert_rows_equal(
        arrange(df.mapInArrow(fail_first_attempt, df.schema)), rows_of(arrange(df))
    )
