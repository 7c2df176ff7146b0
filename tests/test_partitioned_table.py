"""Tests for upserts into partitioned Parquet tables, including crash recovery."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from adrank.models import TOP_CTR, TOP_PRODUCT
from adrank.operators.counts import sum_by
from adrank.schemas import KEY
from adrank.sources.partitioned_table import PartitionedTable
from tests.comparing import assert_rows_equal

EVE, DAY = date(2024, 11, 19), date(2024, 11, 20)
EXISTING_ROWS = [
    (EVE, "A", "p1", 7),
    (DAY, "A", "p1", 3),
    (DAY, "A", "p2", 3),
    (DAY, "C", "-", 0),
]
INCOMING_ROWS = [(DAY, "A", "p1", None), (DAY, "C", "p4", 1)]
MERGED_ROWS = [EXISTING_ROWS[0], *EXISTING_ROWS[2:], *INCOMING_ROWS]


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@pytest.fixture
def frame(given):
    return lambda rows: given(stored_top_product=rows).stored(TOP_PRODUCT)


@pytest.fixture
def table(store, frame):
    table = store.table(TOP_PRODUCT)
    table.create()
    table.upsert(frame(EXISTING_ROWS))
    return table


def list_partition_files(table, day):
    return {path.name for path in Path(table.root.uri, f"date={day}").iterdir()}


def added(stored, more):
    return sum_by(stored.unionByName(more), KEY, ["views"])


def crash_during_partition_swap(monkeypatch, write_fn):
    """Crash ``write_fn`` after the old partition is deleted but before the new one is moved in."""

    def failing_overwrite(table, *_args):
        shutil.rmtree(Path(table.root.uri, f"date={DAY}"))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_overwrite", failing_overwrite)
        write_fn()


def test_missing_table_raises_and_new_table_is_empty_with_schema(store):
    with pytest.raises(FileNotFoundError, match="no table at"):
        store.rankings()
    store.create_result_tables()
    for model, df in store.rankings().items():
        parquet_df = store.spark.read.parquet(store.table(model).root.uri)
        assert df.isEmpty() and parquet_df.isEmpty()
        assert df.schema == parquet_df.schema == model.schema


def test_create_rejects_schema_mismatch(store):
    store.create_result_tables()
    with pytest.raises(ValueError, match="has other columns"):
        PartitionedTable(
            store.spark, store.table(TOP_PRODUCT).root.uri, TOP_CTR.schema
        ).create()


def test_upsert_preserves_unmatched_rows_and_other_partitions(table, frame):
    files_before = list_partition_files(table, EVE)
    for _ in range(2):
        table.create()
        table.upsert(frame(INCOMING_ROWS))
        assert_rows_equal(table.read(), MERGED_ROWS)
    assert list_partition_files(table, EVE) == files_before
    assert not list(Path(table.root.uri, "_aside").iterdir())


@pytest.mark.parametrize(
    "bad", [(DAY, None, "p", 1), (None, "A", "p", 1), (DAY, "C", "p4", 2)]
)
def test_upsert_rejects_null_or_duplicate_keys(table, frame, bad):
    with pytest.raises(Exception, match="null or repeated key|outside the partitions"):
        table.upsert(frame([*INCOMING_ROWS, bad]))
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_upsert_rejects_rows_outside_target_partitions(table, frame):
    with pytest.raises(Exception, match="outside the partitions"):
        table.upsert(frame([(EVE, "B", "p", 1)]), partitions=[date(2024, 11, 21)])
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_next_write_completes_interrupted_upsert_without_data_loss(
    table, frame, monkeypatch
):
    crash_during_partition_swap(monkeypatch, lambda: table.upsert(frame(INCOMING_ROWS)))
    assert_rows_equal(table.read(), MERGED_ROWS)
    assert_rows_equal(table.read([EVE]), EXISTING_ROWS[:1])

    table.upsert(frame([(EVE, "B", "p", 1)]))
    parquet_df = table.spark.read.parquet(table.root.uri).select(*TOP_PRODUCT.columns)
    assert_rows_equal(parquet_df, [*MERGED_ROWS, (EVE, "B", "p", 1)])


def test_truncated_pending_manifest_is_ignored(table):
    Path(table.root.uri, "_pending.json").write_text('{"folder": "_asi')
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_merge_with_change_id_is_idempotent_after_crash(table, frame, monkeypatch):
    def merge_views():
        table.merge(frame([(DAY, "A", "p1", 10)]), added, change_id="first")

    assert not table.has_applied("first")
    crash_during_partition_swap(monkeypatch, merge_views)
    merge_views()
    merge_views()
    assert table.has_applied("first")
    assert_rows_equal(
        table.read([DAY]).filter(col("product_id") == "p1"), [(DAY, "A", "p1", 13)]
    )


def test_rewrite_can_empty_a_partition(table):
    table.rewrite([EVE, DAY], lambda df: df.filter(col("product_id") != "p1"))
    assert_rows_equal(table.read(), EXISTING_ROWS[2:])
