"""Tests for the side effects and crash recovery of archive, purge, reconcile and reload jobs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adrank.models import MODELS, TOP_PRODUCT
from adrank.plans.archive import compute_all_time_stats, archive_old_lists
from adrank.plans.purge import purge_former_advertisers
from adrank.plans.reconcile import reconcile
from adrank.sources.partitioned_table import PartitionedTable
from tests.comparing import assert_rows_equal

OLD = date(2024, 11, 12)
EDGE = date(2024, 11, 13)
TODAY = date(2024, 11, 20)
TOP_CTR_ROWS = [(OLD, "a", "p"), (EDGE, "a", "p"), (OLD, "gone", "p")]
TOP_PRODUCT_ROWS = [(OLD, "a", "p", 1), (EDGE, "a", "q", 2), (OLD, "gone", "q", 3)]


@pytest.fixture
def stored(store, given):
    store.import_rankings(
        given(stored_top_ctr=TOP_CTR_ROWS, stored_top_product=TOP_PRODUCT_ROWS).rankings
    )
    return store


@pytest.fixture
def stop_at(monkeypatch):
    """Provide a runner that crashes a job before it rewrites the table matching a path suffix."""

    def run_until_crash(path_suffix, job):
        original_rewrite = PartitionedTable.rewrite

        def failing_rewrite(table, *args):
            if table.root.uri.endswith(path_suffix):
                raise InterruptedError
            original_rewrite(table, *args)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(PartitionedTable, "rewrite", failing_rewrite)
            job()

    return run_until_crash


def test_interrupted_archive_counts_each_row_once_and_completes_on_rerun(
    stored, stop_at
):
    for path_suffix in ("archive/summary", "results/top_product"):
        stop_at(path_suffix, lambda: archive_old_lists(stored, TODAY))
        stats_df = compute_all_time_stats(stored).selectExpr(
            "live_rows + archived_rows", "matches", "changes"
        )
        assert_rows_equal(stats_df, [(4, 1, 1), (2, 0, 1)])

    for _ in range(2):
        archive_old_lists(stored, TODAY)
    assert_rows_equal(
        compute_all_time_stats(stored), [("a", 2, 2, 1, 1), ("gone", 0, 2, 0, 1)]
    )
    assert not any(
        "archive/top_" in uri for uri in compute_all_time_stats(stored).inputFiles()
    )
    assert_rows_equal(stored.table(TOP_PRODUCT).read(), TOP_PRODUCT_ROWS[1:2])
    assert_rows_equal(stored.archive(TOP_PRODUCT).read(), TOP_PRODUCT_ROWS[::2])


def test_resumed_purge_includes_advertisers_with_deleted_rankings(
    spark, stored, given, stop_at
):
    rows = [
        (TODAY, advertiser, "p", 1) for advertiser in ("gone", "gone", "Gone", "", None)
    ]
    tables = given(advertisers=[("a",)], stored_top_product=rows)
    log_table = PartitionedTable(spark, f"{stored.root}/log", TOP_PRODUCT.schema)
    log_table.replace(tables.stored(TOP_PRODUCT))
    targets = {"log": log_table} | {
        model.table: stored.table(model) for model in MODELS
    }
    unaffected_files = set(Path(stored.root).glob(f"results/*/date={EDGE}/*"))

    stop_at(
        "log", lambda: purge_former_advertisers(stored, targets, tables.advertisers)
    )
    report_df = purge_former_advertisers(stored, targets, tables.advertisers)
    assert_rows_equal(
        report_df.filter("source = 'log'").drop("source"),
        [("gone", 2, 0), ("Gone", 1, 1), (None, 2, 2)],
    )
    files = [
        file
        for table in targets.values()
        for file in Path(table.root.uri).rglob("part-*")
    ]
    assert not any(
        "gone" in pq.ParquetFile(f).read()["advertiser_id"].to_pylist() for f in files
    )
    assert unaffected_files == set(Path(stored.root).glob(f"results/*/date={EDGE}/*"))


def test_purge_does_not_shuffle_retained_rows(spark, store, given, written_plans):
    rows = [
        (day, advertiser, "p", 1) for day in (OLD, EDGE) for advertiser in ("a", "gone")
    ]
    tables = given(advertisers=[("a",)], stored_top_product=rows)
    store.import_rankings(tables.rankings)
    written_plans.clear()

    purge_former_advertisers(
        store, {"lists": store.table(TOP_PRODUCT)}, tables.advertisers
    )
    rewrite_plans = [plan for plan in written_plans if "views#" in plan]
    assert rewrite_plans and not any(
        "hashpartitioning" in plan for plan in rewrite_plans
    )
    assert_rows_equal(store.table(TOP_PRODUCT).read(), rows[::2])
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_reconcile_lists_only_dates_fixable_by_republishing(
    spark, stored, given, tmp_path
):
    published = given(
        published_top_ctr=[*TOP_CTR_ROWS, (OLD, "a", "P")],
        published_top_product=[(OLD, "a", "p", None), *TOP_PRODUCT_ROWS[2:]],
    ).published
    differences = reconcile(stored.rankings(), published, str(tmp_path)).differences
    assert_rows_equal(
        differences.select("issue", "republish"),
        [("extra", False), ("different", True), ("missing", True)],
    )
    republish_df = spark.read.parquet(str(tmp_path / "republish"))
    assert_rows_equal(republish_df, [("TOP_PRODUCT", OLD), ("TOP_PRODUCT", EDGE)])
