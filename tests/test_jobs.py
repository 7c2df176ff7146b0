"""Tests for the data that batch jobs write, overwrite and preserve, including on reruns."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from adrank.analytics.log_audits import audit_dropped_logs
from adrank.models import TOP_PRODUCT
from adrank.operators.counts import ad_counts, with_ctr
from adrank.operators.events import filter_active, filter_events
from adrank.plans.repair import trim_stored_lists
from adrank.queries.defaults import RUN_DATE
from adrank.queries.ranking_steps import TOP_CTR_SQL
from adrank.queries.storage_steps import UPSERT_TOP_CTR_SQL, UPSERT_TOP_PRODUCT_SQL
from tests.comparing import assert_rows_equal

NEXT_DAY = date(2024, 11, 21)
LATER_DAY = date(2024, 11, 23)


def list_data_files(directory):
    return {path.relative_to(directory) for path in Path(directory).rglob("part-*")}


def stop(*_args):
    raise InterruptedError


def test_repair_rewrites_only_partitions_with_deleted_rows(given, store):
    valid_rows = [
        (RUN_DATE, "a", "-", 0),
        (NEXT_DAY, "a", "p", 2),
        (NEXT_DAY, "a", "q", 1),
    ]
    excess_rows = [(NEXT_DAY, "a", "-", 9), (NEXT_DAY, "a", "r", 1)]
    store.import_rankings(given(stored_top_product=valid_rows + excess_rows).rankings)
    files_before = list_data_files(store.root)

    assert_rows_equal(trim_stored_lists(store, k=2)[TOP_PRODUCT], valid_rows)
    files_after = list_data_files(store.root)
    assert {path.parent.name for path in files_before ^ files_after} == {
        f"date={NEXT_DAY}"
    }
    trim_stored_lists(store, k=2)
    assert list_data_files(store.root) == files_after


def test_dropped_log_rows_are_quarantined_with_raw_values(spark, given, tmp_path):
    dropped = [
        ("a", "p", "click", "20/11/2024", None, "ads_views", "bad_date"),
        ("", "p", "click", "2024-11-20 10:30:00", None, "ads_views", "not_midnight"),
        ("", "", "click", "2024-11-20", None, "ads_views", "no_advertiser"),
        ("A", "p", "click", "2024-11-20T00:00:00", None, "ads_views", "inactive"),
        ("a", "", "hover", "2024-11-20", None, "ads_views", "no_product"),
        ("a", "p", "", "2024-11-20", None, "ads_views", "other_type"),
    ]
    tables = given(
        advertisers=[("a",)], ads_views=[*dropped, ("a", "p", "click", "2024-11-20")]
    )
    audit_dropped_logs(tables.logs, str(tmp_path))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "quarantine")), dropped)
