"""Tests that streaming results stay correct under out-of-order input, restarts and batch replay."""

import math
import random
from datetime import date, timedelta
from itertools import product
from pathlib import Path

import pytest

from adrank.models import MODELS, TOP_CTR
from adrank.operators.changes import count_changes
from adrank.operators.events import filter_active, filter_period
from adrank.operators.stats import join_models
from adrank.schemas import ADS_VIEWS_SCHEMA, KEY
from adrank.streaming.cells import BucketedStore
from adrank.streaming.delivery import track_delivery_spans, track_sliding_ctr
from adrank.streaming.events import drop_repeats, stage_events
from adrank.streaming.jobs import STATE_SETTINGS, arriving_files
from adrank.streaming.rankings import keep_top_ctr, keep_top_product
from adrank.streaming.results import emit_model_matches, track_change_counts
from tests.comparing import assert_rows_equal, rows_of
from tests.odd_tables import ACTIVE_ADVERTISERS, write_rows

SIX_HOURS = timedelta(hours=6)


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Provide a runner that feeds shuffled rows to ``job(*streams, folder)`` in three batches.

    The second batch's commit is deleted to simulate a crash and force a replay on restart.
    """

    def run_with_replay(job, *sources):
        input_dirs = [tmp_path / f"inbox{i}" for i in range(len(sources))]
        shuffled = [
            random.Random(1).sample(rows, len(rows)) for rows in map(rows_of, sources)
        ]

        def process_batches(batch_ids):
            streams = []
            for input_dir, source, rows in zip(input_dirs, sources, shuffled):
                input_dir.mkdir(exist_ok=True)
                for batch_id in batch_ids:
                    write_rows(
                        input_dir / f"{batch_id}.parquet",
                        source.schema,
                        rows[batch_id::3],
                    )
                streams.append(
                    arriving_files(
                        spark, str(input_dir), source.schema, files_per_batch=1
                    )
                )
            return job(*streams, str(tmp_path / "job")).drain()

        process_batches([0, 1])
        for name in ("1", ".1.crc"):
            Path(tmp_path, "job", "checkpoint", "commits", name).unlink()
        return process_batches([2])

    return run_with_replay


def get_ad_view_arrivals(tables):
    return [
        (advertiser, arrival, event_type)
        for advertiser, _, event_type, _, arrival in rows_of(tables.ads_views)
        if advertiser in ACTIVE_ADVERTISERS
        and event_type in ("click", "impression")
        and arrival
    ]


def test_reaggregates_counts_only_for_dates_with_existing_totals(
    spark, given, tmp_path, written_plans
):
    advertisers = given(advertisers=[("a",)]).advertisers
    prev_day = "2024-11-19"
    day = "2024-11-20"

    def process_batch(name, *days):
        rows = list(product("a", "p", ("click", "impression"), days))
        write_rows(tmp_path / "inbox" / f"{name}.parquet", ADS_VIEWS_SCHEMA, rows)
        stream = arriving_files(spark, str(tmp_path / "inbox"), ADS_VIEWS_SCHEMA)
        result_df = keep_top_ctr(
            stream, advertisers, str(tmp_path / "job"), buckets=1
        ).drain()
        return result_df.selectExpr("string(date)", "click", "impression")

    (tmp_path / "inbox").mkdir()
    assert_rows_equal(process_batch("first", prev_day), [(prev_day, 1, 1)])
    assert not any("sum(click" in plan for plan in written_plans)
    assert_rows_equal(
        process_batch("second", prev_day, day), [(prev_day, 2, 2), (day, 1, 1)]
    )
    assert any("sum(click" in plan for plan in written_plans)


def test_change_counts_rewrite_only_affected_buckets(spark, tmp_path):
    def process_batch(day, advertisers):
        rows = [(date(2024, 11, day), advertiser, "p") for advertiser in advertisers]
        write_rows(tmp_path / "inbox" / f"{day}.parquet", TOP_CTR.schema, rows)
        stream = arriving_files(spark, str(tmp_path / "inbox"), TOP_CTR.schema)
        track_change_counts(stream, str(tmp_path / "job"), buckets=4).drain()
        return set(tmp_path.glob("job/table/*/part-*"))

    (tmp_path / "inbox").mkdir()
    changed_files = process_batch(19, ACTIVE_ADVERTISERS) ^ process_batch(20, ["a"])
    assert len({path.parent for path in changed_files}) == 1
    with pytest.raises(ValueError, match="began with 4 buckets"):
        BucketedStore(spark, str(tmp_path / "job"), 8)


def test_running_job_uses_rocksdb_and_evicts_expired_state(spark, tmp_path):
    keys = [(date(2024, month, 1), "a", "p") for month in (1, 2, 6)]
    streams = {}
    for model in MODELS:
        (tmp_path / model.table).mkdir()
        write_rows(tmp_path / model.table / "1.parquet", model.schema, keys)
        streams[model] = arriving_files(
            spark, str(tmp_path / model.table), model.schema
        )
    job = emit_model_matches(streams, str(tmp_path / "job"), forget_after="30 days")

    query = job.start(every="0 seconds")
    try:
        query.processAllAvailable()
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
    finally:
        query.stop()
    assert_rows_equal(job.output().select(*KEY), keys)
    assert sum(op.numRowsRemoved for op in state_operators) == 4
    assert any("rocksdb" in name for name in state_operators[0].customMetrics)
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
