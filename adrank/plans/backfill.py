"""Backfill jobs. Each scans a log once for the whole date range rather than once per day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from adrank.functions.dates import day_range
from adrank.models import LIST_SIZE, MODELS, Model, Rankings
from adrank.operators.events import Logs
from adrank.operators.ranking import rank_log
from adrank.schemas import KEY
from adrank.session import run_concurrently
from adrank.sources.partitioned_table import collect_partition_values
from adrank.sources.store import Store


def run_range(
    logs: Logs, store: Store, first: date, last: date, k: int = LIST_SIZE
) -> Rankings:
    """Upsert the daily rankings from ``first`` through ``last`` and return both result tables."""
    days = day_range(first, last)
    store.create_result_tables()

    def backfill_model(model: Model) -> None:
        ranking = rank_log(model, logs.of(model), logs.advertisers, days, k)
        store.table(model).upsert(ranking, days, keyed=True)

    run_concurrently(store.spark, backfill_model, MODELS)
    return store.rankings()


def catch_up(
    logs: Logs, store: Store, first: date, last: date, k: int = LIST_SIZE
) -> Rankings:
    """Backfill each result table's missing dates in the range and return the added rows.

    Dates with any stored rows are skipped. This is safe after an interruption because the missing
    dates are written as a single change that is either not applied or completed by the next run.
    """
    days = day_range(first, last)
    store.create_result_tables()

    def backfill_missing_days(model: Model) -> DataFrame:
        table = store.table(model)
        missing_days = set(days) - collect_partition_values(table.read(days))
        ranking = rank_log(model, logs.of(model), logs.advertisers, missing_days, k)
        table.rewrite(missing_days, lambda _: ranking)
        return table.read(missing_days)

    return run_concurrently(store.spark, backfill_missing_days, MODELS)


def rerun_days(
    logs: Logs, store: Store, first: date, last: date, k: int = LIST_SIZE
) -> Rankings:
    """Recompute past dates, e.g. after late-arriving events, and return their stored rows.

    Snapshots are overwritten but result tables are upserted, so rows that have dropped out of a
    list remain stored. These rows are returned with the ``stale`` flag set.
    """
    days = day_range(first, last)
    store.create_result_tables()

    def rerun_model(model: Model) -> DataFrame:
        ranking = rank_log(model, logs.of(model), logs.advertisers, days, k)
        store.write_snapshots(model, ranking, days)
        snapshots = store.scan_snapshots(model, days)
        store.table(model).upsert(snapshots, days, keyed=True)
        return mark_stale(store.table(model).read(days), snapshots)

    return run_concurrently(store.spark, rerun_model, MODELS)


def mark_stale(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add a ``stale`` flag marking stored rows that are absent from their date's latest snapshot."""
    snapshot_keys = snapshots.select(*KEY, lit(False).alias("stale"))
    return stored.join(snapshot_keys, list(KEY), "left").fillna({"stale": True})
