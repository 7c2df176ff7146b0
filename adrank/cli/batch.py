"""CLI commands that run batch jobs."""

from collections.abc import Callable

from adrank.cli.options import Arguments, build_database, print_json
from adrank.functions.dates import day_range
from adrank.models import MODELS, model_named
from adrank.operators.counts import sum_by
from adrank.operators.repeats import deduplicate_uploads
from adrank.plans import (
    archive,
    backfill,
    daily,
    ingest,
    loads,
    purge,
    reconcile,
    repair,
)
from adrank.session import build_session
from adrank.sources.inputs import CsvInputs, Inputs, ParquetInputs
from adrank.sources.store import Store
from adrank.sources.uploads import scan_uploads


def run_day(args: Arguments) -> None:
    """Stage, rank and store one day of data, optionally publishing it to a database."""
    database = args.publish_to and build_database(args.publish_to, args, args.id_width)
    inputs = _build_inputs(args, file_by_day=not args.read_whole)
    daily.run_day(inputs, _build_store(args), args.date, args.list_size, database)


def run_range(args: Arguments) -> None:
    """Backfill a date range."""
    _run_over_date_range(backfill.run_range, args)


def catch_up(args: Arguments) -> None:
    """Backfill the dates in a range that are missing from the result tables."""
    _run_over_date_range(backfill.catch_up, args)


def rerun(args: Arguments) -> None:
    """Recompute the rankings for a date range, overwriting their snapshots."""
    _run_over_date_range(backfill.rerun_days, args)


def trim(args: Arguments) -> None:
    """Trim the stored rankings to the configured list size after reruns."""
    repair.trim_stored_lists(_build_store(args), args.list_size)


def ingest_files(args: Arguments) -> None:
    """Ingest <source>/<feed>/*.csv into one table per feed."""
    uploads = scan_uploads(build_session(), args.source)
    if args.skip_resent:
        uploads = deduplicate_uploads(uploads)
    ingested = ingest.ingest_uploads(uploads, args.output)
    print_json(ingested.quarantine.groupBy("feed", "reason").count())


def load(args: Arguments) -> None:
    """Upsert the snapshots in <source>/snapshot_id=<n>/*.csv and list the rejected ones."""
    print_json(
        loads.load_snapshots(
            args.source, _build_store(args), model_named(args.model)
        ).rejected
    )


def load_day(args: Arguments) -> None:
    """Upsert a day's stored snapshot again without recomputing its rankings."""
    loads.load_day(_build_store(args), model_named(args.model), args.date)


def publish(args: Arguments) -> None:
    """Upsert the stored rankings for a date range into a database, failing on any rejected row."""
    rankings = _build_store(args).rankings(day_range(args.first, args.last))
    loads.publish_rankings(
        rankings, build_database(args.url, args, args.id_width), args.replace_days
    )


def reconcile_tables(args: Arguments) -> None:
    """Compare a database with the result tables and list the dates to republish."""
    store = _build_store(args)
    published = build_database(args.url, args).rankings()
    reconciled = reconcile.reconcile(
        store.rankings(), published, f"{store.root}/reports"
    )
    store.write_report("differences", reconciled.differences)
    print_json(reconciled.days.orderBy("model", "date"))


def archive_lists(args: Arguments) -> None:
    """Move rankings older than the lookback window from the result tables to the archive."""
    archive.archive_old_lists(_build_store(args), args.date, args.days)


def purge_results(args: Arguments) -> None:
    """Delete inactive advertisers from the result tables."""
    store = _build_store(args)
    active_advertisers = CsvInputs("", "", args.advertisers).scan_advertisers(
        store.spark
    )
    tables = {model.table: store.table(model) for model in MODELS}
    purge_report = purge.purge_former_advertisers(store, tables, active_advertisers)
    print_json(
        sum_by(purge_report, ["source"], ["rows_before", "rows_after"]).orderBy(
            "source"
        )
    )


def import_tables(args: Arguments) -> None:
    """Upsert a database's result tables into a store to migrate their history."""
    _build_store(args).import_rankings(build_database(args.url, args).rankings())


def _build_inputs(args: Arguments, file_by_day: bool = False) -> Inputs:
    paths = (args.ads_views, args.product_views, args.advertisers)
    if args.parquet_logs:
        return ParquetInputs(*paths)
    return CsvInputs(*paths, not args.single_line, args.date_format, file_by_day)


def _build_store(args: Arguments) -> Store:
    return Store(build_session(), args.store)


def _run_over_date_range(job: Callable, args: Arguments) -> None:
    store = _build_store(args)
    job(
        _build_inputs(args).scan(store.spark),
        store,
        args.first,
        args.last,
        args.list_size,
    )


_INPUT_OPTIONS = "--ads-views --product-views --advertisers --parquet-logs --date-format --single-line"
_DAY_OPTIONS = f"{_INPUT_OPTIONS} --read-whole --store --list-size --date"
_RANGE_OPTIONS = f"{_INPUT_OPTIONS} --store --list-size --first --last"
_TARGET_OPTIONS = "--properties --tables --id-width"

COMMANDS = {
    "run-day": (run_day, f"{_DAY_OPTIONS} --publish-to {_TARGET_OPTIONS}"),
    "run-range": (run_range, _RANGE_OPTIONS),
    "catch-up": (catch_up, _RANGE_OPTIONS),
    "rerun": (rerun, _RANGE_OPTIONS),
    "trim": (trim, "--store --list-size"),
    "ingest": (ingest_files, "--source --output --skip-resent"),
    "load": (load, "model --source --store"),
    "load-day": (load_day, "model --store --date"),
    "publish": (
        publish,
        f"--store --first --last --url {_TARGET_OPTIONS} --replace-days",
    ),
    "reconcile": (reconcile_tables, "--store --url --properties --tables"),
    "archive": (archive_lists, "--store --date --days"),
    "purge": (purge_results, "--store --advertisers"),
    "import": (import_tables, "--store --url --properties --tables"),
}
