"""Streaming commands that update ``<output>/table`` as files arrive and resume from ``<output>``."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adrank.cli.options import Arguments
from adrank.models import MODELS, TOP_CTR, TOP_PRODUCT, model_named
from adrank.schemas import ADS_VIEWS_SCHEMA, FEED_COLUMNS
from adrank.session import build_session
from adrank.sources.csv_files import read_csv
from adrank.streaming import delivery, events, rankings, results
from adrank.streaming.jobs import StreamJob, arriving_csv_files, arriving_files

_LOG_SCHEMAS = {model.log: model.log_schema for model in MODELS}


def stage(args: Arguments) -> None:
    """Stage incoming events for active advertisers, partitioned by date."""
    event_stream = _arrivals(args, _LOG_SCHEMAS[args.log])
    _run_stream(
        events.stage_events(event_stream, _read_advertisers(args), args.output), args
    )


def drop_repeats(args: Arguments) -> None:
    """Deduplicate redelivered rows in an event stream."""
    _run_stream(
        events.drop_repeats(_arrivals(args, _LOG_SCHEMAS[args.log]), args.output), args
    )


def keep_ranking(args: Arguments) -> None:
    """Incrementally update a model's ranking as its log files arrive."""
    model = model_named(args.model)
    build_job = {
        TOP_CTR: rankings.keep_top_ctr,
        TOP_PRODUCT: rankings.keep_top_product,
    }[model]
    event_stream = _arrivals(args, model.log_schema)
    _run_stream(
        build_job(
            event_stream,
            _read_advertisers(args),
            args.output,
            args.list_size,
            args.buckets,
        ),
        args,
    )


def sliding_ctr(args: Arguments) -> None:
    """Track each advertiser's click-through rate over a 24-hour sliding window."""
    event_stream = _arrivals(args, ADS_VIEWS_SCHEMA)
    _run_stream(
        delivery.track_sliding_ctr(event_stream, _read_advertisers(args), args.output),
        args,
    )


def delivery_spans(args: Arguments) -> None:
    """Sessionize each advertiser's incoming ad events into continuous delivery spans."""
    event_stream = _arrivals(args, ADS_VIEWS_SCHEMA)
    job = delivery.track_delivery_spans(
        event_stream, _read_advertisers(args), args.output, buckets=args.buckets
    )
    _run_stream(job, args)


def model_matches(args: Arguments) -> None:
    """Emit the rows that arrive in both <source>/top_ctr and <source>/top_product."""
    streams = {
        model: _arrivals(args, model.schema, f"/{model.table}") for model in MODELS
    }
    _run_stream(
        results.emit_model_matches(
            streams, args.output, args.forget_after, args.buckets
        ),
        args,
    )


def change_counts(args: Arguments) -> None:
    """Update each advertiser's count of ranking changes as TOP_CTR rows arrive."""
    ranking_stream = _arrivals(args, TOP_CTR.schema)
    _run_stream(
        results.track_change_counts(ranking_stream, args.output, args.buckets), args
    )


def _arrivals(args: Arguments, schema: StructType, subfolder: str = "") -> DataFrame:
    read_stream = arriving_csv_files if args.csv else arriving_files
    return read_stream(build_session(), args.source + subfolder, schema)


def _read_advertisers(args: Arguments) -> DataFrame:
    return read_csv(build_session(), args.advertisers, FEED_COLUMNS["advertisers"])


def _run_stream(job: StreamJob, args: Arguments) -> None:
    if args.drain:
        job.drain()
    else:
        job.start(args.every).awaitTermination()


_STREAM_OPTIONS = "--source --csv --output --every --drain"

COMMANDS = {
    "stage": (stage, f"log {_STREAM_OPTIONS} --advertisers"),
    "drop-repeats": (drop_repeats, f"log {_STREAM_OPTIONS}"),
    "stream": (
        keep_ranking,
        f"model {_STREAM_OPTIONS} --advertisers --list-size --buckets",
    ),
    "sliding-ctr": (sliding_ctr, f"{_STREAM_OPTIONS} --advertisers"),
    "delivery-spans": (delivery_spans, f"{_STREAM_OPTIONS} --advertisers --buckets"),
    "model-matches": (model_matches, f"{_STREAM_OPTIONS} --forget-after --buckets"),
    "change-counts": (change_counts, f"{_STREAM_OPTIONS} --buckets"),
}
