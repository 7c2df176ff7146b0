"""Ad delivery metrics by arrival time: sliding-window CTR and continuous delivery spans."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, window

from adrank.operators.counts import (
    CTR_EVENT_TYPES,
    sum_by,
    is_ctr_event,
    pivot_event_counts,
    event_type_counts,
    with_ctr,
)
from adrank.operators.events import filter_active
from adrank.operators.ranking import union_all
from adrank.schemas import COUNT, DATE, TIMESTAMP_NTZ, RATE, TEXT, build_schema
from adrank.session import scratch_table
from adrank.sources.partitioned_table import PartitionedTable
from adrank.streaming.cells import DEFAULT_NUM_BUCKETS, DateBucket, BucketedStore
from adrank.streaming.jobs import StreamJob, apply_batches

# Sliding windows are partitioned by start date, and spans by end date.
PERIOD_KEY = ("date", "advertiser_id", "period_start")
PERIODS_SCHEMA = build_schema(
    period_start=TIMESTAMP_NTZ,
    advertiser_id=TEXT,
    click=COUNT,
    impression=COUNT,
    ctr=RATE,
    date=DATE,
)
SPANS_SCHEMA = build_schema(
    advertiser_id=TEXT,
    first_at=TIMESTAMP_NTZ,
    last_at=TIMESTAMP_NTZ,
    click=COUNT,
    impression=COUNT,
    date=DATE,
)


def track_sliding_ctr(
    ads_views: DataFrame,
    advertisers: DataFrame,
    folder: str,
    window_duration: timedelta = timedelta(hours=24),
    slide_duration: timedelta = timedelta(hours=6),
) -> StreamJob:
    """Maintain each active advertiser's CTR over sliding windows, including incomplete ones.

    This reveals a drop or spike in clicks within hours, ahead of the next day's rankings.

    Windows are never finalized, so running sums are stored in the table, not in streaming state.
    Each batch is pre-aggregated per slide interval, and only those counts are expanded per window.
    """
    if window_duration % slide_duration:
        raise ValueError(
            f"a period of {window_duration} is no multiple of its step of {slide_duration}"
        )
    table = PartitionedTable(
        ads_views.sparkSession, f"{folder}/table", PERIODS_SCHEMA, PERIOD_KEY
    )

    def merge_counts(existing_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        return with_ctr(
            sum_by(union_all(existing_df, counts_df), PERIOD_KEY, CTR_EVENT_TYPES)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slide_counts_df = pivot_event_counts(
            batch_df,
            ["advertiser_id", _window("received_at", slide_duration, slide_duration)],
        )
        counts_df = (
            filter_active(slide_counts_df, advertisers, skewed=False)
            .select(
                "advertiser_id", *CTR_EVENT_TYPES, col("window.start").alias("step")
            )
            .withColumn(
                "period_start",
                _window("step", window_duration, slide_duration)["start"],
            )
            .withColumn("date", col("period_start").cast("date"))
        )
        table.merge(counts_df, merge_counts, change_id=f"batch-{batch_id}")

    return apply_batches(
        _select_delivery_events(ads_views),
        folder,
        process_batch,
        lambda: table.read().drop("date"),
    )


def track_delivery_spans(
    ads_views: DataFrame,
    advertisers: DataFrame,
    folder: str,
    max_gap: timedelta = timedelta(hours=6),
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamJob:
    """Sessionize each active advertiser's events into spans with gaps of at most ``max_gap``.

    Gaps between an advertiser's spans indicate campaign pauses or tracker outages.

    A late event may extend or merge spans. Candidates are spans that end no more than ``max_gap``
    before it, and only partitions with matching spans or new events are rewritten.
    """
    store = BucketedStore(ads_views.sparkSession, folder, buckets)
    table = store.table("table", SPANS_SCHEMA, key=["advertiser_id", "first_at"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        active_df = filter_active(
            _aggregate_partial_spans(batch_df, max_gap), advertisers, skewed=False
        )
        with scratch_table(active_df) as new_spans_df:
            batch_partitions = store.touched_by(new_spans_df)
            # The earliest new span in each bucket determines how far back to search.
            cutoffs = {
                b: day.toordinal() - max_gap.days - 1
                for day, b in sorted(batch_partitions, reverse=True)
            }
            candidates = [
                partition
                for partition in DateBucket.all_named(table.partitions())
                if partition.bucket in cutoffs
                and partition.day.toordinal() >= cutoffs[partition.bucket]
            ]
            table.rewrite(
                batch_partitions
                | store.touched_by(
                    _filter_adjacent_spans(
                        table.read(candidates), new_spans_df, max_gap
                    )
                ),
                lambda existing_df: store.filed(
                    merge_spans(union_all(existing_df, new_spans_df), max_gap)
                ),
                change_id=f"batch-{batch_id}",
            )

    events_df = _select_delivery_events(ads_views)
    return apply_batches(
        events_df, folder, process_batch, lambda: table.read().drop("date", "cell")
    )


def merge_spans(spans_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each advertiser's spans that overlap or are at most ``max_gap`` apart."""
    window_spec = Window.partitionBy("advertiser_id").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("resumes", col("first_at") > prev_max_end + lit(max_gap))
        .withColumn("span", count_if("resumes").over(window_spec))
        .groupBy("advertiser_id", "span")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in CTR_EVENT_TYPES),
            F.max("date").alias("date"),
        )
        .drop("span")
    )


def _filter_adjacent_spans(
    spans_df: DataFrame, new_spans_df: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the spans within ``max_gap`` of a new span for the same advertiser."""
    bounds_df = new_spans_df.select(
        col("advertiser_id").alias("owner"),
        (col("first_at") - lit(max_gap)).alias("since"),
        (col("last_at") + lit(max_gap)).alias("until"),
    )
    join_condition = expr(
        "advertiser_id = owner AND last_at >= since AND first_at <= until"
    )
    return spans_df.join(bounds_df, join_condition, "left_semi")


def _select_delivery_events(ads_views: DataFrame) -> DataFrame:
    timestamped_df = ads_views.filter(is_ctr_event() & col("received_at").isNotNull())
    return timestamped_df.select("advertiser_id", "type", "received_at")


def _aggregate_partial_spans(events_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate events into tumbling windows of ``max_gap``, within which no span can split.

    This reduces even the busiest advertiser to a few rows per day.
    """
    tumbling_window = _window("received_at", max_gap, max_gap)
    return (
        events_df.groupBy(
            "advertiser_id",
            col("received_at").cast("date").alias("date"),
            tumbling_window,
        )
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            *event_type_counts(),
        )
        .drop("window")
    )


def _window(
    time_col: str, window_duration: timedelta, slide_duration: timedelta
) -> Column:
    return window(
        time_col,
        *(f"{d.total_seconds()} seconds" for d in (window_duration, slide_duration)),
    )
