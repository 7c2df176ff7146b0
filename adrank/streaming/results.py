"""Streaming jobs that incrementally maintain statistics over the ranking tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adrank.functions.dates import expand_dates
from adrank.models import MODELS, Rankings
from adrank.operators.changes import count_changes
from adrank.operators.ranking import union_all
from adrank.operators.skew import lookup_join
from adrank.schemas import COUNT, DATE, KEY, TEXT, build_schema
from adrank.session import scratch_table
from adrank.sources.partitioned_table import PartitionedTable
from adrank.streaming.batch_log import BatchLog
from adrank.streaming.cells import DEFAULT_NUM_BUCKETS, DateBucket, BucketedStore
from adrank.streaming.jobs import StreamJob, append_to_table, apply_batches

CHANGE_COUNTS_SCHEMA = build_schema(
    advertiser_id=TEXT, list_days=COUNT, last_date=DATE, changes=COUNT, bucket=COUNT
)
SEEN_KEYS_SCHEMA = build_schema(
    date=DATE, advertiser_id=TEXT, product_id=TEXT, batch=COUNT
)


def emit_model_matches(
    rankings: Rankings,
    folder: str,
    forget_after: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamJob:
    """Join the two ranking streams, appending each key as soon as it has arrived on both.

    This finds the products that both models recommend without joining the full tables.

    Unmatched rows are buffered indefinitely in ``<folder>/waiting``. Each stream delivers a key only
    once, so matched rows are evicted. Set ``forget_after`` (e.g. ``"30 days"``) to bound the state
    with a watermark on the date instead, at the cost of missing matches for late-arriving days.
    """
    if forget_after:
        return _emit_matches_with_watermark(rankings, folder, forget_after)
    rankings_df = union_all(*(rankings[model] for model in MODELS))
    stream_df = rankings_df.withColumn("models", lit(1))
    metrics = rankings_df.drop(*KEY).columns
    store = BucketedStore(rankings_df.sparkSession, folder, buckets)
    pending_table = store.table("waiting", stream_df.schema)
    match_log = BatchLog(
        rankings_df.sparkSession, f"{folder}/table", rankings_df.schema
    )
    is_matched = col("models") == len(MODELS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pending_table.has_applied(change_id := f"batch-{batch_id}"):
            return
        affected = store.touched_by(batch_df)
        grouped = union_all(pending_table.read(affected), batch_df).groupBy(*KEY)
        merged_df = grouped.agg(
            *(F.max(m).alias(m) for m in metrics), F.sum("models").alias("models")
        )
        with scratch_table(merged_df) as staged_df:
            match_log.append(staged_df.filter(is_matched).drop("models"), batch_id)
            pending_table.rewrite(
                affected,
                lambda _: store.filed(staged_df.filter(~is_matched)),
                change_id,
            )

    return apply_batches(
        stream_df, folder, process_batch, lambda: match_log.read().drop("batch")
    )


def track_change_counts(
    ranking: DataFrame, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
) -> StreamJob:
    """Maintain each advertiser's count of list changes, handling partial and out-of-order lists.

    The advertisers with the most changes can then be read from a small table, without comparing
    all stored lists.

    New rows only affect their advertiser's comparisons for the same day and the previous day.
    Changes are counted with and without the batch, and the delta is added to the stored counts.
    """
    spark = ranking.sparkSession
    store = BucketedStore(spark, folder, buckets)
    seen_keys = store.table("keys", SEEN_KEYS_SCHEMA)
    table = PartitionedTable(
        spark, f"{folder}/table", CHANGE_COUNTS_SCHEMA, ["advertiser_id"], "bucket"
    )

    def apply_delta(stored_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return _merge_change_counts(stored_df, delta_df).withColumn(
            "bucket", store.bucket()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(
            store.filed(batch_df.withColumn("batch", lit(batch_id)))
        ) as new_df:
            affected = store.touched_by(new_df)
            change_id = f"batch-{batch_id}"
            seen_keys.rewrite(affected, new_df.unionByName, change_id)
            scan_partitions = {
                DateBucket(day, p.bucket)
                for p in affected
                for day in expand_dates([p.day], 1, 1)
            }
            advertisers = new_df.select("advertiser_id").distinct()
            keys_df = lookup_join(
                seen_keys.read(scan_partitions),
                advertisers,
                ["advertiser_id"],
                "left_semi",
            )
            retractions_df = count_changes(
                keys_df.filter(col("batch") < batch_id)
            ).withColumns({name: -col(name) for name in ("list_days", "changes")})
            delta_df = count_changes(keys_df).unionByName(retractions_df)
            table.merge(delta_df, apply_delta, {p.bucket for p in affected}, change_id)

    return apply_batches(
        ranking.select(*KEY), folder, process_batch, lambda: table.read().drop("bucket")
    )


def _emit_matches_with_watermark(
    rankings: Rankings, folder: str, watermark_delay: str
) -> StreamJob:
    ctr_df, views_df = (
        rankings[model]
        .withColumn("event_time", col("date").cast("timestamp"))
        .withWatermark("event_time", watermark_delay)
        for model in MODELS
    )
    return append_to_table(
        ctr_df.join(views_df, [*KEY, "event_time"]).drop("event_time"), folder
    )


def _merge_change_counts(stored_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    return (
        union_all(stored_df, delta_df)
        .groupBy("advertiser_id")
        .agg(
            F.sum("list_days").alias("list_days"),
            F.max("last_date").alias("last_date"),
            F.sum("changes").alias("changes"),
        )
    )
