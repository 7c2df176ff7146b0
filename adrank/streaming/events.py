"""Streaming jobs that stage log events by date and deduplicate redelivered rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from adrank.operators.events import filter_active, filter_period
from adrank.streaming.batch_log import BatchLog
from adrank.streaming.jobs import StreamJob, append_to_table, apply_batches


def stage_events(log_df: DataFrame, advertisers: DataFrame, folder: str) -> StreamJob:
    """Append active advertisers' events to their event date partition, however late they arrive.

    Each input file is then parsed once, and the batch jobs read only the dates that they rank
    instead of the whole log.
    """
    events_df = filter_active(filter_period(log_df), advertisers)
    reordered_df = events_df.select("date", *events_df.drop("date").columns)
    return append_to_table(reordered_df, folder, partition_by=["date"])


def drop_repeats(log_df: DataFrame, folder: str) -> StreamJob:
    """Deduplicate rows across all batches so that redeliveries do not inflate counts.

    Rows with no arrival time are all kept, as duplicates cannot be told from separate events.

    ``dropDuplicates`` would keep the whole log as state and shuffle every copy of a row to one
    task. Here duplicates are combined map-side, and since they share their ``received_at``, a batch
    is compared only with the stored rows in its own time range.
    """
    dated_df = log_df.withColumn("received_on", col("received_at").cast("date"))
    batch_log = BatchLog(
        log_df.sparkSession, f"{folder}/table", dated_df.schema, day="received_on"
    )
    received_at = col("received_at")

    def read_overlapping_rows(timestamped_df: DataFrame) -> DataFrame:
        # Collect the bounds as strings to avoid time zone conversion in Python.
        bounds = (agg_fn(received_at).cast("string") for agg_fn in (F.min, F.max))
        dates, start, end = timestamped_df.agg(
            collect_set("received_on"), *bounds
        ).first()
        return batch_log.read(dates).filter(received_at.between(start, end))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamped_df = batch_df.filter(received_at.isNotNull()).withColumn(
            "batch", lit(batch_id)
        )
        new_df = (
            timestamped_df.unionByName(
                read_overlapping_rows(timestamped_df).filter(col("batch") < batch_id)
            )
            .groupBy(*batch_df.columns)
            .agg(F.min("batch").alias("first_batch"))
            .filter(col("first_batch") == batch_id)
            .drop("first_batch")
        )
        batch_log.append(
            new_df.unionByName(batch_df.filter(received_at.isNull())), batch_id
        )

    return apply_batches(
        dated_df,
        folder,
        process_batch,
        lambda: batch_log.read().select(*log_df.columns),
    )
