"""Sources, sinks and execution helpers for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from adrank.sources.csv_files import CSV_OPTIONS, cast_to_schema, read_csv
from adrank.sources.files import TABLE_PARQUET_OPTIONS, Location
from adrank.sources.tables import empty_table

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Keep state on disk with changelog checkpointing, unless the session sets its own state store.
STATE_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows costs a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With version 3, a join opens and commits one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, and a function that reads its output."""

    spark: SparkSession
    writer: DataStreamWriter
    output: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(processingTime=every)

    def drain(self) -> DataFrame:
        """Process all available files in micro-batches, then stop and return the output."""
        self._start(availableNow=True).awaitTermination()
        return self.output()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, then restore the session config, which the query copies at startup."""
        unset_keys = [
            key for key in STATE_SETTINGS if self.spark.conf.get(key, None) is None
        ]
        keys_to_set = unset_keys if _STATE_STORE in unset_keys else []
        for key in keys_to_set:
            self.spark.conf.set(key, STATE_SETTINGS[key])
        try:
            return self.writer.trigger(**trigger).start()
        finally:
            for key in keys_to_set:
                self.spark.conf.unset(key)


def arriving_files(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def arriving_csv_files(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream CSV files with headers from ``folder`` and cast them to ``schema``.

    Column names come from the header of the existing files, so at least one file must be present,
    and only ``received_at`` is optional. A later file with a different header fails the stream
    instead of misaligning columns.
    """
    header_schema = read_csv(
        spark, folder, [n for n in schema.names if n != "received_at"]
    ).schema
    reader = spark.readStream.schema(header_schema).options(
        **CSV_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return cast_to_schema(
        reader.csv(folder, multiLine=True, enforceSchema=False), schema
    )


def append_to_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to the Parquet table ``<folder>/table`` with exactly-once semantics."""
    spark, path = df.sparkSession, f"{folder}/table"

    def read_output() -> DataFrame:
        if not Location(spark, path).exists():
            return empty_table(spark, df.schema)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    writer = (
        _checkpointed(df, folder)
        .format("parquet")
        .options(**TABLE_PARQUET_OPTIONS, path=path)
    )
    return StreamJob(spark, writer.partitionBy(*partition_by), read_output)


def apply_batches(
    df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent on replay."""
    return StreamJob(
        df.sparkSession,
        _checkpointed(df, folder).foreachBatch(process_batch),
        read_output,
    )


def _checkpointed(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
