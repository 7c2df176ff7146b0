"""Micro-batch output partitioned by date and batch ID: ``<path>/date=<day>/batch=<n>``.

This replaces streaming state that would grow without bound. Old dates cost only disk space,
and a batch reads only the date partitions that it affects.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from adrank.schemas import COUNT
from adrank.sources.partitioned_table import PartitionedTable
from adrank.sources.tables import parquet_writer


class BatchLog:
    """An append-only table, partitioned by a ``day`` column, that records each row's batch ID."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, day: str = "date"
    ):
        table_schema = StructType([*schema, StructField("batch", COUNT)])
        self._table = PartitionedTable(spark, path, table_schema, partition=day)
        self._day = day

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. A replayed batch overwrites its own partitions."""
        batch_df = df.withColumn("batch", lit(batch_id)).hint("rebalance", self._day)
        writer = parquet_writer(batch_df).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self._day, "batch").save(self._table.root.uri)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the rows with their ``batch`` ID, optionally limited to ``dates``."""
        return self._table.read(dates)
