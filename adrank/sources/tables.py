"""Readers and writers for plain Parquet tables, including the ad network's source tables."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from adrank import schemas
from adrank.models import MODELS, Model, Rankings
from adrank.monitoring import logged_write
from adrank.operators.events import Logs
from adrank.sources.files import TABLE_PARQUET_OPTIONS, Location


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and prunes from the plan."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that overwrites its entire target directory."""
    writer = rows.write.format("parquet").mode("overwrite")
    return writer.options(**TABLE_PARQUET_OPTIONS, partitionOverwriteMode="static")


def overwrite_partitions(
    rows: DataFrame,
    root: Location,
    column: str,
    partitions: Collection[object],
    make_writer: Callable[[DataFrame], DataFrameWriter],
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate any others in ``partitions``.

    Dynamic overwrite skips partitions with no new rows, so these are detected by their stale files.
    """
    partition_dirs = (root / f"{column}={value}" for value in partitions)
    old_files = {
        directory: next(directory.names("part-"), None) for directory in partition_dirs
    }
    make_writer(rows).option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).save(root.uri)
    for directory, filename in old_files.items():
        if filename and (directory / filename).exists():
            make_writer(empty_table(rows.sparkSession, rows.drop(column).schema)).save(
                directory.uri
            )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back.

    With ``rebalance=False`` there is no shuffle, and each task writes a file for every partition
    that it holds.
    """
    output_df = (
        rows.hint("rebalance", *partition_by) if partition_by and rebalance else rows
    )
    with logged_write(output_df, path) as observed_df:
        parquet_writer(observed_df).partitionBy(*partition_by).save(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<name>.parquet`` with an explicit schema to avoid a schema inference job."""

    spark: SparkSession
    folder: str

    @property
    def ads_views(self) -> DataFrame:
        return self._read("ads_views", schemas.ADS_VIEWS_SCHEMA)

    @property
    def product_views(self) -> DataFrame:
        return self._read("product_views", schemas.PRODUCT_VIEWS_SCHEMA)

    @property
    def advertisers(self) -> DataFrame:
        return self._read("advertisers", schemas.ADVERTISERS_SCHEMA)

    @property
    def logs(self) -> Logs:
        return Logs(self.ads_views, self.product_views, self.advertisers)

    @property
    def api_requests(self) -> DataFrame:
        return self._read("api_requests", schemas.API_REQUESTS_SCHEMA)

    @property
    def csv_uploads(self) -> DataFrame:
        return self._read("csv_uploads", schemas.CSV_UPLOADS_SCHEMA)

    @property
    def rankings(self) -> Rankings:
        return {model: self.stored(model) for model in MODELS}

    @property
    def published(self) -> Rankings:
        """A dump of the serving database's two tables."""
        return {
            model: self._read(f"published_{model.table}", model.schema)
            for model in MODELS
        }

    def stored(self, model: Model) -> DataFrame:
        """Read a model's result table as written by previous runs."""
        return self._read(f"stored_{model.table}", model.schema)

    def snapshot_lines(self, model: Model) -> DataFrame:
        """Read the lines of a model's ranking snapshots that are queued for loading."""
        return self._read(
            f"{model.table.removeprefix('top_')}_snapshots", model.line_schema
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
