"""Storage layout for the daily jobs.

<root>/logs/<log>/                            parsed CSV log events by day, Parquet
<root>/staged/<log>/                          the latest run's events, CSV
<root>/snapshots/<model>/run_date=<ISO day>/  rankings from each day's latest run, CSV
<root>/results/<model>/date=<ISO day>/        result tables, Parquet
<root>/archive/<model>/date=<ISO day>/        days that lookups no longer read, Parquet
<root>/reports/<name>/                        records rejected by the latest load, Parquet
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adrank.functions.dates import format_run_date
from adrank.models import MODELS, Model, Rankings
from adrank.monitoring import logged_write
from adrank.schemas import FEED_COLUMNS
from adrank.session import run_concurrently
from adrank.sources.csv_files import (
    cast_to_schema,
    csv_reader,
    csv_writer,
    read_csv,
    write_csv,
)
from adrank.sources.files import Location
from adrank.sources.partitioned_table import PartitionedTable
from adrank.sources.tables import empty_table, overwrite_partitions, write_table


@dataclass(frozen=True)
class Store:
    """The staged logs, daily snapshots and result tables under one root directory."""

    spark: SparkSession
    root: str

    def table(self, model: Model) -> PartitionedTable:
        """Return a model's result table."""
        return PartitionedTable(
            self.spark, f"{self.root}/results/{model.table}", model.schema
        )

    def archive(self, model: Model) -> PartitionedTable:
        """Return the table of rows archived from a model's result table."""
        return PartitionedTable(
            self.spark, f"{self.root}/archive/{model.table}", model.schema
        )

    def filed_log(self, model: Model) -> Location:
        """Return the location of a model's parsed CSV log."""
        return Location(self.spark, f"{self.root}/logs/{model.log}")

    def snapshot(self, model: Model, run_date: date) -> Location:
        """Return the snapshot directory for a run date."""
        return Location(self.spark, f"{self._snapshots(model)}/run_date={run_date}")

    def create_result_tables(self) -> None:
        """Create any missing result tables."""
        for model in MODELS:
            self.table(model).create()

    def has_result_tables(self) -> bool:
        """Return whether any result table exists, even an empty one."""
        return any(self.table(model).root.exists() for model in MODELS)

    def rankings(self, dates: Collection[date] | None = None) -> Rankings:
        """Read both result tables, optionally limited to ``dates``. Raise if either is missing."""
        return {model: self.table(model).open().read(dates) for model in MODELS}

    def import_rankings(self, rankings: Rankings) -> None:
        """Upsert rankings from an external source with the same key, such as a database."""
        self.create_result_tables()

        def import_model(model: Model) -> None:
            self.table(model).upsert(rankings[model], keyed=True)

        run_concurrently(self.spark, import_model, rankings)

    def write_staged(self, model: Model, events_df: DataFrame) -> None:
        """Overwrite a model's staged log, even if ``events_df`` is empty."""
        write_csv(events_df, f"{self.root}/staged/{model.log}")

    def scan_staged(self, model: Model) -> DataFrame:
        """Read a model's staged log and cast it to its schema. Unknown columns remain strings."""
        raw_df = read_csv(
            self.spark, f"{self.root}/staged/{model.log}", FEED_COLUMNS[model.log]
        )
        return cast_to_schema(raw_df, model.log_schema).withColumn(
            "date", col("date").cast("date")
        )

    def write_snapshot(
        self, model: Model, ranking_df: DataFrame, run_date: date
    ) -> None:
        """Overwrite the snapshot for a run date, even if ``ranking_df`` is empty."""
        write_csv(ranking_df, self.snapshot(model, run_date).uri)

    def write_snapshots(
        self,
        model: Model,
        ranking_df: DataFrame,
        run_dates: Collection[date],
        date_col: str = "date",
    ) -> None:
        """Overwrite multiple snapshots in one pass. ``date_col`` holds each row's run date."""
        snapshots_df = ranking_df.withColumn("run_date", format_run_date(col(date_col)))
        root = Location(self.spark, self._snapshots(model))
        with logged_write(
            snapshots_df.hint("rebalance", "run_date"), root.uri
        ) as observed_df:
            overwrite_partitions(observed_df, root, "run_date", run_dates, csv_writer)

    def scan_snapshots(self, model: Model, run_dates: Collection[date]) -> DataFrame:
        """Read the snapshots for ``run_dates``, skipping dates that have none."""
        partitions = Location(self.spark, self._snapshots(model)).partitions("run_date")
        existing_dates = sorted(partitions & set(map(str, run_dates)))
        if not existing_dates:
            return empty_table(self.spark, model.schema)
        paths = [
            f"{self._snapshots(model)}/run_date={run_date}"
            for run_date in existing_dates
        ]
        return csv_reader(self.spark).schema(model.schema).load(paths)

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and read it back."""
        return write_table(df, f"{self.root}/reports/{name}")

    def _snapshots(self, model: Model) -> str:
        return f"{self.root}/snapshots/{model.table}"
