"""Ranking snapshots queued for loading: ``<inbox>/snapshot_id=<n>/*.csv``.

Multi-file snapshots record their line order in a ``line_id`` column. The column is optional for
single-file snapshots.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from adrank.models import Model
from adrank.sources.csv_files import cast_to_schema, csv_writer, read_csv
from adrank.sources.files import Location
from adrank.sources.tables import empty_table


def write_inbox(lines_df: DataFrame, inbox: str) -> None:
    """Queue snapshots for loading, overwriting queued ones with the same IDs."""
    Location(lines_df.sparkSession, inbox).make_folder()
    writer = csv_writer(lines_df).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("snapshot_id").save(inbox)


def scan_inbox(spark: SparkSession, inbox: str, model: Model) -> DataFrame:
    """Read all queued lines. Raise if the inbox is missing or has a file outside its partitions."""
    inbox_dir = Location(spark, inbox)
    if not inbox_dir.exists():
        raise FileNotFoundError(f"there is no inbox at {inbox}")
    if unexpected_names := [
        name
        for name in inbox_dir.names("")
        if not name.startswith(("snapshot_id=", "_", "."))
    ]:
        raise ValueError(
            f"{inbox} holds {unexpected_names[0]}, which is no folder snapshot_id=<n>"
        )
    if not inbox_dir.partitions("snapshot_id"):
        return empty_table(spark, model.line_schema).withColumn(
            "unreadable", lit(False)
        )
    return parse_snapshot_lines(read_csv(spark, inbox, model.columns), model)


def parse_snapshot_lines(raw_df: DataFrame, model: Model) -> DataFrame:
    """Cast snapshot lines to their schema, flagging malformed ones as ``unreadable``."""
    if "line_id" not in raw_df.columns:
        # A single task reads each file sequentially, so these IDs preserve line order.
        raw_df = raw_df.withColumn("line_id", monotonically_increasing_id())
    cast_failures = (
        col(field.name).isNotNull() & col(field.name).try_cast(field.dataType).isNull()
        for field in model.line_schema
    )
    flagged_df = raw_df.select(
        *model.line_schema.names, reduce(or_, cast_failures).alias("unreadable")
    )
    return cast_to_schema(flagged_df, model.line_schema)
