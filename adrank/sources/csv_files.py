"""Read and write CSV files with headers (RFC 4180), round-tripping any string unchanged."""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, unix_micros, xxhash64
from pyspark.sql.types import StructType

from adrank.monitoring import logged_write
from adrank.operators.ranking import union_all
from adrank.sources.files import Location

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
RECORDS_PER_FILE = 2_000_000

FILE_ID = "_file_id"


class InputFile(NamedTuple):
    """File metadata: ``id`` hashes the path; ``version`` combines size and modification time."""

    path: str
    id: str
    version: str


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that overwrites the entire target directory."""
    return (
        rows.write.format("csv")
        .mode("overwrite")
        .options(
            **CSV_OPTIONS,
            timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            maxRecordsPerFile=RECORDS_PER_FILE,
            partitionOverwriteMode="static",
        )
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV files under ``path``. An empty DataFrame produces one header-only file."""
    with logged_write(rows, path) as observed_df:
        csv_writer(observed_df).save(path)


def csv_reader(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    """Return a CSV reader that fails on a header mismatch instead of misaligning columns."""
    return spark.read.format("csv").options(
        **CSV_OPTIONS, multiLine=multi_line, enforceSchema=False
    )


def read_csv(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str],
    multi_line: bool = True,
) -> DataFrame:
    """Read all columns as strings, named by the header, which must include ``required_cols``.

    The files under ``path`` must share one header; use ``read_input_files`` if they differ.
    """
    return _require_columns(
        csv_reader(spark, multi_line).load(path), required_cols, path
    )


def list_input_files(spark: SparkSession, path: str) -> list[InputFile]:
    """List the non-empty files at ``path`` without reading them. Raise if there are none."""
    version = concat_ws(" ", "length", unix_micros("modificationTime"))
    listing_df = spark.read.format("binaryFile").load(path).filter(col("length") > 0)
    files = sorted(
        map(InputFile._make, listing_df.select("path", _file_id(), version).collect())
    )
    if not files:
        raise FileNotFoundError(f"there are no files at {path}")
    return files


def read_input_files(
    spark: SparkSession,
    path: str,
    files: Sequence[InputFile],
    required_cols: Sequence[str],
    multi_line: bool = True,
) -> DataFrame:
    """Read ``files`` at ``path``, each using its own header, and add the ``FILE_ID`` column.

    Files with identical headers are scanned together. Columns a file lacks are null in its rows.
    """
    paths_by_header = defaultdict(list)
    for file in files:
        paths_by_header[Location(spark, file.path).first_line()].append(file.path)
    options = {"basePath": path} if Location(spark, path).is_folder() else {}

    def read_group(paths: list[str]) -> DataFrame:
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_path) for file_path in paths
        ]
        schema = csv_reader(spark, multi_line=False).load(escaped_paths[0]).schema
        df = csv_reader(spark, multi_line).schema(schema).load(escaped_paths, **options)
        return _require_columns(df, required_cols, paths[0]).withColumn(
            FILE_ID, _file_id()
        )

    return union_all(*map(read_group, paths_by_header.values()))


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns found in ``schema`` to their declared types; invalid values become null."""
    fields = [field for field in schema if field.name in rows.columns]
    return rows.withColumns({f.name: col(f.name).try_cast(f.dataType) for f in fields})


def _require_columns(
    rows: DataFrame, required_cols: Sequence[str], path: str
) -> DataFrame:
    if missing := [name for name in required_cols if name not in rows.columns]:
        raise ValueError(f"{path} lacks the columns {missing}")
    return rows


def _file_id() -> Column:
    return F.hex(xxhash64("_metadata.file_path"))
