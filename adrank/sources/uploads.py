"""Validation and parsing of CSV uploads, stored one file per row, each with its own header.

Spark's CSV source applies one header to all files and cannot report which file has invalid
quoting. Each body is instead validated and split with regular expressions, in the JVM.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    substr,
    transform,
    when,
    xxhash64,
)

from adrank.functions.text import blank_to_null
from adrank.schemas import FEED_COLUMNS

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows on large files.
_FIELD = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_WELL_QUOTED = rf"\A(?:{_FIELD}(?:,|\r?\n))*+{_FIELD}\z"
_RECORD = r'(?:"[^"]*+"|[^"\r\n]++)++'
_VALUE = r'"[^"]*+"|[^",\n]++'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Above this threshold, a file's records are rebalanced across the cluster before field parsing.
LARGE_FILE_RECORDS = 20_000


def scan_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<feed>/*.csv`` as one row per file, with a hash of the path as its ID."""
    files_df = spark.read.text(f"{folder}/*/*.csv", wholetext=True)
    path = col("_metadata.file_path")
    return files_df.select(
        xxhash64(path).alias("file_id"),
        element_at(split(path, "/"), -2).alias("feed"),
        col("value").alias("body"),
    )


def validate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` and ``records``, or its ``body`` and rejection ``reason``."""
    body = col("body")
    text = when(body.startswith(_BYTE_ORDER_MARK), substr(body, lit(2))).otherwise(body)
    lines = regexp_extract_all("text", lit(_RECORD), 0)
    first_line = coalesce(get("lines", 0), lit(""))
    parsed_df = (
        uploads_df.withColumn("text", text)
        .withColumn("lines", when(col("text").rlike(_WELL_QUOTED), lines))
        .withColumn("header", transform(_split_fields(first_line), _unquote))
    )
    # With the values removed, a record with n fields is a run of n - 1 commas.
    has_extra_fields = regexp_replace("text", _VALUE, "").contains(
        repeat(lit(","), size("header"))
    )
    required_cols = coalesce(
        *(
            when(col("feed") == feed, lit(list(names)))
            for feed, names in FEED_COLUMNS.items()
        )
    )
    reason = (
        when(required_cols.isNull(), "unknown_feed")
        .when(body.isNull(), "no_body")
        .when(col("lines").isNull(), "broken_quoting")
        .when(size(array_except(required_cols, "header")) > 0, "missing_column")
        .when(has_extra_fields, "too_many_fields")
    )
    is_valid = col("reason").isNull()
    return parsed_df.withColumn("reason", reason).select(
        "file_id",
        "feed",
        "reason",
        when(~is_valid, body).alias("body"),
        "header",
        when(is_valid, F.slice("lines", 2, size("lines"))).alias("records"),
    )


def parse_accepted_records(validated_df: DataFrame, feed: str) -> DataFrame:
    """Return one row per record in a feed's accepted files, with the required fields as strings."""
    required_cols = FEED_COLUMNS[feed]
    positions = [
        (array_position("header", name) - 1).cast("int").alias(name)
        for name in required_cols
    ]
    files_df = validated_df.filter(col("reason").isNull() & (col("feed") == feed))
    is_large = size("records") > LARGE_FILE_RECORDS
    small_df, large_df = (
        files_df.filter(predicate).select(
            "file_id", *positions, explode("records").alias("record")
        )
        for predicate in (~is_large, is_large)
    )
    records_df = small_df.union(large_df.hint("rebalance")).withColumn(
        "fields", _split_fields(col("record"))
    )
    values = (
        blank_to_null(_unquote(get("fields", name))).alias(name)
        for name in required_cols
    )
    return records_df.select("file_id", *values)


def filter_rejected_uploads(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their rejection reason and original body."""
    return validated_df.filter(col("reason").isNotNull()).select(
        "file_id", "feed", "reason", "body"
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)


def _unquote(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
