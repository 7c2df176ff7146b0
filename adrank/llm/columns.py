"""Shared column expressions for corpus operators, and helpers for passing through input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 256


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it per element."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Fold ``merge`` over an integer array, returning the initial zero and every running result.

    Appending to an array copies it, so long arrays are built from short blocks.
    """

    def last(array: Column) -> Column:
        return element_at(array, -1)

    def scan_block(prefix: Column, block: Column) -> Column:
        block_results = aggregate(
            block,
            F.array(last(prefix)),
            lambda acc, x: array_append(acc, merge(last(acc), x)),
        )
        return concat(prefix, F.slice(block_results, 2, _SCAN_BLOCK_SIZE))

    return bind(
        values,
        lambda array: aggregate(
            sequence(lit(1), size(array) + 1, lit(_SCAN_BLOCK_SIZE)),
            F.array(lit(0)),
            lambda acc, start: scan_block(acc, F.slice(array, start, _SCAN_BLOCK_SIZE)),
        ),
    )


def wrap_rows(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_cols``, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in temp_cols.items())
    )


def unwrap_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``added_cols``, replacing fields of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *added_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any of the same name."""
    wrapped = wrap_rows(df, record=struct_col).select("row", "record.*")
    return unwrap_rows(wrapped, *wrapped.columns[1:])


def record(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def align_key_type(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Cast the struct column ``key`` to its exact type in the written table ``reference_df``.

    Otherwise a join casts the key implicitly, and the next operation on that key shuffles again.
    """
    return df.withColumn(key, col(key).cast(reference_df.schema[key].dataType))
