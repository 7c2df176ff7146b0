"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_sql(folder: str, sql: str, **frames: DataFrame) -> list[tuple]:
    """Run ``sql`` in DuckDB and return its rows, with ``frames`` registered as named views."""
    with connect_duckdb(folder) as connection:
        for name, frame in frames.items():
            connection.register(name, frame.toArrow())
        return connection.sql(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect all rows as plain nested tuples in a deterministic order."""
    return _sort_rows(frame.toArrow().to_pylist())


def assert_rows_equal(frame: DataFrame, expected: Iterable) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance."""
    actual_rows = rows_of(frame)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:20]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"{row} is not {expected_row}"


def assert_matches_sql(frame: DataFrame, sql: str, folder: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``sql``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert frame.schema.simpleString() == schema.simpleString()
    assert_rows_equal(frame, expected.to_pylist())


def _sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right
