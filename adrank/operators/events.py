"""Event log filters for active advertisers and valid dates.

An event date with a time other than midnight is treated as invalid. Callers whose logs contain full
timestamps must cast the ``date`` column to a date first. Rows are not deduplicated.
"""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from adrank.functions.dates import (
    day_range,
    date_string_variants,
    to_event_date,
    is_valid_event_date,
)
from adrank.functions.text import blank_to_null
from adrank.models import Model
from adrank.operators.skew import lookup_join
from adrank.schemas import DATE, TEXT


class Logs(NamedTuple):
    """The two event logs and the list of active advertisers."""

    ads_views: DataFrame
    product_views: DataFrame
    advertisers: DataFrame

    def of(self, model: Model) -> DataFrame:
        """Return the source event log for ``model``."""
        return getattr(self, model.log)


def distinct_advertisers(df: DataFrame) -> DataFrame:
    """Return the distinct advertiser ids, excluding null and empty ones."""
    return _non_empty_advertiser_ids(df).distinct()


def filter_active(
    df: DataFrame, advertisers: DataFrame, skewed: bool = True
) -> DataFrame:
    """Keep the rows of active advertisers. Duplicates in the active list do not duplicate rows.

    Apply this after aggregating where possible: a large active list is then joined only to the
    aggregates, while Spark pushes the join with a small one down to the scan automatically. Pass
    ``skewed=False`` to skip salting when no advertiser can have more than a few rows per day.
    """
    join_args = (_non_empty_advertiser_ids(advertisers), ["advertiser_id"], "left_semi")
    active_df = lookup_join(df, *join_args) if skewed else df.join(*join_args)
    return active_df.select(*map(_quote_identifier, df.columns))


def mark_active(df: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Add a boolean ``active`` column indicating whether each row's advertiser is active."""
    active_ids = distinct_advertisers(advertisers).withColumn("active", lit(True))
    return lookup_join(df, active_ids, ["advertiser_id"], "left").fillna(
        {"active": False}
    )


def blank_columns_to_null(log: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, matching CSV semantics."""
    text_columns = [field.name for field in log.schema if field.dataType == TEXT]
    return log.withColumns(
        {name: blank_to_null(col(_quote_identifier(name))) for name in text_columns}
    )


def with_run_date(df: DataFrame, run_date: date) -> DataFrame:
    """Set ``date`` to the run date in every row."""
    return df.withColumn("date", lit(run_date))


def filter_days(log: DataFrame, days: Collection[date]) -> DataFrame:
    """Keep events on the given days, converting ``date`` to a date and empty strings to null.

    Date strings are compared without parsing to allow predicate pushdown.
    """
    if _has_date_type(log):
        date_expr = "date"
        literals = [f"DATE '{day}'" for day in sorted(days)]
    else:
        date_expr = "CAST(date AS STRING)"
        literals = [
            f"'{text}'" for day in sorted(days) for text in date_string_variants(day)
        ]
    return _filter_and_normalize_events(
        log, expr(f"{date_expr} IN ({', '.join(literals) or 'NULL'})")
    )


def filter_run_date(log: DataFrame, run_date: date) -> DataFrame:
    """Keep the events on ``run_date`` for all advertisers."""
    return with_run_date(filter_days(log, [run_date]), run_date)


def filter_period(
    log: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Filter like ``filter_days``, from ``first`` to ``last`` inclusive. Both are optional."""
    if first and last:
        return filter_days(log, day_range(first, last))
    date_col = col("date") if _has_date_type(log) else col("date").cast("string")
    # ISO date strings sort chronologically, so range predicates can be pushed down too.
    if first:
        log = log.filter(date_col >= min(date_string_variants(first)))
    if last:
        log = log.filter(date_col <= max(date_string_variants(last)))
    return _filter_and_normalize_events(
        log,
        date_col.isNotNull() if _has_date_type(log) else is_valid_event_date(date_col),
    )


def filter_events(log: DataFrame, advertisers: DataFrame, run_date: date) -> DataFrame:
    """Keep the events on ``run_date`` for active advertisers, preserving all columns."""
    return filter_active(filter_run_date(log, run_date), advertisers)


def filter_received(log: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Keep rows received from ``start`` (inclusive) to ``end`` (exclusive).

    Rows with no arrival time are kept only if ``start`` is None, so adjacent periods cover each
    row exactly once.
    """
    received_at = col("received_at")
    if start:
        log = log.filter(received_at >= lit(start).cast("timestamp_ntz"))
    if end:
        log = log.filter(
            received_at.isNull() | (received_at < lit(end).cast("timestamp_ntz"))
        )
    return log


def filter_on_time(log: DataFrame) -> DataFrame:
    """Keep events received by the end of their event date, or with no arrival time."""
    received_date = col("received_at").cast("date")
    return filter_period(log).filter(
        received_date.isNull() | (received_date <= col("date"))
    )


def _non_empty_advertiser_ids(df: DataFrame) -> DataFrame:
    return df.select("advertiser_id").filter(col("advertiser_id") != "")


def _quote_identifier(name: str) -> str:
    """Quote a column name, since extra log columns may contain dots or other special characters."""
    return "`" + name.replace("`", "``") + "`"


def _has_date_type(log: DataFrame) -> bool:
    return log.schema["date"].dataType == DATE


def _filter_and_normalize_events(log: DataFrame, condition: Column) -> DataFrame:
    return blank_columns_to_null(
        log.filter(condition).withColumn("date", to_event_date(col("date")))
    )
