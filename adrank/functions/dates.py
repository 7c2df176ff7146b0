"""Event dates, run dates and calendar arithmetic."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    date_sub,
    datediff,
    expr,
    greatest,
    least,
    lit,
    sequence,
    to_timestamp_ntz,
    try_to_timestamp,
    unix_date,
    weekday,
    when,
)

# Spark's casts accept partial dates such as "2024-11", so validate the exact format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_MIDNIGHT_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ]00:00:00)?\z"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def parse_event_date(date_str: Column, pattern: str | None = None) -> Column:
    """Parse an event date string as ``timestamp_ntz``, returning null if it is malformed.

    The expected format is ``yyyy-MM-dd`` with an optional ``HH:mm:ss``, unless a Spark datetime
    ``pattern`` is given.
    """
    if pattern:
        is_parseable = try_to_timestamp(date_str, lit(pattern)).isNotNull()
        return when(is_parseable, to_timestamp_ntz(date_str, lit(pattern)))
    return when(date_str.rlike(_TIMESTAMP_PATTERN), date_str.try_cast("timestamp_ntz"))


def is_valid_event_date(date_str: Column) -> Column:
    """Check whether a string is a valid date or midnight timestamp. Only such events are counted."""
    return date_str.rlike(_MIDNIGHT_PATTERN) & to_event_date(date_str).isNotNull()


def to_event_date(date_str: Column) -> Column:
    """Cast a string that satisfies ``is_valid_event_date`` to a date."""
    return date_str.try_cast("date")


def date_string_variants(day: date) -> list[str]:
    """Return every accepted string representation of ``day``."""
    return [f"{day}", f"{day} 00:00:00", f"{day}T00:00:00"]


def resolve_run_date(run_date: date | None = None) -> date:
    """Return ``run_date`` or today. Call once per job so the date stays fixed across midnight."""
    return run_date or date.today()


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def expand_dates(days: Iterable[date], days_before: int, days_after: int) -> set[date]:
    """Return the given dates plus the surrounding days, clipped to the supported date range."""
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-days_before, days_after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def date_array(days: Iterable[date]) -> Column:
    """Build a sorted array literal of distinct dates in SQL; ``F.lit`` fails on years before 1000."""
    literals = ", ".join(f"DATE '{day}'" for day in sorted(set(days)))
    return expr(f"CAST(array({literals}) AS ARRAY<DATE>)")


def format_run_date(day: Column, prefix: str = "") -> Column:
    """Format a date as the ISO string used to label snapshots and documents."""
    return concat(lit(prefix), date_format(day, "yyyy-MM-dd"))


def shift_date(day: Column | str, days: int) -> Column:
    """Add ``days`` calendar days to a date; a negative value shifts it earlier."""
    return date_add(day, days)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return weekday(day) >= 5


def decay_factor(
    start: Column | str, end: Column | str, half_life_days: float
) -> Column:
    """Return the exponential decay factor from ``start`` to ``end`` for the given half-life."""
    return F.pow(0.5, datediff(end, start) / half_life_days)


def clipped_date_sequence(
    start: Column, end: Column, min_date: date, max_date: date
) -> Column:
    """Return the dates from ``start`` through ``end``, clipped to the bounds, or null if empty."""
    start = greatest(start, lit(min_date))
    end = least(end, lit(max_date))
    return when(start <= end, sequence(start, end))


def trailing_period_end_dates(
    day: Column, window_days: int, min_date: date, max_date: date
) -> Column:
    """Return the end dates, within the bounds, of all trailing windows that contain ``day``."""
    return clipped_date_sequence(
        day, shift_date(day, window_days - 1), min_date, max_date
    )


def date_ordered_window(*partition_cols: str) -> WindowSpec:
    """Return a window ordered by date. With one row per day, the date range bounds partition size."""
    return Window.partitionBy(*partition_cols).orderBy("date")


def preceding_days_window(
    partition_cols: Sequence[str], days: int | None = None
) -> WindowSpec:
    """Return a range window over the ``days`` calendar days before each row; unbounded if None."""
    start = Window.unboundedPreceding if days is None else -days
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date("date"))
        .rangeBetween(start, -1)
    )
