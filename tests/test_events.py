"""Tests for filtering events by date and active advertiser."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from adrank.functions.dates import day_range, parse_event_date, resolve_run_date
from adrank.operators.events import (
    filter_active,
    filter_days,
    filter_period,
    filter_run_date,
)
from tests.comparing import assert_rows_equal
from tests.odd_tables import INVALID_DATES

DAY = date(2024, 11, 20)
VALID_DATES = ["2024-11-20", "2024-11-20 00:00:00", "2024-11-20T00:00:00"]


@pytest.mark.parametrize(
    "keep",
    [
        lambda df: filter_run_date(df, DAY),
        lambda df: filter_days(df, [DAY, date(2024, 11, 2)]),
        lambda df: filter_period(df),
        lambda df: filter_period(df, first=DAY),
        lambda df: filter_period(df, last=DAY),
    ],
)
def test_filters_accept_only_valid_dates_or_midnight_timestamps(given, keep):
    events_df = given(
        product_views=[("a", text, text) for text in VALID_DATES + INVALID_DATES]
    ).product_views
    assert_rows_equal(
        keep(events_df).select("product_id", "date"),
        [(text, DAY) for text in VALID_DATES],
    )


def test_drops_non_midnight_timestamps_unless_cast_to_date(given):
    rows = [
        ("a", "midnight", "2024-11-20 00:00:00"),
        ("a", "morning", "2024-11-20 10:30:00"),
    ]
    events_df = given(product_views=rows).product_views
    timestamp_df = events_df.withColumn("date", col("date").cast("timestamp_ntz"))
    date_df = events_df.withColumn("date", col("date").cast("date"))
    for filter_fn in (filter_period, lambda df: filter_run_date(df, DAY)):
        assert_rows_equal(filter_fn(timestamp_df).select("product_id"), [("midnight",)])
        assert filter_fn(date_df).count() == 2


def test_parses_dates_with_custom_format(given):
    date_strings = ("20/11/2024", "31/11/2024", "x", None)
    events_df = given(
        product_views=[("a", "p", text) for text in date_strings]
    ).product_views
    parsed_df = events_df.select(parse_event_date(col("date"), "dd/MM/yyyy"))
    assert_rows_equal(parsed_df, [(datetime(2024, 11, 20),), (None,), (None,), (None,)])


@pytest.mark.usefixtures("no_broadcast")
def test_duplicate_active_advertisers_do_not_duplicate_events(given):
    tables = given(
        product_views=[("a",), ("a",), ("A",), ("a ",), ("",), (None,)],
        advertisers=[("a",), ("a",), ("",), (None,)],
    )
    filtered_df = filter_active(tables.product_views, tables.advertisers)
    assert_rows_equal(filtered_df.select("advertiser_id"), [("a",), ("a",)])


def test_run_date_defaults_to_today():
    assert resolve_run_date(DAY) == DAY
    assert abs((resolve_run_date() - date.today()).days) <= 1


def test_day_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        day_range(DAY, date(2024, 11, 19))
