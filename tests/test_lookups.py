"""Tests for recommendations, history and statistics against hand-computed results."""

from datetime import date, timedelta

import pytest

from adrank.models import TOP_CTR, TOP_PRODUCT
from adrank.operators.changes import top_changers
from adrank.operators.lookups import history, get_history_rows, recommendations
from adrank.operators.stats import stats
from tests.comparing import assert_rows_equal

DAY = date(2024, 11, 20)


def day(offset):
    return DAY + timedelta(days=offset)


def test_recommendations_sort_by_score_descending_with_nulls_last(given):
    scores = {"unknown": None, "b": 2, "a": 2, "-": 0, "top": 9}
    tables = given(stored_top_product=[(DAY, "A", *item) for item in scores.items()])
    assert_rows_equal(
        recommendations(tables.rankings, "A", "TOP_PRODUCT", DAY),
        [("A", "TOP_PRODUCT", DAY, ["top", "a", "b", "-", "unknown"])],
    )


@pytest.mark.parametrize(
    "question",
    [("a", "TOP_PRODUCT", DAY), ("A", "TOP_CTR", DAY), ("A", "TOP_PRODUCT", day(1))],
)
def test_unmatched_lookup_returns_empty_list(given, question):
    tables = given(stored_top_product=[(DAY, "A", "p", 1)])
    assert_rows_equal(recommendations(tables.rankings, *question), [(*question, [])])


@pytest.mark.parametrize("name", ["top_ctr", "TOP_CTR ", "TOP_VIEWS", "", None])
def test_rejects_unknown_model_names(empty, name):
    with pytest.raises(ValueError, match="unknown model"):
        recommendations(empty.rankings, "A", name)


def test_history_has_inclusive_seven_day_lookback_and_no_upper_bound(given):
    tables = given(
        stored_top_product=[(day(offset), "A", "p", 1) for offset in (-8, -7, 0, 1)]
    )
    expected = [(day(offset), "p", 1) for offset in (1, 0, -7)]
    assert_rows_equal(history(tables.rankings, "A", DAY), [("A", ([], expected))])
    assert (
        get_history_rows(tables.stored(TOP_PRODUCT), TOP_PRODUCT, "A", DAY).collect()
        == expected
    )


def test_last_days_and_days_before_gaps_count_as_changes(given):
    daily_lists = {
        "daily": ["a", "b", "c"],
        "gap": ["a", "", "a"],
        "wakes": ["-", "a", "a"],
        "idle": ["-", "-", "-"],
        "once": ["", "a", ""],
        "stable": ["ab", "ba", "ab"],
    }
    rows = [
        (day(offset), advertiser, product)
        for advertiser, product_lists in daily_lists.items()
        for offset, products in enumerate(product_lists)
        for product in products
    ]
    change_counts = top_changers(given(stored_top_ctr=rows).stored(TOP_CTR)).collect()
    assert change_counts == [
        ("daily", 3),
        ("gap", 2),
        ("wakes", 2),
        ("idle", 1),
        ("once", 1),
    ]


def test_stats_handles_empty_tables(empty):
    assert_rows_equal(stats(empty.rankings), [(0, [], 0)])
