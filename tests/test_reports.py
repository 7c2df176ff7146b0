"""Boundary tests for reports, using hand-computed cases at and just beyond each threshold."""

from datetime import date

from adrank.queries.audits import missing_list_spans
from adrank.queries.evaluation import cutoff_ties, view_concentration
from adrank.queries.traffic import ctr_anomalies, trending_products
from tests.comparing import assert_rows_equal


def november_date(day):
    return date(2024, 11, day)


def make_ad_views(advertiser, day, clicks, impressions, product="p"):
    event_types = ["click"] * clicks + ["impression"] * impressions
    return [
        (advertiser, product, event_type, str(november_date(day)))
        for event_type in event_types
    ]


def views(advertiser, day, **counts):
    return [
        (advertiser, product, str(november_date(day)))
        for product, n in counts.items()
        for _ in range(n)
    ]


def test_anomaly_requires_abs_z_score_above_four_and_at_least_one_expected_click(given):
    daily_counts = {
        "at_four": [(13, 1, 10), (20, 5, 10)],
        "over_four": [(13, 1, 10), (20, 6, 10)],
        "under_one_click": [(13, 1, 10), (20, 9, 9)],
        "eight_days_apart": [(12, 1, 10), (20, 6, 10)],
        "at_minus_four": [(19, 1, 1), (20, 0, 16)],
        "collapsed": [(19, 1, 1), (20, 0, 25)],
    }
    events = [
        row
        for name, days in daily_counts.items()
        for counts in days
        for row in make_ad_views(name, *counts)
    ]
    tables = given(advertisers=zip(daily_counts), ads_views=events)
    assert_rows_equal(
        ctr_anomalies(tables.spark, tables.folder),
        [
            (november_date(20), "over_four", 6, 10, 1.0, 5.0),
            (november_date(20), "collapsed", 0, 25, 25.0, -5.0),
        ],
    )


def test_reports_only_ties_spanning_the_cutoff(given):
    def make_tied_views(advertiser, num_higher, num_tied):
        return views(
            advertiser,
            20,
            **{
                f"p{i}": 2 if i < num_higher else 1
                for i in range(num_higher + num_tied)
            },
        )

    tied_ctr_events = [
        row
        for i in range(21)
        for row in make_ad_views("across", 20, i + 1, 3 * i + 3, f"p{i}")
    ]
    tables = given(
        advertisers=zip(["across", "below", "above"]),
        product_views=make_tied_views("across", 19, 3)
        + make_tied_views("below", 20, 3)
        + make_tied_views("above", 17, 3),
        ads_views=tied_ctr_events,
    )
    assert_rows_equal(
        cutoff_ties(tables.spark, tables.folder),
        [
            ("TOP_PRODUCT", november_date(20), "across", 1.0, 1, 2),
            ("TOP_CTR", november_date(20), "across", 1 / 3, 20, 1),
        ],
    )


def test_concentration_at_exactly_eighty_percent_and_with_even_product_count(given):
    events = views("exact", 20, a=8, b=2) + views("short", 20, a=7, b=1, c=1)
    events += views("flat", 20, **{f"p{i}": 1 for i in range(25)})
    tables = given(advertisers=zip(["exact", "short", "flat"]), product_views=events)
    assert_rows_equal(
        view_concentration(tables.spark, tables.folder),
        [
            ("exact", 10, 2, 1.0, 1, 5.0),
            ("short", 9, 3, 1.0, 2, 1.0),
            ("flat", 25, 25, 0.8, 20, 1.0),
        ],
    )


def test_reports_gaps_from_first_ranking_through_run_date(given):
    ranking_days = {"gaps": [14, 17, 21], "joined": [20], "early": [21], "former": [15]}
    rows = [
        (november_date(day), name, "-")
        for name, days in ranking_days.items()
        for day in days
    ]
    tables = given(
        advertisers=zip(["gaps", "joined", "early", "never"]), stored_top_ctr=rows
    )
    assert_rows_equal(
        missing_list_spans(tables.spark, tables.folder),
        [
            ("TOP_CTR", "gaps", november_date(15), november_date(16), 2, 1),
            ("TOP_CTR", "gaps", november_date(18), november_date(20), 3, 2),
        ],
    )


def test_trending_requires_at_least_four_views_and_lift_of_three(given):
    events = views("a", 25, new=4, few=3, at_three=5, under_three=5, revived=4)
    events += views("a", 18, at_three=7, under_three=8) + views("a", 17, revived=50)
    tables = given(advertisers=[("a",)], product_views=events)
    assert_rows_equal(
        trending_products(tables.spark, tables.folder).drop("date", "advertiser_id"),
        [
            ("new", 4, 0, 5.0, True),
            ("at_three", 5, 7, 3.0, False),
            ("revived", 4, 0, 5.0, False),
        ],
    )
