"""Tests for the TOP_CTR and TOP_PRODUCT models against hand-computed results."""

from datetime import date

import pytest

from adrank.functions.dates import day_range
from adrank.models import MODELS, TOP_CTR, TOP_PRODUCT
from adrank.operators.ranking import rank_log, top_ctr, top_product
from adrank.operators.stats import stats
from tests.comparing import assert_rows_equal

DAY = date(2024, 11, 20)
ACTIVE_ADVERTISERS = [("A",), ("A",), ("B",), ("C",), ("D",)]


def make_ad_views(advertiser, product, clicks, impressions, day=str(DAY)):
    event_types = ["click"] * clicks + ["impression"] * impressions
    return [(advertiser, product, event_type, day) for event_type in event_types]


def views(advertiser, product, count):
    return [(advertiser, product, str(DAY))] * count


@pytest.fixture
def one_day(given):
    return given(
        advertisers=ACTIVE_ADVERTISERS,
        ads_views=[
            *make_ad_views("A", "p1", 1, 2),
            ("A", "p1", "hover", str(DAY)),
            *make_ad_views("A", "p2", 2, 4),
            *make_ad_views("A", "p3", 3, 1),
            *make_ad_views("A", "p4", 2, 0),
            *make_ad_views("A", "p5", 0, 3),
            *make_ad_views("A", "p5", 1, 0, "2024-11-19"),
            *make_ad_views("A", "p5", 1, 0, "junk"),
            *make_ad_views("A", "p5", 1, 0, "2024-11-20 10:30:00"),
            *make_ad_views("A", None, 1, 1),
            *make_ad_views("B", "p1", 0, 5),
            *make_ad_views("Z", "p1", 1, 1),
        ],
        product_views=[
            *views("A", "p1", 3),
            *views("A", "p2", 3),
            *views("A", "p9", 1),
            *views("A", None, 7),
            *views("B", "p1", 2),
            *views("C", None, 1),
            *views("C", "", 1),
            *views("Z", "p1", 9),
        ],
    )


def test_top_ctr_lists_positive_rates_and_covers_every_active_advertiser(one_day):
    assert_rows_equal(
        top_ctr(one_day.ads_views, one_day.advertisers, [DAY]),
        [
            (DAY, "A", "p3", 3, 1, 3.0),
            (DAY, "A", "p1", 1, 2, 0.5),
            (DAY, "A", "p2", 2, 4, 0.5),
            *((DAY, advertiser, "-", 0, 0, 0.0) for advertiser in "BCD"),
        ],
    )


def test_top_product_covers_only_advertisers_with_views(one_day):
    assert_rows_equal(
        top_product(one_day.product_views, one_day.advertisers, [DAY]).drop("date"),
        [("A", "p1", 3), ("A", "p2", 3), ("A", "p9", 1), ("B", "p1", 2), ("C", "-", 0)],
    )


@pytest.mark.parametrize(
    "model, k, kept", [(TOP_CTR, 2, ["p3", "p1"]), (TOP_PRODUCT, 1, ["p1"])]
)
def test_top_k_breaks_ties_by_lowest_product_id(one_day, model, k, kept):
    ranking = rank_log(model, one_day.logs.of(model), one_day.advertisers, [DAY], k)
    assert_rows_equal(
        ranking.filter("advertiser_id = 'A'").select("product_id"), zip(kept)
    )


def test_day_without_events_has_only_ctr_placeholders(one_day):
    empty_day = date(2025, 1, 1)
    assert_rows_equal(
        top_ctr(one_day.ads_views, one_day.advertisers, [empty_day]),
        [(empty_day, advertiser, "-", 0, 0, 0.0) for advertiser in "ABCD"],
    )
    assert top_product(
        one_day.product_views, one_day.advertisers, [empty_day]
    ).isEmpty()


def test_stats_includes_placeholders(one_day):
    rankings = {
        m: rank_log(m, one_day.logs.of(m), one_day.advertisers, [DAY]) for m in MODELS
    }
    assert_rows_equal(
        stats(rankings), [(4, [(advertiser, 1) for advertiser in "ABCD"], 3)]
    )


def test_rejects_zero_k(one_day):
    with pytest.raises(ValueError, match="at least one product"):
        top_ctr(one_day.ads_views, one_day.advertisers, [DAY], k=0)
