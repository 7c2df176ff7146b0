"""Tests for market assignment and product suggestions on synthetic data with known markets."""

import random
from datetime import date

import pytest

from adrank.learning import suggestions
from adrank.learning.markets import GLOBAL_MARKET, assign_markets
from adrank.operators.counts import count_views
from adrank.schemas import PRODUCT_KEY
from tests.comparing import rows_of

MARKETS = "abcdef"
PRODUCTS = {market: [f"{market}{i}" for i in range(12)] for market in MARKETS}


@pytest.fixture
def holdings():
    """Map advertisers to their products.

    Each market has a leader with all its products and three followers with random subsets.
    The "giant" advertiser carries the products of every market.
    """
    rng = random.Random(2)
    holdings = {"giant": sum(PRODUCTS.values(), []), "loner": ["own"]}
    for market, products in PRODUCTS.items():
        holdings[f"{market}-leader"] = products
        holdings |= {
            f"{market}-{size}": rng.sample(products, size) for size in (3, 6, 9)
        }
    return holdings


@pytest.fixture
def catalogues(given, holdings):
    rows = [
        (advertiser, product)
        for advertiser, products in holdings.items()
        for product in products
    ]
    return count_views(given(product_views=rows).product_views, PRODUCT_KEY)


def test_cross_market_advertiser_does_not_merge_markets(holdings, catalogues):
    memberships = rows_of(assign_markets(catalogues))
    for advertiser, products in holdings.items():
        weights = {
            market: weight
            for member, _, market, weight in memberships
            if member == advertiser
        }
        assert (
            advertiser,
            len(products),
            GLOBAL_MARKET,
            weights.pop(GLOBAL_MARKET),
        ) in memberships
        if "-" in advertiser:
            assert (
                sum(
                    w
                    for market, w in weights.items()
                    if market.startswith(advertiser[:2])
                )
                > 0.75
            )


@pytest.mark.usefixtures("no_broadcast")
def test_suggestions_rank_missing_market_products_first_and_fill_top_k(
    holdings, catalogues, monkeypatch
):
    monkeypatch.setattr(suggestions, "PLACES_PER_BLOCK", 5)
    rows = (
        suggestions.suggest_from_catalogues(catalogues, k=10).orderBy("rank").collect()
    )
    for advertiser, products in holdings.items():
        suggested = [row.product_id for row in rows if row.advertiser_id == advertiser]
        assert len(suggested) == (1 if advertiser == "giant" else 10)
        if "-" in advertiser:
            missing = set(PRODUCTS[advertiser[0]]) - set(products)
            assert set(suggested[: len(missing)]) == missing


def test_suggestions_meet_minimum_recall_with_skewed_advertiser_views(given, tmp_path):
    rng, events = random.Random(3), []
    for _ in range(9_000):
        advertiser_index = rng.randrange(200)
        product = f"m{advertiser_index % 20}-{int(40 * rng.random() ** 2)}"
        advertiser = "hot" if rng.random() < 1 / 3 else f"a{advertiser_index}"
        events.append(
            (advertiser, product, "2024-11-20" if rng.random() < 0.7 else "2024-12-03")
        )
    tables = given(advertisers={row[:1] for row in events}, product_views=events)
    week = (date(2024, 12, 2), date(2024, 12, 8))
    report = suggestions.suggest_products(
        *tables.logs[1:], *week, str(tmp_path)
    ).report.first()
    assert (
        report.targets > report.reachable >= report.found >= 0.2 * report.targets >= 100
    )
