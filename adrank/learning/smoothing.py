"""Empirical Bayes click-through rates: each product's rate shrunk towards a network-wide prior.

The beta-binomial likelihood depends on the data only through the histograms of successes, failures
and trials per product. Spark aggregates the log into those three histograms, which have fewer than
``sqrt(2n)`` bins each for ``n`` impressions, and the prior is fitted to them on the driver.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from adrank.functions.rates import capped_clicks
from adrank.operators.counts import ad_counts
from adrank.operators.events import filter_active
from adrank.schemas import PRODUCT_KEY
from adrank.session import materialize

PRIOR_BOUNDS = (0.01, 1000.0)


class Histogram(NamedTuple):
    """The number of ``products`` for each distinct value in ``counts``."""

    counts: np.ndarray
    products: np.ndarray

    def slope(self, parameter: float) -> float:
        """Return the derivative of the sum of ``lgamma(count + parameter) - lgamma(parameter)``."""
        digammas = _digamma(np.append(self.counts, 0) + parameter)
        return float(self.products @ (digammas[:-1] - digammas[-1]))


def smoothed_ctr(ads_views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return the fitted prior and posterior mean CTR for each product with impressions."""
    counts = ad_counts(ads_views, by=PRODUCT_KEY).filter(col("impression") > 0)
    active_counts = materialize(filter_active(counts, advertisers))
    alpha, beta = fit_prior(active_counts)
    return active_counts.withColumns(
        {
            "alpha": lit(alpha),
            "beta": lit(beta),
            "smoothed_ctr": (capped_clicks() + alpha)
            / (col("impression") + alpha + beta),
        }
    )


def fit_prior(counts: DataFrame) -> tuple[float, float]:
    """Return the maximum likelihood ``alpha`` and ``beta`` within ``PRIOR_BOUNDS``."""
    successes, failures, trials = _build_histograms(counts)

    def fit_beta(alpha: float) -> float:
        return _maximize_by_bisection(
            lambda beta: failures.slope(beta) - trials.slope(alpha + beta)
        )

    alpha = _maximize_by_bisection(
        lambda alpha: successes.slope(alpha) - trials.slope(alpha + fit_beta(alpha))
    )
    return alpha, fit_beta(alpha)


def _build_histograms(counts: DataFrame) -> list[Histogram]:
    count_cols = [
        capped_clicks(),
        col("impression") - capped_clicks(),
        col("impression"),
    ]
    bins = counts.select(posexplode(array(*count_cols))).groupBy("pos", "col").count()
    table = np.array(sorted(bins.collect()), dtype=float).reshape(-1, 3)
    return [
        Histogram(*table[table[:, 0] == pos, 1:].T) for pos in range(len(count_cols))
    ]


def _maximize_by_bisection(derivative: Callable[[float], float]) -> float:
    """Find the argmax of a unimodal function within ``PRIOR_BOUNDS``, given its derivative."""
    low, high = PRIOR_BOUNDS
    if derivative(low) <= 0:
        return low
    if derivative(high) >= 0:
        return high
    while high / low > 1 + 1e-11:
        mid = math.sqrt(low * high)
        low, high = (mid, high) if derivative(mid) > 0 else (low, mid)
    return math.sqrt(low * high)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma from its asymptotic series at ``x + 12`` and its recurrence relation."""
    correction = (1 / (x[:, None] + np.arange(12))).sum(axis=1)
    y = x + 12
    series = np.polyval([1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12, 0], 1 / (y * y))
    return np.log(y) - 0.5 / y - series - correction
