"""In-memory Bradley-Terry fitting for advertisers that are small enough to share a task.

With DataFrame operations, each iteration would shuffle all their entries several times. The module
is pickled by value, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Quadrature step size for reciprocal_terms, giving an error of about 1e-12.
_QUADRATURE_STEP = 0.3


def reciprocal_terms(min_x: float, max_x: float) -> list[dict[str, float]]:
    """Approximate ``1 / x`` on ``[min_x, max_x]`` as a sum of ``weight * exp(-rate * x)`` terms.

    Applies the trapezoid rule to the integral of ``exp(-rate * x)`` over all rates, after the
    double exponential substitution ``rate = exp(u - exp(-u)) / max_x`` (Takahasi and Mori, 1974).
    """
    nodes = np.arange(
        -3.5, np.log(35 * max_x / min_x) + _QUADRATURE_STEP, _QUADRATURE_STEP
    )
    rates = np.exp(nodes - np.exp(-nodes)) / max_x
    weights = _QUADRATURE_STEP * rates * (1 + np.exp(-nodes))
    return [{"rate": rate, "weight": weight} for rate, weight in zip(rates, weights)]


def fit_advertisers(
    batches: Iterator[pa.RecordBatch], iterations: int
) -> Iterator[pa.RecordBatch]:
    """Yield product scores from entries with ``games`` and ``wins``, sorted by advertiser and date.

    Memory holds one batch at a time, plus the last advertiser's rows carried over from the previous.
    """
    carryover = []
    for batch in filter(len, batches):
        entries = pa.concat_batches([*carryover, batch])
        advertiser_ids = entries["advertiser_id"]
        last_group_start = pc.index(advertiser_ids, advertiser_ids[-1]).as_py()
        if last_group_start:
            yield _compute_scores(entries[:last_group_start], iterations)
        carryover = [entries[last_group_start:]]
    for entries in carryover:
        yield _compute_scores(entries, iterations)


def _compute_scores(entries: pa.RecordBatch, iterations: int) -> pa.RecordBatch:
    advertiser_codes, date_codes, product_codes = (
        entries[column].dictionary_encode().indices.to_numpy().astype(np.int64)
        for column in ("advertiser_id", "date", "product_id")
    )
    offset = advertiser_codes * len(entries)
    _, first_rows, product_idx = np.unique(
        offset + product_codes, return_index=True, return_inverse=True
    )
    is_list_start = np.diff(offset + date_codes, prepend=-1) != 0
    list_starts = np.flatnonzero(is_list_start)
    list_idx = np.cumsum(is_list_start) - 1
    games, wins = (
        np.bincount(product_idx, entries[column]) for column in ("games", "wins")
    )

    strength = np.ones(len(first_rows))
    for _ in range(iterations):
        terms = reciprocal_terms(2 * strength.min(), 2 * strength.max())
        rates, weights = np.array([(term["rate"], term["weight"]) for term in terms]).T
        exponentials = np.exp(-np.outer(strength, rates))[product_idx]
        moments = np.add.reduceat(exponentials, list_starts) * weights
        # The moments include the product itself, so subtract the self-comparison term.
        pairwise_sums = (
            np.einsum("ij,ij->i", moments[list_idx], exponentials)
            - 0.5 / strength[product_idx]
        )
        updated = (wins + 1) / (
            2 / (strength + 1) + np.bincount(product_idx, pairwise_sums)
        )
        strength = np.where(games > 0, updated, 1.0)

    keys = {
        column: entries[column].take(first_rows)
        for column in ("advertiser_id", "product_id")
    }
    scores = {"games": games.astype(np.int64), "wins": wins, "strength": strength}
    return pa.record_batch(keys | scores)
