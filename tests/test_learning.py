"""Tests for trained models: row coverage, holdout accuracy and absence of temporal leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from adrank.learning.training import fit_linear
from adrank.queries import learning
from adrank.queries.common_sql import LOG_CTES
from adrank.queries.defaults import LAST_DAY, THIRD_WEEK
from adrank.schemas import KEY
from tests.comparing import run_sql

HOLDOUT_DATE_FILTER = f"BETWEEN '{THIRD_WEEK}' AND '{LAST_DAY}'"


@pytest.fixture
def run(tables, tmp_path):
    """Provide a query runner that returns a SQL helper over ``result`` and the saved report."""

    def run_query(query):
        result = query(tables.spark, tables.folder, output_dir=str(tmp_path))
        report = tables.spark.read.parquet(str(tmp_path / "report")).first()
        return (
            lambda sql: run_sql(tables.folder, f"WITH {LOG_CTES} {sql}", result=result),
            report,
        )

    return run_query


@pytest.mark.parametrize("name", ["view_forecast", "learned_ranking"])
def test_training_covers_prior_days_but_skips_gap_after_outlier_date(
    given, monkeypatch, name
):
    days = [date(2024, 11, 18) + timedelta(days=offset) for offset in range(14)]
    log_dates = [str(day) for day in (date(1970, 1, 1), *days)]
    tables = given(
        advertisers=[("a",)],
        ads_views=[("a", "p", "click", day) for day in log_dates],
        product_views=[("a", "p", day) for day in log_dates],
    )
    sample_counts = []

    def fit_spy(estimator, features, training_df, output_dir):
        # The forecast aggregates identical samples, dropping the date and using the count as weight.
        sample_counts.extend(
            1 if "date" in row else row.weight for row in training_df.collect()
        )
        return fit_linear(estimator, features, training_df, output_dir)

    monkeypatch.setattr(f"adrank.learning.{name}.fit_linear", fit_spy)
    getattr(learning, name)(tables.spark, tables.folder)
    assert sum(sample_counts) == {"view_forecast": 13, "learned_ranking": 14}[name]


def test_models_handle_single_event_logs(given):
    tables = given(
        advertisers=[("a",)],
        ads_views=[("a", "p", "impression", "2024-12-03")],
        product_views=[("a", "p", "2024-12-03")],
    )
    row_counts = {
        "smoothed_ctr": 1,
        "click_model": 1,
        "advertiser_segments": 1,
        "learned_ranking": 5,
    }
    for name, expected in (row_counts | {"view_forecast": 5}).items():
        assert (
            getattr(learning, name)(tables.spark, tables.folder).dropna().count()
            == expected
        )
