"""Shared helpers for fitting, saving and scoring models, and for reporting holdout metrics."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from adrank.monitoring import logger
from adrank.sources.tables import write_table

# Enough regularisation to keep the fit well defined with constant or collinear features.
RIDGE_PENALTY = 1e-6


class EvaluationResult(NamedTuple):
    """A model's predictions for the holdout period and a single-row metrics report."""

    predictions: DataFrame
    report: DataFrame


def fit_linear(
    estimator: Predictor,
    features: Sequence[Column],
    train_df: DataFrame,
    output_dir: str,
) -> Column:
    """Fit a linear model using ``label`` and ``weight``, and save it to ``<output_dir>/model``.

    Returns the saved model's linear predictor as an expression over the ``features``. Unlike
    ``transform``, which builds a vector for every row, the expression is compiled into the scan.
    """
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    # Two low-weight dummy samples, labelled 0 and 1, allow fitting on an empty training set.
    prior_samples = train_df.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(lit([0.0] * len(features))), col("id").cast("double"), lit(1e-3)
    )
    samples = train_df.select(vector.alias("features"), "label", "weight").union(
        prior_samples
    )
    model = estimator.setWeightCol("weight").fit(samples)
    model.write().overwrite().save(f"{output_dir}/model")

    saved_model = type(model).load(f"{output_dir}/model")
    terms = (
        float(coef) * feature
        for coef, feature in zip(saved_model.coefficients, features)
    )
    return sum(terms, lit(saved_model.intercept))


def write_report(metrics: DataFrame, output_dir: str) -> DataFrame:
    """Write a single-row metrics report to ``<output_dir>/report``, log it, and return it."""
    report = write_table(metrics, f"{output_dir}/report")
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", output_dir, report.first().asDict())
    return report
