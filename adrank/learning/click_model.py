"""Logistic regression model for the click probability of a product impression."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    try_divide,
)

from adrank.functions.dates import preceding_days_window
from adrank.functions.rates import capped_clicks, total
from adrank.learning.training import (
    RIDGE_PENALTY,
    EvaluationResult,
    fit_linear,
    write_report,
)
from adrank.operators.counts import CTR_EVENT_TYPES, ad_counts, sum_by
from adrank.operators.events import filter_active
from adrank.operators.skew import salted_join
from adrank.schemas import KEY, LIST_KEY, PRODUCT_KEY
from adrank.session import materialize

# Prior strengths, in pseudo-impressions, for smoothing a CTR towards its parent level's CTR.
ADVERTISER_PRIOR = 100
PRODUCT_PRIORS = (5, 40)

# Bin width for the log-odds features. Binning reduces the number of distinct training examples.
GRID_STEP = 0.05

_KEYS_BY_LEVEL = {"advertiser": ["advertiser_id"], "product": PRODUCT_KEY}
_COUNT_COLUMNS = ("hits", "impression")
_EPSILON = 1e-9


def predict_clicks(
    ads_views: DataFrame,
    advertisers: DataFrame,
    start_date: date,
    end_date: date,
    output_dir: str,
) -> EvaluationResult:
    """Train on data before ``start_date`` and predict CTR for products shown through ``end_date``.

    Features are the historical advertiser CTR, smoothed towards the network CTR, and product CTR,
    smoothed towards the advertiser CTR. They use only dates before each example to avoid leakage.
    """
    daily_counts = filter_active(
        ad_counts(ads_views, last=end_date).filter("impression > 0"), advertisers
    )
    product_daily = materialize(
        _with_cumulative_counts(
            daily_counts.withColumn("hits", capped_clicks()), "product"
        )
    )
    advertiser_daily = materialize(
        _with_cumulative_counts(
            sum_by(product_daily, LIST_KEY, _COUNT_COLUMNS), "advertiser"
        )
    )
    examples = salted_join(
        product_daily,
        advertiser_daily.drop(*_COUNT_COLUMNS),
        LIST_KEY,
        spread_by="product_id",
    )

    is_training = col("date") < start_date
    clicks, impressions = (
        advertiser_daily.filter(is_training).agg(*map(total, _COUNT_COLUMNS)).first()
    )
    network_rate = (
        min(max(clicks / impressions, _EPSILON), 1 - _EPSILON) if impressions else 0.5
    )
    advertiser_rate = _smoothed_rate("advertiser", lit(network_rate), ADVERTISER_PRIOR)
    product_rates = (
        _smoothed_rate("product", advertiser_rate, prior) for prior in PRODUCT_PRIORS
    )
    rates = [advertiser_rate, *product_rates]
    features = {f"log_odds_{i}": _log_odds(rate) for i, rate in enumerate(rates)}
    examples = examples.withColumns(features)

    # Aggregate examples with identical features so each training iteration scans few rows.
    train_df = materialize(
        sum_by(examples.filter(is_training), list(features), _COUNT_COLUMNS)
    ).withColumns(
        {"label": col("hits") / col("impression"), "weight": col("impression")}
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-4
    )
    log_odds = fit_linear(regression, list(map(col, features)), train_df, output_dir)
    predictions = examples.filter(~is_training).select(
        *KEY, *CTR_EVENT_TYPES, _clipped_sigmoid(log_odds).alias("predicted_ctr")
    )

    metrics = predictions.agg(
        total("impression").alias("trials"),
        _log_loss(col("predicted_ctr")).alias("log_loss"),
        _log_loss(lit(network_rate)).alias("baseline_log_loss"),
    )
    return EvaluationResult(predictions, write_report(metrics, output_dir))


def _with_cumulative_counts(daily_counts: DataFrame, level: str) -> DataFrame:
    """Add cumulative hits and impressions over all earlier dates as ``<level>_<count>`` columns."""
    window = preceding_days_window(_KEYS_BY_LEVEL[level])
    return daily_counts.withColumns(
        {
            f"{level}_{name}": coalesce(F.sum(name).over(window), lit(0))
            for name in _COUNT_COLUMNS
        }
    )


def _smoothed_rate(level: str, prior_rate: Column, prior_strength: int) -> Column:
    return (col(f"{level}_hits") + prior_strength * prior_rate) / (
        col(f"{level}_impression") + prior_strength
    )


def _log_odds(rate: Column) -> Column:
    """Return the log odds of ``rate``, rounded to the nearest multiple of ``GRID_STEP``."""
    odds = rate / greatest(1 - rate, lit(_EPSILON))
    return rint(log(odds) / GRID_STEP) * GRID_STEP


def _clipped_sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability, clipped to lie strictly between 0 and 1."""
    return greatest(lit(_EPSILON), least(1 / (1 + exp(-log_odds)), lit(1 - _EPSILON)))


def _log_loss(rate: Column) -> Column:
    non_clicks = col("impression") - capped_clicks()
    return -try_divide(
        F.sum(capped_clicks() * log(rate) + non_clicks * log1p(-rate)),
        F.sum("impression"),
    )
