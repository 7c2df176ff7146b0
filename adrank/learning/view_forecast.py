"""Forecast each product's views one day ahead, using linear regression on the log scale."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    when,
)

from adrank.functions.dates import date_array, day_range, is_weekend, shift_date
from adrank.functions.rates import total
from adrank.learning.training import (
    RIDGE_PENALTY,
    EvaluationResult,
    fit_linear,
    write_report,
)
from adrank.operators.counts import view_counts
from adrank.operators.events import filter_active
from adrank.operators.spreading import repartition_for_expansion
from adrank.schemas import KEY, PRODUCT_KEY
from adrank.session import materialize
from adrank.sources.partitioned_table import collect_partition_values

LOOKBACK_DAYS = 7


def forecast_views(
    product_views: DataFrame,
    advertisers: DataFrame,
    first: date,
    last: date,
    output_dir: str,
) -> EvaluationResult:
    """Train on all days before ``first`` and forecast each day from ``first`` through ``last``.

    Every product viewed in the preceding week gets a forecast, with features from that week only.
    Days with no views in the entire log are excluded from training.
    """
    daily_views = materialize(
        filter_active(view_counts(product_views, None, last), advertisers)
    )
    samples = materialize(
        _build_samples(
            daily_views,
            {*collect_partition_values(daily_views), *day_range(first, last)},
        )
    )

    train_df = _aggregate_duplicate_samples(samples.filter(col("date") < first))
    regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    log_views = fit_linear(regression, _features(), materialize(train_df), output_dir)
    predictions = samples.filter(col("date") >= first).withColumn(
        "predicted_views", expm1(greatest(log_views, lit(0.0)))
    )

    metrics = predictions.agg(
        count("*").alias("forecasts"),
        _squared_log_error("predicted_views").alias("error"),
        _squared_log_error("previous_day").alias("baseline_error"),
    )
    return EvaluationResult(
        predictions.select(*KEY, "views", "predicted_views"),
        write_report(metrics, output_dir),
    )


def _build_samples(daily_views: DataFrame, dates: set[date]) -> DataFrame:
    """Build a sample per product and date, with actual ``views`` and the prior week's features."""
    target_dates = array(
        *(shift_date("viewed_on", lag) for lag in range(LOOKBACK_DAYS + 1))
    )
    lag = datediff("date", "viewed_on")

    def sum_lagged_views(min_lag: int, max_lag: int) -> Column:
        return total(when(lag.between(min_lag, max_lag), col("views")))

    return (
        repartition_for_expansion(
            daily_views, PRODUCT_KEY, (LOOKBACK_DAYS + 1) * daily_views.count()
        )
        .withColumnRenamed("date", "viewed_on")
        .withColumn("date", explode(target_dates))
        .filter(array_contains(date_array(dates), col("date")))
        .groupBy(*KEY)
        .agg(
            sum_lagged_views(0, 0).alias("views"),
            sum_lagged_views(1, 1).alias("previous_day"),
            sum_lagged_views(1, 3).alias("past_three_days"),
            sum_lagged_views(1, LOOKBACK_DAYS).alias("past_week"),
            count_if(lag > 0).alias("days_viewed"),
        )
        .filter(col("days_viewed") > 0)
        .withColumn("weekend", is_weekend("date").cast("int"))
    )


def _aggregate_duplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples, using their count as ``weight``. Long-tail samples are often identical."""
    weighted_samples = samples.groupBy(*samples.drop(*KEY).columns).agg(
        count("*").alias("weight")
    )
    return weighted_samples.withColumn("label", log1p("views"))


def _features() -> list[Column]:
    log_mean_views = log1p(col("past_week") / LOOKBACK_DAYS)
    return [
        log_mean_views,
        log1p(col("past_three_days") / 3),
        log1p("previous_day"),
        col("days_viewed"),
        col("weekend"),
        col("weekend") * log_mean_views,
    ]


def _squared_log_error(prediction_col: str) -> Column:
    return avg(F.pow(log1p(prediction_col) - log1p("views"), 2))
