"""Estimate each advertiser's click uplift from serving ``TOP_CTR`` instead of ``TOP_PRODUCT``.

Advertisers request both models during a day, which is treated as a switchback experiment. Each
hour's ad events are attributed to the model of the last non-empty response before that hour. The
models' click rates are compared within each day (the Mantel-Haenszel rate difference), so neither
advertiser size nor day-to-day variation confounds the estimate.

Among thousands of advertisers, some differences are large by chance. Each is therefore shrunk
towards the network mean, to the extent that sampling error explains the variation between them (a
random-effects model; DerSimonian and Laird, "Meta-analysis in clinical trials", 1986).

The request log is not a randomised trial. The estimate is causal only if advertisers display the
list they fetched last and their choice of model is unrelated to upcoming clicks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hour,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from adrank.models import TOP_CTR, TOP_PRODUCT, Model, Rankings
from adrank.operators.counts import pivot_event_counts
from adrank.operators.events import distinct_advertisers, filter_days
from adrank.operators.ranking import union_all
from adrank.operators.stored_lists import MODEL_LIST_KEY, drop_placeholders
from adrank.schemas import LIST_KEY
from adrank.session import materialize
from adrank.sources.partitioned_table import collect_partition_values


def served_model_uplift(
    requests: DataFrame,
    ads_views: DataFrame,
    advertisers: DataFrame,
    rankings: Rankings,
    z: float = 1.96,
) -> DataFrame:
    """Return one row per active advertiser, with gains in clicks per impression.

    ``ctr_gain`` is the observed gain, null if no day has both models, and ``extra_clicks`` is that
    gain times the compared impressions. ``basis`` gives the source of ``expected_gain``: ``own``
    (shrunk towards the network mean), ``network`` (the mean alone) or ``none`` (no observed gains).
    ``expected_extra_clicks`` is the expected gain times the advertiser's total ``impressions``.

    ``better_model`` is set only if ``expected_gain`` is over ``z`` times ``expected_error`` from 0.
    Estimating the between-advertiser variance requires two advertisers with observed gains; with
    fewer, the error is null for the remaining advertisers.
    """
    traffic = pivot_event_counts(ads_views, ["advertiser_id"]).drop("click")
    estimates = materialize(
        distinct_advertisers(advertisers)
        .join(
            traffic.withColumnRenamed("impression", "impressions"),
            "advertiser_id",
            "left",
        )
        .join(
            _estimate_advertiser_gains(
                _hourly_counts_by_model(requests, ads_views, rankings)
            ),
            "advertiser_id",
            "left",
        )
        .fillna(0, ["impressions", "compared_days", "compared_impressions"])
        .withColumn("extra_clicks", col("ctr_gain") * col("compared_impressions"))
    )
    gain = col("expected_gain")
    margin = z * col("expected_error")
    basis = when(isnotnull("ctr_gain"), "own").when(gain.isNotNull(), "network")
    better_model = when(gain > margin, TOP_CTR.name).when(
        gain < -margin, TOP_PRODUCT.name
    )
    return _with_expected_gain(estimates).withColumns(
        {
            "expected_extra_clicks": gain * col("impressions"),
            "basis": basis.otherwise("none"),
            "better_model": better_model,
        }
    )


def _with_expected_gain(estimates: DataFrame) -> DataFrame:
    """Shrink each observed gain towards the network mean. Smaller errors mean less shrinkage."""
    network_gain, network_gain_var, between_var, between_var_error = (
        lit(value).cast("double")
        for value in estimates.agg(*_network_gain_aggregates()).first()
    )
    reliability = between_var / (between_var + F.pow("standard_error", 2))
    shrunk_gain = reliability * col("ctr_gain") + (1 - reliability) * network_gain
    shrunk_error = sqrt(
        (1 - reliability) * between_var
        + (1 - reliability) ** 2 * (network_gain_var + between_var_error)
    )
    fallback_error = sqrt(between_var + between_var_error + network_gain_var)
    return estimates.withColumns(
        {
            "expected_gain": coalesce(shrunk_gain, network_gain),
            "expected_error": coalesce(shrunk_error, "standard_error", fallback_error),
        }
    )


def _network_gain_aggregates() -> list[Column]:
    """Build aggregates for the mean gain, its variance, between-advertiser variance and its error."""
    gain = col("ctr_gain")
    weight = F.pow("standard_error", -2)
    total_weight = F.sum(weight)
    dof = count(gain) - 1
    mean = F.sum(weight * gain) / total_weight
    concentration = F.sum(weight**2) / total_weight**2
    # Under sampling error alone, the expected value of Cochran's Q is its degrees of freedom.
    excess_q = greatest(
        F.sum(weight * gain**2) - total_weight * mean**2 - dof, lit(0.0)
    )
    scale = when(dof > 0, try_divide(lit(1.0), total_weight * (1 - concentration)))
    between_var = excess_q * scale
    return [
        mean,
        1 / total_weight + between_var * concentration,
        between_var,
        sqrt(2 * dof) * scale,
    ]


def _estimate_advertiser_gains(hourly_counts: DataFrame) -> DataFrame:
    """Estimate each advertiser's ``ctr_gain`` and ``standard_error`` from days with both models."""

    def sum_for_model(model: Model, col_name: str) -> Column:
        return F.sum(when(col("model") == model.name, col(col_name)))

    def ctr(model: Model) -> Column:
        return try_divide(
            sum_for_model(model, "click"), sum_for_model(model, "impression")
        )

    top_ctr_share = try_divide(
        sum_for_model(TOP_CTR, "impression"), F.sum("impression")
    )
    daily_gains = (
        hourly_counts.groupBy(*LIST_KEY)
        .agg(
            (ctr(TOP_CTR) - ctr(TOP_PRODUCT)).alias("gain"),
            (top_ctr_share * sum_for_model(TOP_PRODUCT, "impression")).alias("weight"),
            ((F.sum("click") + 0.5) / (F.sum("impression") + 1)).alias("pooled_rate"),
            F.sum("impression").alias("impression"),
        )
        .filter(col("gain").isNotNull())
    )
    weight = col("weight")
    return daily_gains.groupBy("advertiser_id").agg(
        count("*").alias("compared_days"),
        F.sum("impression").alias("compared_impressions"),
        (F.sum(weight * col("gain")) / F.sum(weight)).alias("ctr_gain"),
        (sqrt(F.sum(weight * col("pooled_rate"))) / F.sum(weight)).alias(
            "standard_error"
        ),
    )


def _hourly_counts_by_model(
    requests: DataFrame, ads_views: DataFrame, rankings: Rankings
) -> DataFrame:
    """Count clicks and impressions per advertiser-hour, with the ``model`` in use at its start."""
    latest_requests = (
        requests.filter(col("route") == "recommendations")
        .withColumn("date", col("requested_at").cast("date"))
        .groupBy(*MODEL_LIST_KEY, hour("requested_at").alias("hour"))
        .agg(F.max(struct("requested_at", "request_id", "model")).alias("answer"))
    )
    responses = latest_requests.join(
        drop_placeholders(rankings), list(MODEL_LIST_KEY), "left_semi"
    )
    # Only dates with rankings from both models can be compared.
    common_dates = collect_partition_values(
        rankings[TOP_CTR]
    ) & collect_partition_values(rankings[TOP_PRODUCT])
    # The hour comes from received_at, which is only meaningful for events received on the same day.
    on_time_events = filter_days(ads_views, common_dates).filter(
        col("received_at").cast("date") == col("date")
    )
    hourly_counts = pivot_event_counts(
        on_time_events, [*LIST_KEY, hour("received_at").alias("hour")]
    )

    by_hour = Window.partitionBy(*LIST_KEY).orderBy("hour")
    preceding_hours = by_hour.rangeBetween(Window.unboundedPreceding, -1)
    return (
        union_all(hourly_counts, responses)
        .withColumn("model", F.max("answer").over(preceding_hours)["model"])
        .dropna(subset=["model", "impression"])
    )
