"""A third ranking model that orders products by predicted next-day clicks."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    datediff,
    explode,
    lead,
    lit,
    when,
)

from adrank.functions.dates import (
    date_ordered_window,
    date_array,
    day_range,
    decay_factor,
)
from adrank.functions.rates import safe_divide, total
from adrank.learning.training import (
    RIDGE_PENALTY,
    EvaluationResult,
    fit_linear,
    write_report,
)
from adrank.models import LIST_SIZE, MODELS
from adrank.operators.counts import TRAFFIC_COLUMNS, count_traffic, filter_has_product
from adrank.operators.events import Logs, filter_active, filter_period
from adrank.operators.ranking import ranking_order, top_k, union_all
from adrank.schemas import KEY, LIST_KEY, PRODUCT_KEY
from adrank.session import materialize
from adrank.sources.partitioned_table import collect_partition_values

# Short and long half-lives, in days, for the exponentially decayed sum of each traffic count.
HALF_LIVES = (1, 5)
FEATURES = {
    f"{count}_{days}d": (count, days)
    for count in TRAFFIC_COLUMNS
    for days in HALF_LIVES
}


def learn_ranking(
    logs: Logs, start_date: date, end_date: date, output_dir: str, k: int = LIST_SIZE
) -> EvaluationResult:
    """Train on data before ``start_date`` and rank each date from then through ``end_date``.

    Every product with an earlier event is a candidate. Its ``score`` is its predicted clicks, a
    linear function of its decayed clicks, impressions and views. Training uses only dates with
    traffic, so an outlier date far in the past does not generate years of empty examples.
    """
    events = (
        filter_period(filter_has_product(logs.of(model)), last=end_date)
        for model in MODELS
    )
    traffic = materialize(filter_active(count_traffic(*events), logs.advertisers))
    histories = materialize(_build_decayed_history(traffic, end_date))
    candidates = _build_candidates(
        histories,
        {*collect_partition_values(traffic), *day_range(start_date, end_date)},
    )
    # The variance of a count is proportional to its mean, so downweight high-traffic products.
    activity = sum(col(name) for name in FEATURES)
    train_df = candidates.filter(col("date") < start_date).withColumns(
        {"label": col("click").cast("double"), "weight": 1 / (1 + activity)}
    )
    holdout_df = candidates.filter(col("date") >= start_date)

    regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    score = fit_linear(regression, list(map(col, FEATURES)), train_df, output_dir)
    scores = holdout_df.select(*KEY, "click", score.alias("score"))
    learned_ranking = materialize(top_k(scores, LIST_KEY, ranking_order("score"), k))

    baseline_candidates = holdout_df.filter(col("previous_views") > 0)
    baseline_ranking = top_k(
        baseline_candidates, LIST_KEY, ranking_order("previous_views"), k
    )
    metrics = union_all(
        learned_ranking.select(col("click").alias("hits")),
        baseline_ranking.select(col("click").alias("baseline_hits")),
    ).agg(total("hits").alias("hits"), total("baseline_hits").alias("baseline_hits"))
    return EvaluationResult(
        learned_ranking.select(*KEY, "score", "rank"), write_report(metrics, output_dir)
    )


def _build_decayed_history(traffic: DataFrame, end_date: date) -> DataFrame:
    """Compute decayed traffic per product and active date (``seen_on``), valid ``until`` the next."""
    product_window = date_ordered_window(*PRODUCT_KEY)

    def compute_decayed_sum(count_col: str, half_life: int) -> Column:
        """Decay counts to a common reference date so a running sum can add them, then rescale."""
        weight = decay_factor("date", lit(end_date), half_life)
        return safe_divide(F.sum(col(count_col) * weight).over(product_window), weight)

    return traffic.select(
        *PRODUCT_KEY,
        "views",
        *(
            compute_decayed_sum(*feature).alias(name)
            for name, feature in FEATURES.items()
        ),
        col("date").alias("seen_on"),
        coalesce(lead("date").over(product_window), lit(end_date)).alias("until"),
        lead("click", default=0).over(product_window).alias("next_click"),
    )


def _build_candidates(histories: DataFrame, days: set[date]) -> DataFrame:
    """Build a row per known product and date, with features from earlier dates and that day's clicks."""
    date_spine = date_array(days)
    start_pos, end_pos = (
        array_position(date_spine, col(date_col)).cast("int")
        for date_col in ("seen_on", "until")
    )
    candidate_dates = F.slice(date_spine, start_pos + 1, end_pos - start_pos)
    is_next_day = datediff("date", "seen_on") == 1
    return histories.withColumn("date", explode(candidate_dates)).select(
        *KEY,
        *(
            (col(name) * decay_factor("seen_on", "date", half_life)).alias(name)
            for name, (_, half_life) in FEATURES.items()
        ),
        when(col("date") == col("until"), col("next_click"))
        .otherwise(0)
        .alias("click"),
        when(is_next_day, col("views")).alias("previous_views"),
    )
