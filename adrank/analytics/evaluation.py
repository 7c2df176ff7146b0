"""Evaluate both models' recommendation lists and the effect of list size."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from adrank.functions.dates import date_ordered_window, shift_date
from adrank.functions.rates import safe_divide, safe_ctr, total
from adrank.models import LIST_SIZE, MODELS
from adrank.operators.counts import TRAFFIC_COLUMNS, product_metrics, view_counts
from adrank.operators.events import Logs, filter_active
from adrank.operators.ranking import ranking_order, top_k, union_all
from adrank.operators.stored_lists import MODEL_LIST_KEY
from adrank.schemas import LIST_KEY, PRODUCT_KEY

ONE_DAY = timedelta(days=1)


def next_day_backtest(
    logs: Logs, start: date, end: date, k: int = LIST_SIZE
) -> DataFrame:
    """Compute the next-day traffic of recommended products, per model and day."""
    next_day_columns = [f"next_{name}" for name in TRAFFIC_COLUMNS]
    daily = product_metrics(logs.ads_views, logs.product_views, start, end + ONE_DAY)
    candidates = _positive_scores(
        _with_next_day(daily, TRAFFIC_COLUMNS).filter(col("date") <= end)
    )
    ranked = top_k(candidates, MODEL_LIST_KEY, ranking_order("score"), k)
    recommended = filter_active(ranked, logs.advertisers, skewed=False)
    daily_totals = _next_day_totals(
        logs.product_views, logs.advertisers, start, end
    ).withColumn("model", explode(lit([model.name for model in MODELS])))
    return (
        union_all(recommended, daily_totals)
        .groupBy("model", "date")
        .agg(
            F.count("rank").alias("listed"),
            *(total(name).alias(name) for name in next_day_columns),
            safe_ctr(F.sum("next_click"), F.sum("next_impression")).alias("next_ctr"),
            safe_divide(F.sum("next_views"), F.sum("all_views")).alias("view_share"),
        )
    )


def list_size_sweep(
    product_views: DataFrame,
    advertisers: DataFrame,
    start: date,
    end: date,
    max_size: int = 50,
) -> DataFrame:
    """Compute the share of next-day views that ``TOP_PRODUCT`` lists of each size would cover."""
    daily = view_counts(product_views, start, end + ONE_DAY)
    products = _with_next_day(daily, ["views"]).filter(col("date") <= end)
    ranked = top_k(products, LIST_KEY, ranking_order("views"), max_size)
    rank_totals = (
        filter_active(ranked, advertisers, skewed=False)
        .groupBy("rank")
        .agg(F.count("*").alias("listed"), F.sum("next_views").alias("covered_views"))
    )
    # Assign the next-day totals rank 1 so every list size includes them, even sizes no list fills.
    daily_totals = _next_day_totals(product_views, advertisers, start, end).withColumn(
        "rank", lit(1)
    )
    return (
        union_all(rank_totals, daily_totals)
        .withColumn("list_size", explode(sequence("rank", lit(max_size))))
        .groupBy("list_size")
        .agg(
            total("listed").alias("listed"),
            total("covered_views").alias("covered_views"),
            safe_divide(F.sum("covered_views"), F.sum("all_views")).alias("coverage"),
        )
    )


def cutoff_ties(logs: Logs, k: int = LIST_SIZE) -> DataFrame:
    """Find lists where a score tie at the top-k cutoff was broken by product id.

    Products are counted per score first, and the cutoff must fall within a list's top ``k`` scores.
    """
    scores = _positive_scores(product_metrics(logs.ads_views, logs.product_views))
    score_counts = scores.groupBy(*MODEL_LIST_KEY, "score").count()
    score_window = Window.partitionBy(*MODEL_LIST_KEY).orderBy(desc("score"))
    excluded_count = F.sum("count").over(score_window) - k
    ties_at_cutoff = (
        top_k(score_counts, MODEL_LIST_KEY, [desc("score")], k)
        .select(
            *MODEL_LIST_KEY,
            "score",
            (col("count") - excluded_count).alias("tied_kept"),
            excluded_count.alias("tied_cut"),
        )
        .filter("tied_kept > 0 AND tied_cut > 0")
    )
    return filter_active(ties_at_cutoff, logs.advertisers, skewed=False)


def ctr_view_spearman_correlation(logs: Logs) -> DataFrame:
    """Compute the Spearman correlation of product CTR and views for each advertiser.

    Only products with impressions are included. They are pre-aggregated by CTR and views, so each
    window partition holds only distinct value pairs. This keeps partitions small, since the long
    tail of a large catalogue has few distinct pairs.
    """
    pair_counts = (
        product_metrics(logs.ads_views, logs.product_views, by=PRODUCT_KEY)
        .filter(col("impression") > 0)
        .groupBy("advertiser_id", "ctr", "views")
        .agg(F.count("*").alias("products"))
    )
    ranked = pair_counts.withColumns(
        {"x": _centred_rank("ctr"), "y": _centred_rank("views")}
    )

    def comoment(left: str, right: str) -> Column:
        return F.sum(col("products") * col(left) * col(right))

    rho = try_divide(comoment("x", "y"), sqrt(comoment("x", "x") * comoment("y", "y")))
    correlations = ranked.groupBy("advertiser_id").agg(
        F.sum("products").alias("products"), F.round(rho, 9).alias("rho")
    )
    return filter_active(correlations, logs.advertisers, skewed=False)


def view_concentration(
    product_views: DataFrame,
    advertisers: DataFrame,
    k: int = LIST_SIZE,
    percent: int = 80,
) -> DataFrame:
    """Measure how concentrated each advertiser's views are in its top products.

    The window runs over distinct view counts; ``n`` views yield fewer than ``sqrt(2n)`` of them.
    """
    advertiser_window = Window.partitionBy("advertiser_id")
    preceding_window = advertiser_window.orderBy(desc("each")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    views_per_product = col("each")
    bucket_size = col("tied")
    histogram = (
        view_counts(product_views, by=PRODUCT_KEY)
        .groupBy("advertiser_id", col("views").alias("each"))
        .agg(F.count("*").alias("tied"))
        .withColumns(
            {
                "views": F.sum(views_per_product * bucket_size).over(advertiser_window),
                "products": F.sum(bucket_size).over(advertiser_window),
                "views_above": F.sum(views_per_product * bucket_size).over(
                    preceding_window
                ),
                "products_above": F.sum(bucket_size).over(preceding_window),
            }
        )
        .fillna(0)
    )

    def clamp_to_bucket(count: Column) -> Column:
        return greatest(lit(0), least(count, bucket_size))

    def views_at_rank(rank: Column) -> Column:
        return F.max(
            when(
                (rank - col("products_above")).between(1, bucket_size),
                views_per_product,
            )
        )

    shortfall = percent * col("views") - 100 * col("views_above")
    median_rank = (col("products") + 1) / 2
    top_views = F.sum(views_per_product * clamp_to_bucket(k - col("products_above")))
    concentration = histogram.groupBy("advertiser_id", "views", "products").agg(
        (top_views / col("views")).alias(f"top{k}_share"),
        F.sum(clamp_to_bucket(ceil(shortfall / (100 * views_per_product)))).alias(
            f"products_for_{percent}"
        ),
        (
            (views_at_rank(floor(median_rank)) + views_at_rank(ceil(median_rank))) / 2
        ).alias("median_views"),
    )
    return filter_active(concentration, advertisers, skewed=False)


def _with_next_day(daily: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each product's values for the next calendar day as ``next_<column>``, or 0 if absent."""
    window = date_ordered_window(*PRODUCT_KEY)
    has_next_day = lead("date").over(window) == shift_date("date", 1)
    return daily.withColumns(
        {
            f"next_{name}": when(has_next_day, lead(name).over(window)).otherwise(0)
            for name in columns
        }
    )


def _next_day_totals(
    product_views: DataFrame, advertisers: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each date with the next day's total valid views as ``all_views``, or null if none."""
    counts = view_counts(product_views, start + ONE_DAY, end + ONE_DAY, by=LIST_KEY)
    views = filter_active(counts, advertisers, skewed=False)
    date_spine = views.sparkSession.range(1).select(
        explode(sequence(lit(start), lit(end))).alias("date")
    )
    next_day_views = union_all(
        date_spine, views.withColumn("date", shift_date("date", -1))
    )
    return next_day_views.groupBy("date").agg(F.sum("views").alias("all_views"))


def _positive_scores(metrics: DataFrame) -> DataFrame:
    """Unpivot product metrics to one row per ``model``, keeping rows with a positive ``score``."""
    scores = (
        struct(
            lit(model.name).alias("model"),
            col(model.score).cast("double").alias("score"),
        )
        for model in MODELS
    )
    return metrics.select("*", inline(array(*scores))).filter(col("score") > 0)


def _centred_rank(column: str) -> Column:
    """Return the mean rank of products tied on ``column``, minus the advertiser's mean rank."""
    advertiser_window = Window.partitionBy("advertiser_id")
    ordered_window = advertiser_window.orderBy(column)
    cumulative_count = F.sum("products").over(ordered_window)
    tie_count = F.sum("products").over(
        ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        cumulative_count - (tie_count + F.sum("products").over(advertiser_window)) / 2
    )
