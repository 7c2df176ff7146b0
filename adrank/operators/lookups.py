"""Queries for a single advertiser's daily recommendations and recent history."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct, unix_date

from adrank.functions.arrays import score_desc_sort_key, collect_products, nest_records
from adrank.functions.dates import resolve_run_date, shift_date
from adrank.models import MODELS, Model, Rankings, model_named
from adrank.operators.ranking import ranking_order, union_rankings

HISTORY_DAYS = 7


def select_model(rankings: Rankings, model_name: str) -> DataFrame:
    """Return the ranking table of the model with this exact name."""
    return rankings[model_named(model_name)]


def filter_advertiser(df: DataFrame, advertiser_id: str) -> DataFrame:
    """Keep the rows that match ``advertiser_id`` exactly."""
    return df.filter(col("advertiser_id") == advertiser_id)


def filter_advertiser_day(
    ranking: DataFrame, advertiser_id: str, day: date
) -> DataFrame:
    """Keep one advertiser's rows for a single day."""
    return filter_advertiser(ranking, advertiser_id).filter(col("date") == day)


def filter_since(
    ranking: DataFrame, advertiser_id: str, since: date | Column
) -> DataFrame:
    """Keep one advertiser's rows dated ``since`` or later, with no upper bound."""
    return filter_advertiser(ranking, advertiser_id).filter(col("date") >= since)


def history_columns(model: Model) -> list[str]:
    """Return the fields of a history record. The advertiser id appears once, at the top level."""
    return ["date", "product_id", *model.metrics]


def select_history_columns(ranking: DataFrame, model: Model) -> DataFrame:
    """Select the columns of a history record."""
    return ranking.select(*history_columns(model))


def sort_history(ranking: DataFrame, model: Model) -> DataFrame:
    """Sort by date descending, then by product rank."""
    return ranking.orderBy(desc("date"), *ranking_order(model.score), "advertiser_id")


def collect_history_records(model: Model) -> Column:
    """Aggregate the rows of ``union_rankings`` into one model's history, latest date first."""
    sort_keys = [-unix_date("date"), *score_desc_sort_key(col(model.score))]
    return nest_records(
        history_columns(model), sort_keys, where=col("model") == model.name
    )


def recommendations(
    rankings: Rankings, advertiser_id: str, model_name: str, day: date | None = None
) -> DataFrame:
    """Return one row with all stored products for the advertiser, model and day, in rank order.

    The list is empty if nothing matches; there is no fallback to an earlier day or another model.
    """
    day = resolve_run_date(day)
    daily_ranking = filter_advertiser_day(
        select_model(rankings, model_name), advertiser_id, day
    )
    return daily_ranking.agg(
        lit(advertiser_id).cast("string").alias("advertiser_id"),
        lit(model_name).alias("model"),
        lit(day).alias("date"),
        collect_products(col(model_named(model_name).score)).alias("recommendations"),
    )


def get_history_rows(
    ranking: DataFrame,
    model: Model,
    advertiser_id: str,
    today: date | None = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return one model's ``history`` records as sorted rows."""
    recent_df = filter_since(ranking, advertiser_id, _history_start_date(today, days))
    return select_history_columns(sort_history(recent_df, model), model)


def history(
    rankings: Rankings,
    advertiser_id: str,
    today: date | None = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return one row with an advertiser's recent rankings from both models.

    The lookback window is inclusive, so seven days span eight dates. Rows dated after ``today``
    are also included.
    """
    recent_df = filter_since(
        union_rankings(rankings), advertiser_id, _history_start_date(today, days)
    )
    return recent_df.agg(
        lit(advertiser_id).cast("string").alias("advertiser_id"),
        struct(
            *(collect_history_records(model).alias(model.name) for model in MODELS)
        ).alias("history"),
    )


def _history_start_date(today: date | None, days: int) -> Column:
    return shift_date(lit(resolve_run_date(today)), -days)
