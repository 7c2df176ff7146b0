"""Per-list operations on stored rankings. Result tables are unordered, so order is recomputed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count

from adrank.functions.arrays import collect_products
from adrank.functions.text import is_placeholder
from adrank.models import LIST_SIZE, MODELS, Model, Rankings
from adrank.operators.ranking import ranking_order, top_k, union_rankings
from adrank.schemas import LIST_KEY

MODEL_LIST_KEY = ("model", *LIST_KEY)


def model_score() -> Column:
    """Coalesce the per-model score columns of ``union_rankings`` into a single score."""
    return coalesce(*(model.score for model in MODELS))


def drop_placeholders(rankings: Rankings) -> DataFrame:
    """Union both models' rankings and drop placeholder rows."""
    return union_rankings(rankings).filter(~is_placeholder())


def collect_product_lists(df: DataFrame) -> DataFrame:
    """Collect products into ``recommendations`` per model and list, highest score first."""
    products = collect_products(model_score()).alias("recommendations")
    return df.groupBy(*MODEL_LIST_KEY).agg(products)


def stored_ranking_order() -> list[Column]:
    """Return the list sort order for ``union_rankings``, where the other model's score is null."""
    return ranking_order(*(model.score for model in MODELS))


def list_audit_aggregates(k: int = LIST_SIZE) -> list[Column]:
    """Return per-list aggregates that detect excess rows and stale placeholders left by reruns."""
    row_count = count("*")
    return [
        row_count.alias("row_count"),
        (row_count > k).alias("over_limit"),
        (bool_or(is_placeholder()) & (row_count > 1)).alias("mixed"),
    ]


def trim_lists(ranking: DataFrame, model: Model, k: int = LIST_SIZE) -> DataFrame:
    """Keep each list's top ``k`` products. A placeholder is kept only if it is the only row."""
    ranked = top_k(
        ranking, LIST_KEY, [is_placeholder(), *ranking_order(model.score)], k
    )
    return ranked.filter(~is_placeholder() | (col("rank") == 1)).drop("rank")
