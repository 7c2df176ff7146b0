"""Report the outcomes of requests to the lookup service."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from adrank.functions.text import is_placeholder
from adrank.models import Rankings
from adrank.operators.events import mark_active
from adrank.operators.ranking import union_rankings
from adrank.operators.requests import names_a_model, requests_for
from adrank.operators.skew import lookup_join
from adrank.operators.stored_lists import MODEL_LIST_KEY


def request_outcomes(
    requests: DataFrame, rankings: Rankings, advertisers: DataFrame
) -> DataFrame:
    """Count recommendation requests by day, model and ``outcome``, with their daily ``share``.

    The outcome is the first of these that applies:

    * ``refused``: the model is unknown, and reported as null;
    * ``served``: the list has a non-placeholder product;
    * ``placeholder``: the list contains only a placeholder;
    * ``not_active``: there is no list, and the advertiser is not active;
    * ``missed_run``: the model stored no lists for any advertiser that day;
    * ``no_list``: the model ran, but stored no list for this advertiser.
    """
    # Pre-aggregate identical requests so a high-volume caller adds one row per day to the joins.
    request_counts = (
        requests_for(requests, "recommendations")
        .withColumn("model", when(names_a_model(), col("model")))
        .groupBy(*MODEL_LIST_KEY)
        .count()
    )
    stored = union_rankings(rankings)
    lists = stored.groupBy(*MODEL_LIST_KEY).agg(
        bool_or(~is_placeholder()).alias("useful")
    )
    runs = stored.select("model", "date", lit(True).alias("ran")).distinct()
    enriched = mark_active(
        request_counts.join(lists, list(MODEL_LIST_KEY), "left"), advertisers
    )

    outcome = (
        when(col("model").isNull(), "refused")
        .when(col("useful"), "served")
        .when(~col("useful"), "placeholder")
        .when(~col("active"), "not_active")
        .when(col("ran").isNull(), "missed_run")
        .otherwise("no_list")
    )
    daily_total = F.sum("requests").over(Window.partitionBy("date"))
    return (
        lookup_join(enriched, runs, ["model", "date"], "left")
        .groupBy("date", "model", outcome.alias("outcome"))
        .agg(F.sum("count").alias("requests"))
        .withColumn("share", col("requests") / daily_total)
    )
