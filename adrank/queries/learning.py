"""ML queries. Models and holdout reports go to ``model`` and ``report`` in the output directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adrank.learning import consensus, smoothing, uplift
from adrank.learning.click_model import predict_clicks
from adrank.learning.learned_ranking import learn_ranking
from adrank.learning.segments import segment_advertisers
from adrank.learning.suggestions import suggest_products
from adrank.learning.view_forecast import forecast_views
from adrank.models import TOP_PRODUCT
from adrank.queries.defaults import LAST_DAY, THIRD_WEEK
from adrank.session import new_scratch_dir
from adrank.sources.tables import Tables


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's CTR, shrunk towards a prior fitted to the whole network.

    Raw CTR is noisy when there are few impressions. ``smoothed_ctr`` starts at the prior mean and
    approaches the product's observed CTR as impressions grow; ``alpha`` and ``beta`` are the
    prior's parameters.
    """
    tables = Tables(spark, data_dir)
    return smoothing.smoothed_ctr(tables.ads_views, tables.advertisers)


def consensus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Bradley-Terry strength per product from pairwise comparisons in the daily lists.

    Comparing products only within a day controls for daily traffic volume. A product with no
    comparisons has a ``strength`` of 1. Strengths are only comparable within an advertiser.
    """
    return consensus.consensus_scores(Tables(spark, data_dir).stored(TOP_PRODUCT))


CONSENSUS_SCORES_SQL = """
WITH RECURSIVE
entries AS (FROM stored_top_product WHERE product_id <> '-' AND views IS NOT NULL),
played AS (
    SELECT a.advertiser_id, a.product_id, b.product_id AS opponent,
           (sign(a.views - b.views) + 1) / 2 AS won
    FROM entries a LEFT JOIN entries b
      ON a.date = b.date AND a.advertiser_id = b.advertiser_id AND a.product_id <> b.product_id),
scores AS (
    SELECT 0 AS iteration, advertiser_id, product_id, count(won) AS games,
           coalesce(sum(won), 0)::DOUBLE AS wins, 1::DOUBLE AS strength
    FROM played GROUP BY advertiser_id, product_id
    UNION ALL
    SELECT own.iteration + 1, own.advertiser_id, own.product_id, own.games, own.wins,
           (own.wins + 1)
           / (2 / (own.strength + 1) + coalesce(sum(1 / (own.strength + other.strength)), 0))
    FROM scores own JOIN played USING (advertiser_id, product_id)
    LEFT JOIN scores other
      ON other.advertiser_id = own.advertiser_id AND other.product_id = opponent
    WHERE own.iteration < 10
    GROUP BY own.iteration, own.advertiser_id, own.product_id, own.games, own.wins, own.strength)
SELECT * EXCLUDE (iteration) FROM scores WHERE iteration = 10"""


def click_model(
    spark: SparkSession,
    data_dir: str,
    first: date = THIRD_WEEK,
    last: date = LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the daily click probability of each product with impressions in a holdout week.

    Unlike ``TOP_CTR``, which only reflects past events, this also scores previously unseen
    products. The report compares log loss with a baseline that always predicts the overall CTR.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir or new_scratch_dir(spark, "click-model")
    return predict_clicks(
        tables.ads_views, tables.advertisers, first, last, out_dir
    ).predictions


def view_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = THIRD_WEEK,
    last: date = LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast views one day ahead for each recently viewed product over a holdout week.

    ``TOP_PRODUCT`` is effectively a naive forecast that repeats the previous day. The report
    compares this model's error with that baseline.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir or new_scratch_dir(spark, "view-forecast")
    return forecast_views(
        tables.product_views, tables.advertisers, first, last, out_dir
    ).predictions


def learned_ranking(
    spark: SparkSession,
    data_dir: str,
    first: date = THIRD_WEEK,
    last: date = LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Build daily lists of the products most likely to be clicked, training on both logs.

    This candidate third model combines click, impression and view features from earlier days only.
    The report compares its lists' clicks with a baseline of the previous day's most viewed
    products.
    """
    out_dir = output_dir or new_scratch_dir(spark, "learned-ranking")
    return learn_ranking(Tables(spark, data_dir).logs, first, last, out_dir).predictions


def advertiser_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster active advertisers into six segments by size, breadth, click share and weekend share.

    Small and large advertisers may need different list sizes or models, so each segment can be
    tuned separately. The saved scaling and cluster centres can assign new advertisers to a segment.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir or new_scratch_dir(spark, "segments")
    return segment_advertisers(tables.ads_views, tables.advertisers, out_dir)


def catalog_suggestions(
    spark: SparkSession,
    data_dir: str,
    first: date = THIRD_WEEK,
    last: date = LAST_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Suggest ten products per advertiser that have views in its markets but none for it yet.

    The suggestions can fill the lists of low-traffic advertisers. The report measures recall
    against the products that advertisers actually adopted in the holdout week.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir or new_scratch_dir(spark, "suggestions")
    result = suggest_products(
        tables.product_views, tables.advertisers, first, last, out_dir
    )
    return result.predictions


def served_model_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each advertiser's click uplift from serving ``TOP_CTR`` instead of ``TOP_PRODUCT``.

    Use this to choose a model per advertiser. The estimate comes from observed requests, not a
    randomised trial, and ``better_model`` is null when the result is inconclusive.
    """
    tables = Tables(spark, data_dir)
    return uplift.served_model_uplift(
        tables.api_requests, tables.ads_views, tables.advertisers, tables.rankings
    )
