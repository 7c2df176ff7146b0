"""Segment advertisers by traffic profile using k-means clustering."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, log1p

from adrank.functions.dates import is_weekend
from adrank.operators.counts import filter_product_ad_events
from adrank.operators.events import filter_active, filter_period
from adrank.session import materialize

FEATURES = ["volume", "breadth", "click_share", "weekend_share"]


def advertiser_profiles(ads_views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Compute ad volume, product breadth, click share and weekend share per active advertiser."""
    profiles = (
        filter_period(filter_product_ad_events(ads_views))
        .groupBy("advertiser_id")
        .agg(
            log1p(count_if(col("type") == "impression")).alias("volume"),
            log1p(count_distinct("product_id")).alias("breadth"),
            (count_if(col("type") == "click") / count("*")).alias("click_share"),
            (count_if(is_weekend("date")) / count("*")).alias("weekend_share"),
        )
    )
    return filter_active(profiles, advertisers, skewed=False)


def segment_advertisers(
    ads_views: DataFrame,
    advertisers: DataFrame,
    output_dir: str,
    num_segments: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Assign each profile a ``segment`` and save the scaler and centroids to ``<output_dir>/model``.

    With fewer than two distinct profiles, no model is fitted or saved and all get segment 0.
    """
    profiles = materialize(advertiser_profiles(ads_views, advertisers))
    if len(profiles.select(*FEATURES).distinct().take(2)) < 2:
        return profiles.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="profile"),
        StandardScaler(inputCol="profile", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ),
    ]
    model = Pipeline(stages=stages).fit(profiles)
    model.write().overwrite().save(f"{output_dir}/model")
    return model.transform(profiles).select(*profiles.columns, "segment")
