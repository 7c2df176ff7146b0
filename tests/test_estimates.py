"""Compare sketch estimates with exact values, including on data that exceeds sketch capacity."""

from datetime import date

from pyspark.sql.functions import col, lit, when

from adrank.analytics import sketches
from adrank.models import TOP_CTR, TOP_PRODUCT
from adrank.queries import estimates

DAY = date(2024, 11, 20)


def test_high_cardinality_sketches_are_accurate_and_bounded_in_size(spark):
    product = when(col("id") % 40 == 0, "dominant").when(col("id") % 120 == 1, "minor")
    events_df = spark.range(600_000).select(
        lit("a").alias("advertiser_id"),
        product.otherwise(col("id").cast("string")).alias("product_id"),
        lit(DAY).alias("date"),
    )
    advertisers_df = events_df.select("advertiser_id").limit(1)

    daily_sketches_df = sketches.daily_product_sketches(
        events_df, advertisers_df, DAY, DAY
    )
    assert len(daily_sketches_df.first().products) < 20_000
    estimate = (
        sketches.trailing_distinct_products(daily_sketches_df, DAY, DAY)
        .first()
        .products
    )
    assert abs(estimate / 580_002 - 1) < 0.05
    ((_, product_id, views, _),) = sketches.heavy_hitter_products(
        events_df, advertisers_df
    ).collect()
    assert product_id == "dominant" and abs(views - 15_000) <= 6_000


def test_match_estimate_error_is_within_one_percent_of_row_count(spark):
    def make_keys_df(start, end):
        return spark.range(start, end).select(
            lit(DAY).alias("date"),
            (col("id") % 200_000).cast("string").alias("advertiser_id"),
            col("id").cast("string").alias("product_id"),
        )

    rankings = {
        TOP_CTR: make_keys_df(0, 400_000),
        TOP_PRODUCT: make_keys_df(150_000, 750_000),
    }
    for row in sketches.estimated_stats(
        sketches.daily_ranking_sketches(rankings)
    ).collect():
        assert row.stored_rows == 1_000_000
        assert abs(row.total_advertisers - 200_000) <= 10_000
        assert abs(row.model_matches - 250_000) <= 10_000
