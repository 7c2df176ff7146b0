"""Group advertisers into connected components by shared recommended products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from adrank.functions.text import is_placeholder
from adrank.models import Rankings
from adrank.operators.components import connected_components
from adrank.operators.ranking import union_rankings
from adrank.operators.skew import salted_join
from adrank.schemas import PRODUCT_KEY
from adrank.session import materialize


def advertiser_groups(rankings: Rankings) -> DataFrame:
    """Return each stored advertiser with its group id (the lowest member id) and group size."""
    advertiser_products = materialize(
        union_rankings(rankings).select(*PRODUCT_KEY).distinct()
    )
    members = connected_components(
        advertiser_links(advertiser_products.filter(~is_placeholder()))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    group_assignments = salted_join(members, groups, ["component"], spread_by="node")
    return (
        advertiser_products.select("advertiser_id")
        .distinct()
        .join(
            group_assignments.withColumnRenamed("node", "advertiser_id"),
            "advertiser_id",
            "left",
        )
        .select(
            "advertiser_id",
            coalesce("group_id", "advertiser_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def advertiser_links(advertiser_products: DataFrame) -> DataFrame:
    """Build edges linking each product's advertisers to a single hub advertiser.

    A star graph yields the same connected components as generating all pairs.
    """
    hubs = (
        advertiser_products.groupBy("product_id")
        .agg(F.min("advertiser_id").alias("hub"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return (
        salted_join(
            advertiser_products, hubs, ["product_id"], spread_by="advertiser_id"
        )
        .filter(col("advertiser_id") != col("hub"))
        .select(col("hub").alias("a"), col("advertiser_id").alias("b"))
        .distinct()
    )
