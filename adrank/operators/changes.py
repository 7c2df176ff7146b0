"""Day-over-day change detection for advertisers' recommendation lists.

Lists are compared as sets of products. A list counts as changed if the next calendar day has no
list, which includes an advertiser's last day and each day before a gap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    sort_array,
    when,
)

from adrank.functions.dates import date_ordered_window, shift_date
from adrank.schemas import KEY, LIST_KEY

TOP_CHANGERS_LIMIT = 5


def daily_product_sets(ranking: DataFrame) -> DataFrame:
    """Collect each list's product ids into a sorted array."""
    products = sort_array(collect_list("product_id"))
    return ranking.groupBy(*LIST_KEY).agg(products.alias("products"))


def pair_next_day(product_sets: DataFrame) -> DataFrame:
    """Add ``next_products``, which is null if the next calendar day has no list."""
    window = date_ordered_window("advertiser_id")
    has_next_day = lead("date").over(window) == shift_date("date", 1)
    return product_sets.withColumn(
        "next_products", when(has_next_day, lead("products").over(window))
    )


def is_changed() -> Column:
    """Return whether the next day's list is different or missing."""
    return ~col("products").eqNullSafe(col("next_products"))


def filter_changed(pairs: DataFrame) -> DataFrame:
    """Filter the output of ``pair_next_day`` to the lists that changed."""
    return pairs.filter(is_changed())


def list_changes(ranking: DataFrame) -> DataFrame:
    """Pair each list with the next day's and report the added and removed products."""
    next_products = coalesce("next_products", array())
    return pair_next_day(daily_product_sets(ranking)).withColumns(
        {
            "changed": is_changed(),
            "entering": array_except(next_products, "products"),
            "leaving": array_except("products", next_products),
        }
    )


def flag_changed_lists(ranking: DataFrame) -> DataFrame:
    """Return each list's key and a ``changed`` flag, without collecting products into arrays.

    Every row is used in two comparisons: its own day's, and the previous day's as "next".
    A list has changed if any product appears on only one side of its comparison.
    """
    exploded = ranking.select(*KEY, explode(array(lit(0), lit(1))).alias("days_ahead"))
    product_flags = (
        exploded.withColumn("date", date_sub("date", "days_ahead"))
        .groupBy(*KEY)
        .agg(
            bool_or(col("days_ahead") == 0).alias("today"),
            bool_or(col("days_ahead") == 1).alias("next"),
        )
    )
    list_flags = product_flags.groupBy(*LIST_KEY).agg(
        bool_or("today").alias("listed"),
        bool_or(col("today") != col("next")).alias("changed"),
    )
    return list_flags.filter("listed").drop("listed")


def count_changes(ranking: DataFrame) -> DataFrame:
    """Return each advertiser's number of days with a list, latest list date and change count."""
    return (
        flag_changed_lists(ranking)
        .groupBy("advertiser_id")
        .agg(
            count("*").alias("list_days"),
            F.max("date").alias("last_date"),
            count_if("changed").alias("changes"),
        )
    )


def top_changers(ranking: DataFrame, n: int = TOP_CHANGERS_LIMIT) -> DataFrame:
    """Return the ``n`` advertisers whose lists change most often; ties go to the lower id."""
    changes = count_changes(ranking).select("advertiser_id", "changes")
    return changes.orderBy(desc("changes"), "advertiser_id").limit(n)
