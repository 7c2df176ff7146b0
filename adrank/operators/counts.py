"""Event counts, computed as hash aggregates with partial aggregation before the shuffle.

The counts cover all advertisers. Jobs apply ``filter_active`` where they have the fewest rows,
usually on the result. Joining here would reshuffle all counts if the active list were too large to
broadcast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from adrank.functions.rates import safe_ctr
from adrank.operators.events import filter_period
from adrank.schemas import KEY

# Ad event types used for the click-through rate; each is also the name of its count column.
CTR_EVENT_TYPES = ("click", "impression")
TRAFFIC_COLUMNS = (*CTR_EVENT_TYPES, "views")


def is_ctr_event() -> Column:
    """Return whether an ad event is a click or an impression."""
    return col("type").isin(*CTR_EVENT_TYPES)


def event_type_counts() -> list[Column]:
    """Return aggregate expressions for the ``click`` and ``impression`` counts."""
    return [count_if(col("type") == name).alias(name) for name in CTR_EVENT_TYPES]


def filter_has_product(events: DataFrame) -> DataFrame:
    """Keep rows whose product id is neither null nor empty."""
    return events.filter(col("product_id") != "")


def filter_product_ad_events(ads_views: DataFrame) -> DataFrame:
    """Keep clicks and impressions with a product id. On a raw log, the filter is pushed down."""
    return filter_has_product(ads_views).filter(is_ctr_event())


def with_ctr(counts: DataFrame) -> DataFrame:
    """Add ``ctr``, computed from the ``click`` and ``impression`` columns."""
    return counts.withColumn("ctr", safe_ctr())


def sum_by(
    counts: DataFrame, by: Sequence[str | Column], columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns`` per group, keeping their names."""
    return counts.groupBy(*by).agg(*(F.sum(name).alias(name) for name in columns))


def count_by_type(ad_events: DataFrame) -> DataFrame:
    """Count events per day, advertiser, product and type, dropping rows with a null key."""
    keys = [*KEY, "type"]
    return (
        ad_events.dropna(subset=keys)
        .groupBy(*keys)
        .agg(count("*").alias("event_count"))
    )


def pivot_event_counts(
    ad_events: DataFrame, by: Sequence[str | Column] = KEY
) -> DataFrame:
    """Pivot events into ``click`` and ``impression`` counts, for groups that have either."""
    return ad_events.filter(is_ctr_event()).groupBy(*by).agg(*event_type_counts())


def count_views(view_events: DataFrame, by: Sequence[str] = KEY) -> DataFrame:
    """Count ``views`` per group, including groups with no product id."""
    return view_events.groupBy(*by).agg(count("*").alias("views"))


def count_traffic(
    ad_events: DataFrame, view_events: DataFrame, by: Sequence[str | Column] = KEY
) -> DataFrame:
    """Count clicks, impressions and views per group in a single shuffle, avoiding a join."""
    ads = ad_events.select(*KEY, "type", lit(False).alias("viewed"))
    views = view_events.select(*KEY, lit(True).alias("viewed"))
    events = ads.unionByName(views, allowMissingColumns=True)
    return events.groupBy(*by).agg(
        *event_type_counts(), count_if("viewed").alias("views")
    )


def ad_counts(
    ads_views: DataFrame,
    first: date | None = None,
    last: date | None = None,
    by: Sequence[str] = KEY,
) -> DataFrame:
    """Count product clicks and impressions directly from the raw log."""
    return pivot_event_counts(
        filter_period(filter_product_ad_events(ads_views), first, last), by
    )


def view_counts(
    product_views: DataFrame,
    first: date | None = None,
    last: date | None = None,
    by: Sequence[str] = KEY,
) -> DataFrame:
    """Count product views directly from the raw log."""
    return count_views(
        filter_period(filter_has_product(product_views), first, last), by
    )


def product_metrics(
    ads_views: DataFrame,
    product_views: DataFrame,
    first: date | None = None,
    last: date | None = None,
    by: Sequence[str] = KEY,
) -> DataFrame:
    """Compute clicks, impressions, CTR and views for products with any traffic."""
    counts = count_traffic(
        filter_period(filter_product_ad_events(ads_views), first, last),
        filter_period(filter_has_product(product_views), first, last),
        by,
    )
    return with_ctr(counts).select(*by, *CTR_EVENT_TYPES, "ctr", "views")
