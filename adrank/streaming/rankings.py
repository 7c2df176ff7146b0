"""Streaming jobs that incrementally maintain both rankings.

A click-through rate can decrease, so any product may enter the top k later and all counts must be
retained. Each micro-batch is merged into the running totals of the affected partitions, which are
then re-ranked.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col

from adrank.functions.dates import date_array
from adrank.models import LIST_SIZE, TOP_CTR, TOP_PRODUCT, Model
from adrank.operators.counts import sum_by, count_views, event_type_counts
from adrank.operators.events import filter_active, filter_period
from adrank.operators.ranking import (
    build_expected_lists,
    fill_missing_ctr,
    fill_missing_product,
    top_k_by_ctr,
    top_k_by_views,
    union_all,
)
from adrank.operators.spreading import repartition_for_expansion
from adrank.schemas import KEY
from adrank.session import scratch_table
from adrank.streaming.cells import DEFAULT_NUM_BUCKETS, DateBucket, BucketedStore
from adrank.streaming.jobs import StreamJob, apply_batches


def keep_top_ctr(
    ads_views: DataFrame,
    advertisers: DataFrame,
    folder: str,
    k: int = LIST_SIZE,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamJob:
    """Incrementally maintain the ``TOP_CTR`` ranking.

    The first event of a day, of any type, initializes every advertiser's list, so advertisers need
    not wait for the daily job. Unlike that job's upsert, a micro-batch overwrites the affected
    lists, so the table always matches a full recomputation over all events received so far.
    """

    def count_events(events: DataFrame) -> DataFrame:
        return events.groupBy(*KEY).agg(*event_type_counts())

    def rank_products(totals: DataFrame, days: set[date]) -> DataFrame:
        active_df = advertisers
        # A single day causes no fan-out, and every task would write a file to the same partition.
        if len(days) > 1:
            active_df = repartition_for_expansion(
                active_df, ["advertiser_id"], len(days) * active_df.count()
            )
        return fill_missing_ctr(
            top_k_by_ctr(totals, k), build_expected_lists(active_df, days)
        )

    store = BucketedStore(ads_views.sparkSession, folder, buckets)
    return _maintain_ranking(
        TOP_CTR, ads_views, advertisers, store, count_events, rank_products
    )


def keep_top_product(
    product_views: DataFrame,
    advertisers: DataFrame,
    folder: str,
    k: int = LIST_SIZE,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> StreamJob:
    """Incrementally maintain the ``TOP_PRODUCT`` ranking.

    A trending product appears in its advertiser's list in the next micro-batch. Displaced products
    and obsolete placeholder rows are removed from the table.
    """

    def rank_products(totals: DataFrame, _days: set[date]) -> DataFrame:
        return fill_missing_product(top_k_by_views(totals, k))

    store = BucketedStore(product_views.sparkSession, folder, buckets)
    return _maintain_ranking(
        TOP_PRODUCT, product_views, advertisers, store, count_views, rank_products
    )


def _maintain_ranking(
    model: Model,
    event_stream: DataFrame,
    advertisers: DataFrame,
    store: BucketedStore,
    count_fn: Callable[[DataFrame], DataFrame],
    rank_fn: Callable[[DataFrame, set[date]], DataFrame],
) -> StreamJob:
    """Update the running totals and re-rank the affected partitions for each micro-batch.

    Replays are idempotent: a batch is added to the totals only once, and the rankings are
    recomputed from the totals.
    """
    events = filter_period(event_stream)
    # Totals are never looked up by key, so their files do not need to be sorted.
    totals_table = store.table("totals", count_fn(events).schema, key=())
    ranking_table = store.table("table", model.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_table(filter_active(count_fn(batch_df), advertisers)) as counts:
            affected = store.touched_by(counts)
            existing_days = {
                p.day
                for p in affected & DateBucket.all_named(totals_table.partitions())
            }
            totals_table.rewrite(
                affected,
                lambda stored_df: store.filed(
                    _merge_counts(stored_df, counts, existing_days)
                ),
                change_id=f"batch-{batch_id}",
            )
        days = {p.day for p in affected}
        if model == TOP_CTR:
            day_partitions = {
                DateBucket(day, bucket)
                for day in days
                for bucket in range(store.buckets)
            }
            affected |= day_partitions - DateBucket.all_named(
                ranking_table.partitions()
            )
        if affected:
            ranked_df = store.filed(rank_fn(totals_table.read(affected), days))
            ranking_table.replace(
                ranked_df.filter(col("cell").isin(*map(str, affected))), affected
            )

    return apply_batches(
        events, store.folder, process_batch, lambda: ranking_table.read().drop("cell")
    )


def _merge_counts(
    totals: DataFrame, counts: DataFrame, existing_days: set[date]
) -> DataFrame:
    """Add ``counts`` to ``totals``.

    ``totals`` only covers ``existing_days``, so counts for other days skip the aggregation.
    """
    if not existing_days:
        return counts
    is_existing_day = array_contains(date_array(existing_days), col("date"))
    merged_df = sum_by(
        union_all(totals, counts.filter(is_existing_day)),
        KEY,
        counts.drop(*KEY).columns,
    )
    return merged_df.unionByName(counts.filter(~is_existing_day))
