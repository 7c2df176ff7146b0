"""Archive lists older than the lookup window from the result tables, preserving their statistics.

A run copies expired partitions to the archive, summarizes them, and only then truncates them in
the live tables. A date counts as archived once it appears in the summary, so every row is counted
exactly once even if a run is interrupted, and the next run completes the move.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    lead,
    lit,
    when,
    xxhash64,
)

from adrank.functions.dates import date_ordered_window, resolve_run_date, shift_date
from adrank.functions.rates import total
from adrank.models import MODELS, TOP_CTR, Model, Rankings
from adrank.operators.lookups import HISTORY_DAYS
from adrank.operators.ranking import union_all, union_rankings
from adrank.schemas import COUNT, DATE, KEY, LIST_KEY, TEXT, build_schema
from adrank.session import run_concurrently
from adrank.sources.partitioned_table import PartitionedTable, collect_partition_values
from adrank.sources.store import Store

SUMMARY_SCHEMA = build_schema(
    date=DATE, advertiser_id=TEXT, rows=COUNT, matches=COUNT, ctr_products=TEXT
)


def archive_old_lists(
    store: Store, today: date | None = None, retention_days: int = HISTORY_DAYS
) -> None:
    """Archive both models' rows dated more than ``retention_days`` before ``today``.

    Rows written by a rerun for an already archived date are upserted into its archive partition.
    """
    cutoff = str(resolve_run_date(today) - timedelta(days=retention_days))

    def copy_to_archive(model: Model) -> set[date]:
        live = store.table(model).open()
        expired_days = collect_partition_values(
            live.read([day for day in live.partitions() if day < cutoff])
        )
        if expired_days:
            store.archive(model).upsert(
                live.read(expired_days), expired_days, keyed=True
            )
        return expired_days

    def truncate_expired_partitions(model: Model) -> None:
        store.table(model).rewrite(days_by_model[model], lambda df: df.limit(0))

    days_by_model = run_concurrently(store.spark, copy_to_archive, MODELS)
    archived_days = set().union(*days_by_model.values())
    archived = {model: store.archive(model).read(archived_days) for model in MODELS}
    _summary_table(store).rewrite(
        archived_days, lambda _: _summarize_rankings(archived)
    )
    run_concurrently(store.spark, truncate_expired_partitions, MODELS)


def compute_all_time_stats(store: Store) -> DataFrame:
    """Count each advertiser's live and archived rows, model matches and list changes over all dates.

    Reads only the summary and the live tables, never the archive.
    """
    summary = _summary_table(store)
    tables = {model: store.table(model).open() for model in MODELS}
    live = {
        m: table.read(table.partitions() - summary.partitions())
        for m, table in tables.items()
    }
    daily_stats = union_all(
        summary.read().withColumnRenamed("rows", "archived_rows"),
        _summarize_rankings(live).withColumnRenamed("rows", "live_rows"),
    )
    window = date_ordered_window("advertiser_id")
    products = col("ctr_products")
    has_next_day = lead("date").over(window) == shift_date("date", 1)
    next_products = when(has_next_day, lead(products).over(window))
    has_changed = products.isNotNull() & ~products.eqNullSafe(next_products)
    metric_cols = ("live_rows", "archived_rows", "matches", "changes")
    return (
        daily_stats.withColumn("changes", has_changed.cast("long"))
        .groupBy("advertiser_id")
        .agg(*(total(name).alias(name) for name in metric_cols))
    )


def _summary_table(store: Store) -> PartitionedTable:
    return PartitionedTable(
        store.spark, f"{store.root}/archive/summary", SUMMARY_SCHEMA, LIST_KEY
    )


def _summarize_rankings(rankings: Rankings) -> DataFrame:
    """Aggregate by advertiser and date, fingerprinting the TOP_CTR products with two hash sums."""
    key_stats = (
        union_rankings(rankings)
        .groupBy(*KEY)
        .agg(
            count("*").alias("models"),
            bool_or(col("model") == TOP_CTR.name).alias("by_ctr"),
        )
    )
    hashes = (xxhash64(lit(seed), "product_id").cast("decimal(20)") for seed in (1, 2))
    hash_sum_1, hash_sum_2 = (
        F.sum(when(col("by_ctr"), h)).cast("string") for h in hashes
    )
    return key_stats.groupBy(*LIST_KEY).agg(
        F.sum("models").alias("rows"),
        count_if(col("models") == len(MODELS)).alias("matches"),
        concat(hash_sum_1, lit(" "), hash_sum_2).alias("ctr_products"),
    )
