"""Purge former advertisers from every table that references them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from adrank.functions.rates import total
from adrank.functions.text import blank_to_null
from adrank.operators.ranking import union_all
from adrank.operators.skew import fits_broadcast, lookup_join
from adrank.operators.stats import union_advertisers
from adrank.schemas import ADVERTISERS_SCHEMA
from adrank.session import materialize, run_concurrently, small_splits
from adrank.sources.files import Location
from adrank.sources.partitioned_table import PartitionedTable, collect_partition_values
from adrank.sources.store import Store


def purge_former_advertisers(
    store: Store, tables: Mapping[str, PartitionedTable], advertisers: DataFrame
) -> DataFrame:
    """Delete all rows in ``tables`` for advertisers that have stored lists but are now inactive.

    Returns ``rows_before`` and ``rows_after`` (read back after the purge) per ``source`` and
    advertiser. Only partitions with rows to delete are rewritten. The advertisers are first
    recorded in ``<store>/erased``, so a retry can still identify those whose lists were deleted.
    """
    inactive = _record_former_advertisers(store, advertisers)
    before = materialize(_row_counts(tables, "rows_before"))

    def drop_inactive(df: DataFrame) -> DataFrame:
        return lookup_join(df, inactive, ["advertiser_id"], "left_anti")

    def purge_table(name: str) -> None:
        # A broadcast join does not shuffle the rows, so they keep their stored clustering.
        table = (
            tables[name].without_regrouping()
            if fits_broadcast(inactive)
            else tables[name]
        )
        partition_value = col(table.partition).cast("string").alias("label")
        keys = table.read().select("advertiser_id", partition_value)
        keys_to_delete = lookup_join(keys, inactive, ["advertiser_id"], "left_semi")
        table.rewrite(collect_partition_values(keys_to_delete, "label"), drop_inactive)

    with small_splits(store.spark):
        run_concurrently(store.spark, purge_table, tables)
    counts = union_all(before, _row_counts(tables, "rows_after")).groupBy(
        "source", "advertiser_id"
    )
    report = counts.agg(
        *(total(name).alias(name) for name in ("rows_before", "rows_after"))
    )
    return store.write_report("purged", report)


def _record_former_advertisers(store: Store, advertisers: DataFrame) -> DataFrame:
    """Append newly inactive advertisers to the purge log and return all that are still inactive."""
    purge_log = Location(store.spark, f"{store.root}/erased")
    purge_log.make_folder()

    def read_log() -> DataFrame:
        return store.spark.read.schema(ADVERTISERS_SCHEMA).parquet(purge_log.uri)

    inactive = union_advertisers(store.rankings()).join(
        advertisers, "advertiser_id", "left_anti"
    )
    inactive.join(read_log(), "advertiser_id", "left_anti").write.mode(
        "append"
    ).parquet(purge_log.uri)
    return materialize(read_log().join(advertisers, "advertiser_id", "left_anti"))


def _row_counts(tables: Mapping[str, PartitionedTable], output_col: str) -> DataFrame:
    key_dfs = (
        table.read().select(
            lit(name).alias("source"),
            blank_to_null(col("advertiser_id")).alias("advertiser_id"),
        )
        for name, table in tables.items()
    )
    combined = union_all(*key_dfs)
    return combined.groupBy(*combined.columns).agg(count("*").alias(output_col))
