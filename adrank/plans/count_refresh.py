"""Incremental refresh of the daily click and impression counts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StructField, StructType

from adrank.operators.counts import CTR_EVENT_TYPES, ad_counts, with_ctr
from adrank.operators.events import filter_active
from adrank.schemas import CTR_RANKING_SCHEMA, KEY
from adrank.sources.partitioned_table import PartitionedTable

DAILY_COUNTS_SCHEMA = StructType(
    [*CTR_RANKING_SCHEMA, StructField("last_load", IntegerType())]
)


def daily_counts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the daily counts table at ``path``. It reads as empty before the first load."""
    return PartitionedTable(spark, path, DAILY_COUNTS_SCHEMA)


def apply_incremental_load(
    table: PartitionedTable, load_id: int, new_events: DataFrame, advertisers: DataFrame
) -> None:
    """Merge new ad events into the counts by event date, however late they arrive.

    Earlier events are never reread, and only the date partitions in this load are rewritten. The
    table records ``load_id`` together with the counts, which makes the load idempotent.
    """
    counts = filter_active(ad_counts(new_events), advertisers).withColumn(
        "last_load", lit(load_id)
    )
    table.merge(counts, _merge_counts, change_id=f"load-{load_id}")


def _merge_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in CTR_EVENT_TYPES)
    combined = stored.drop("ctr").unionByName(counts)
    return with_ctr(
        combined.groupBy(*KEY).agg(*sums, F.max("last_load").alias("last_load"))
    )
