"""Tables partitioned by date and advertiser hash bucket: ``<path>/cell=<ISO day>_<bucket>``.

They replace streaming state that would grow without bound. A batch reads and rewrites only the
partitions that it affects, regardless of how many batches preceded it.
"""

from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from adrank.schemas import KEY, TEXT
from adrank.sources.files import Location
from adrank.sources.partitioned_table import PartitionedTable, collect_partition_values

DEFAULT_NUM_BUCKETS = 16


class DateBucket(NamedTuple):
    day: date
    bucket: int

    def __str__(self) -> str:
        return f"{self.day}_{self.bucket}"

    @classmethod
    def all_named(cls, partition_values: Collection[str]) -> set[Self]:
        parts = (value.split("_") for value in partition_values)
        return {cls(date.fromisoformat(day), int(bucket)) for day, bucket in parts}


class BucketedStore:
    """A job's bucketed tables under ``folder``. The bucket count is fixed on the first run."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark = spark
        self.folder = folder
        self.buckets = buckets
        metadata_file = Location(spark, f"{folder}/_buckets")
        if not (stored_buckets := metadata_file.exists() and metadata_file.read_text()):
            metadata_file.write_text(str(buckets))
        elif int(stored_buckets) != buckets:
            raise ValueError(
                f"the job in {folder} began with {stored_buckets} buckets, not {buckets}"
            )

    def table(
        self, name: str, schema: StructType, key: Sequence[str] = KEY
    ) -> PartitionedTable:
        table_schema = StructType([*schema, StructField("cell", TEXT)])
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", table_schema, key, "cell"
        )

    def bucket(self) -> Column:
        return pmod(xxhash64("advertiser_id"), lit(self.buckets))

    def filed(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` partition column from each row's date and advertiser bucket."""
        return df.withColumn("cell", concat_ws("_", "date", self.bucket()))

    def touched_by(self, df: DataFrame) -> set[DateBucket]:
        return DateBucket.all_named(collect_partition_values(self.filed(df), "cell"))
