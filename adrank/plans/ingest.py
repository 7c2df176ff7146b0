"""Ingest uploaded CSV files into one table per feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, md5, xxhash64

from adrank.functions.rates import total
from adrank.operators.events import Logs
from adrank.operators.ranking import union_all
from adrank.operators.skew import lookup_join
from adrank.schemas import FEED_COLUMNS
from adrank.session import materialize, run_concurrently
from adrank.sources.partitioned_table import PartitionedTable, collect_partition_values
from adrank.sources.uploads import (
    parse_accepted_records,
    validate_uploads,
    filter_rejected_uploads,
)


class IngestResult(NamedTuple):
    """The feed and quarantine rows written by an ingestion run."""

    feeds: dict[str, DataFrame]
    quarantine: DataFrame

    def logs(self, advertisers: DataFrame) -> Logs:
        """Return both ingested event logs and the active ``advertisers`` as ranking input."""
        return Logs(self.feeds["ads_views"], self.feeds["product_views"], advertisers)

    def receipt(self) -> DataFrame:
        """Return one row per accepted record and one per rejected file."""
        accepted = [
            df.withColumns({"feed": lit(feed), "rejected": lit(False)})
            for feed, df in self.feeds.items()
        ]
        rejected = self.quarantine.select(
            "file_id", "feed", lit(True).alias("rejected")
        )
        return union_all(*accepted, rejected).select(
            "file_id", "feed", "rejected", *FEED_COLUMNS["ads_views"]
        )


def ingest_uploads(uploads: DataFrame, output_dir: str) -> IngestResult:
    """Write records from valid files to ``<output_dir>/<feed>`` and quarantine invalid files.

    Each file is accepted or rejected as a whole. ``<output_dir>/quarantine`` stores the body and
    rejection reason. Previously ingested data is preserved, except that a re-uploaded file
    replaces its own rows. Returns the rows written for these ``uploads``.
    """
    # Rebalance first: parsing a body costs far more than shuffling it, and one split can hold many.
    validated = materialize(validate_uploads(uploads.hint("rebalance", "file_id")))
    file_ids = validated.select("file_id")
    checksum = total(xxhash64("file_id").cast("decimal(20)"))
    delivery_id = file_ids.agg(md5(checksum.cast("string"))).first()[0]
    outputs = {feed: parse_accepted_records(validated, feed) for feed in FEED_COLUMNS}
    outputs["quarantine"] = filter_rejected_uploads(validated)

    def write_output(name: str) -> DataFrame:
        df = outputs[name].withColumn("delivery", lit(delivery_id))
        table = PartitionedTable(
            df.sparkSession, f"{output_dir}/{name}", df.schema, (), "delivery"
        )
        table.create()
        existing = table.read(table.partitions() - {delivery_id})

        def replace_file_rows(stored: DataFrame) -> DataFrame:
            return lookup_join(stored, file_ids, ["file_id"], "left_anti").unionByName(
                df
            )

        reuploaded = (
            existing.select("delivery", "file_id").distinct().join(file_ids, "file_id")
        )
        if affected_partitions := collect_partition_values(reuploaded, "delivery"):
            table.rewrite({*affected_partitions, delivery_id}, replace_file_rows)
        else:
            table.replace(df, [delivery_id])
        return table.read([delivery_id]).drop("delivery")

    written = run_concurrently(uploads.sparkSession, write_output, outputs)
    return IngestResult(quarantine=written.pop("quarantine"), feeds=written)
