"""Event and upload deduplication. Rankings count duplicates unless they are removed here."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2

from adrank.operators.skew import salted_join
from adrank.session import materialize


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Drop duplicate rows, except those with a null ``received_at``, which may be distinct events."""
    has_received_at = col("received_at").isNotNull()
    return (
        log.filter(has_received_at).distinct().unionByName(log.filter(~has_received_at))
    )


def find_duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return files with the same feed and body as a file with a lower ID (``first_file_id``).

    Bodies are compared by SHA-256 digest to avoid shuffling their contents.
    """
    digest = sha2("body", 256).alias("digest")
    files = materialize(
        uploads.dropna(subset=["feed", "body"]).select("file_id", "feed", digest)
    )
    duplicate_groups = (
        files.groupBy("feed", "digest")
        .agg(F.min("file_id").alias("first_file_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        salted_join(files, duplicate_groups, ["feed", "digest"], spread_by="file_id")
        .filter(col("file_id") != col("first_file_id"))
        .select("file_id", "feed", "first_file_id")
    )


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads by feed and body, keeping the lowest ``file_id``."""
    return uploads.join(find_duplicate_uploads(uploads), "file_id", "left_anti")
