"""Find advertisers with highly overlapping catalogues using an exact Jaccard similarity join.

A naive self-join on product is quadratic in the number of advertisers that share a product.
Instead, products are ordered by ascending frequency, and a pair becomes a candidate only if it
shares a product early enough in both catalogues to still reach the required overlap
(prefix, size and position filters; Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). The filters have no false negatives, and every candidate is verified exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from adrank.operators.counts import view_counts
from adrank.operators.events import filter_active
from adrank.operators.skew import salted_join
from adrank.schemas import PRODUCT_KEY
from adrank.session import materialize

# Advertisers sharing a product are joined in blocks of about this size, each in its own task.
BLOCK_SIZE = 1000

# Tolerance that prevents floating-point error from filtering out valid pairs.
_SLACK = 1e-9


def similar_advertisers(
    product_views: DataFrame,
    advertisers: DataFrame,
    min_shared: int = 5,
    min_jaccard: float = 0.25,
) -> DataFrame:
    """Return all pairs of active advertisers whose viewed products meet both overlap thresholds."""
    catalogues = view_counts(product_views, by=PRODUCT_KEY).drop("views")
    return similar_catalogue_pairs(
        filter_active(catalogues, advertisers), min_shared, min_jaccard
    )


def similar_catalogue_pairs(
    catalogues: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Return similar pairs, lower id first, from distinct ``(advertiser_id, product_id)`` rows."""
    entries = materialize(shared_product_entries(materialize(catalogues)))
    candidates = candidate_pairs(entries, min_shared, min_jaccard)

    small = entries.select(col("advertiser_id").alias("small"), "product_id")
    large = entries.select(col("advertiser_id").alias("large"), "product_id")
    jaccard = col("shared") / (col("both_sizes") - col("shared"))
    return (
        salted_join(small, candidates, ["small"], spread_by="product_id")
        .join(large, ["large", "product_id"], "left_semi")
        .groupBy("small", "large", "both_sizes")
        .agg(count("*").alias("shared"))
        .filter((col("shared") >= min_shared) & (jaccard >= min_jaccard))
        .select(
            least("small", "large").alias("advertiser_a"),
            greatest("small", "large").alias("advertiser_b"),
            "shared",
            jaccard.alias("jaccard"),
        )
    )


def shared_product_entries(catalogues: DataFrame) -> DataFrame:
    """Return entries for shared products, with the catalogue ``size``.

    ``holders`` is the product's frequency across advertisers, and ``remaining`` counts the
    catalogue's products that are at least as frequent. Ties are broken deterministically by hash
    bucket. The window runs over these buckets rather than products, as a catalogue can be huge.
    """
    frequencies = catalogues.groupBy("product_id").agg(count("*").alias("holders"))
    entries = salted_join(
        catalogues, frequencies, ["product_id"], spread_by="advertiser_id"
    )
    entries = entries.withColumn("tie_break", pmod(xxhash64("product_id"), lit(64)))

    bucket_key = ["advertiser_id", "holders", "tie_break"]
    advertiser_window = Window.partitionBy("advertiser_id")
    frequency_window = advertiser_window.orderBy(desc("holders"), desc("tie_break"))
    buckets = (
        entries.groupBy(*bucket_key)
        .count()
        .select(
            *bucket_key,
            F.sum("count").over(advertiser_window).alias("size"),
            F.sum("count").over(frequency_window).alias("remaining"),
        )
    )
    return (
        entries.filter(col("holders") > 1).join(buckets, bucket_key).drop("tie_break")
    )


def candidate_pairs(
    entries: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Return the pairs that pass all filters, labelled (``small``, ``large``) by catalogue size."""

    def can_meet_thresholds(remaining: Column, combined_size: Column) -> Column:
        required_overlap = min_jaccard / (1 + min_jaccard) * combined_size - _SLACK
        return (remaining >= min_shared) & (remaining >= required_overlap)

    size = col("size")
    remaining = col("remaining")
    num_blocks = ceil(col("holders") / BLOCK_SIZE)
    # A match has at least size products for the small side, and min_jaccard * size for the large.
    small = entries.filter(can_meet_thresholds(remaining, 2 * size)).withColumn(
        "block", pmod(xxhash64("advertiser_id"), num_blocks)
    )
    large = entries.filter(
        can_meet_thresholds(remaining, (1 + min_jaccard) * size)
    ).withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    combined_size = col("small.size") + col("large.size")
    return (
        small.alias("small")
        .join(large.alias("large"), ["product_id", "block"])
        .filter(
            struct("small.size", "small.advertiser_id")
            < struct("large.size", "large.advertiser_id")
        )
        .filter(
            can_meet_thresholds(
                least("small.remaining", "large.remaining"), combined_size
            )
        )
        .select(
            col("small.advertiser_id").alias("small"),
            col("large.advertiser_id").alias("large"),
            combined_size.alias("both_sizes"),
        )
        .distinct()
    )
