"""Near-duplicate detection: a Jaccard similarity self-join on word n-grams using MinHash LSH.

Exact duplicates collapse into one node. Nodes that share a bucket (a band hash) are candidates and
are verified on their full n-gram sets. Candidate pairs are never materialized as rows, because a
large cluster of near duplicates has too many. Instead, each node is assigned to its largest bucket
(``home``), which holds most of its candidates, and is replicated to the home buckets of the rest.
Skewed buckets are split into blocks, and the nodes replicated to a block are salted by ``lane``.
As a result, each task verifies a (block, lane) tile of bounded size, each candidate pair is
compared in exactly one tile, and most texts are shuffled to only one tile.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from adrank.llm.columns import (
    align_key_type,
    text_or_empty,
    record,
    unwrap_rows,
    wrap_rows,
)
from adrank.llm.kernels.shingles import sketch_texts, verify_tile
from adrank.operators.components import connected_components
from adrank.operators.skew import lookup_join, salted_join
from adrank.session import materialize

# Added to each text's n-gram count, so the weight limit bounds a tile's pair count and text size.
_WEIGHT_PER_TEXT = 500
_VERIFIED_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Texts match if their ``n``-gram sets have a Jaccard similarity of at least ``threshold``. A pair
    at the threshold is found with probability ``recall``, which increases for more similar pairs.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 160
    block_weight: int = 400_000
    seed: int = 0

    def banding(self) -> tuple[int, int]:
        """Return ``(num_bands, rows_per_band)`` that achieve ``recall``.

        Uses the longest possible bands to minimize false positive candidates.
        """
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if (
                    1 - math.pow(1 - self.threshold**rows_per_band, num_bands)
                    >= self.recall
                ):
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def link_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id``, ``n_links`` and ``class_size``.

    ``n_links`` is the number of other identical or similar documents. A class is a connected
    component of matches, identified by its lowest id. Words are split on ASCII whitespace and
    compared exactly. A text with fewer than n words is one n-gram; long texts are not truncated.

    Texts with no words match only identical texts, and a null text matches no other document.
    Repeated rows count as exact duplicates. Rows with a null id are included, but ``class_id`` is
    null only if no member has an id. Empty input produces empty output. Other columns are not read.
    """
    sketches = _compute_sketches(documents, config)
    fingerprints = sketches.select("origin.doc_id", "origin.fingerprint")
    classes = _build_duplicate_classes(documents, sketches, config)
    return salted_join(fingerprints, classes, ["fingerprint"], "doc_id").select(
        "doc_id", col("leader.doc_id").alias("class_id"), "n_links", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``link_near_duplicates`` class, choosing the lowest id and preserving columns."""
    classes = _build_duplicate_classes(
        documents, _compute_sketches(documents, config), config
    )
    canonical_keys = classes.filter("fingerprint = leader.fingerprint").selectExpr(
        "leader AS origin"
    )
    return unwrap_rows(
        _select_one_row_per_key(
            wrap_rows(documents, origin=_origin_key()), canonical_keys
        )
    )


def _origin_key() -> Column:
    """Build a row key that sorts by id, nulls last. Identical texts share a fingerprint."""
    digest = substring(unhex(sha2("text", 256)), 1, 16)
    fingerprint = coalesce(digest, text_or_empty("doc_id").cast("binary"))
    return record(
        nameless=isnull("doc_id"), doc_id=col("doc_id"), fingerprint=fingerprint
    )


def _select_one_row_per_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row for each ``origin`` in ``keys``.

    The join key includes the id, so duplicates of a text are not all shuffled to one task.
    """
    matched = align_key_type(df, keys, "origin").join(keys, "origin", "left_semi")
    return matched.dropDuplicates(["origin"])


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch_args = (config.n, *config.banding(), config.seed)

    @arrow_udf("shingles long, buckets array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return sketch_texts(batches, *sketch_args)

    sketches = documents.select(
        _origin_key().alias("origin"), sketch(text_or_empty("text")).alias("sketch")
    )
    return materialize(sketches.select("origin", "sketch.*"))


def _build_duplicate_classes(
    documents: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``n_links``, ``class_size`` and the canonical row key (``leader``) per ``fingerprint``."""
    nodes = materialize(
        sketches.groupBy("origin.fingerprint", "shingles", "buckets")
        .agg(F.min("origin").alias("origin"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    n, threshold = config.n, config.threshold
    tile_assignments = materialize(
        _assign_tiles(nodes, config.block_weight).join(nodes, "node")
    )
    verified = materialize(
        _select_one_row_per_key(
            documents.select(_origin_key().alias("origin"), "text"), tile_assignments
        )
        .join(tile_assignments, "origin")
        .select("host", "lane", "resident", "node", "copies", "buckets", "text")
        .groupBy("host", "lane")
        .applyInArrow(lambda tile: verify_tile(tile, n, threshold), _VERIFIED_SCHEMA)
    )

    edges = verified.filter("node != root").selectExpr("node AS a", "root AS b")
    members = materialize(
        nodes.join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "fingerprint",
            "origin",
            "copies",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    classes = members.groupBy("component").agg(
        F.min("origin").alias("leader"), F.sum("copies").alias("class_size")
    )
    return salted_join(members, classes, ["component"], "fingerprint")


def _assign_tiles(nodes: DataFrame, block_weight: int) -> DataFrame:
    """Assign each ``node`` to ``(host, lane)`` tiles, with ``resident`` true in its own block."""
    weight = (col("shingles") + _WEIGHT_PER_TEXT).alias("weight")
    node_buckets = nodes.select("node", weight, explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    collisions = materialize(
        salted_join(node_buckets, shared_buckets, ["bucket"], "node")
    )

    primary_buckets = collisions.groupBy("node", "weight").agg(
        F.max(struct("count", "bucket")).alias("home"),
        collect_list("bucket").alias("buckets"),
    )
    block_salt = _node_salt(seed=1).alias("part")
    node_blocks = materialize(
        lookup_join(
            primary_buckets,
            _find_skewed_keys(primary_buckets, "home", block_weight),
            ["home"],
            "left",
        ).select(
            "node", "weight", "buckets", struct("home.*", block_salt).alias("block")
        )
    )

    # For pairs that span two blocks, replicate the node with the smaller primary bucket.
    bucket_members = node_blocks.select(
        "node", "weight", "block", explode("buckets").alias("bucket")
    )
    bucket_blocks = bucket_members.select(
        "bucket", col("block").alias("host")
    ).distinct()
    replicas = materialize(
        salted_join(bucket_members, bucket_blocks, ["bucket"], "node")
        .filter("host > block")
        .select("node", "weight", "host")
        .distinct()
    )
    lane_counts = _find_skewed_keys(replicas, "host", block_weight)
    replica_tiles = lookup_join(replicas, lane_counts, ["host"], "left").select(
        "node", "host", _node_salt(seed=2).alias("lane"), lit(False).alias("resident")
    )
    all_lanes = explode(expr("sequence(0, coalesce(shares, 1) - 1)")).alias("lane")
    resident_nodes = lookup_join(
        node_blocks.selectExpr("node", "block AS host"), lane_counts, ["host"], "left"
    )
    return replica_tiles.union(
        resident_nodes.select("node", "host", all_lanes, lit(True))
    )


def _find_skewed_keys(df: DataFrame, key: str, block_weight: int) -> DataFrame:
    """Return keys whose total weight exceeds ``block_weight``, with their split count (``shares``)."""
    num_splits = least(ceil(F.sum("weight") / block_weight), count("*")).alias("shares")
    return materialize(df.groupBy(key).agg(num_splits).filter("shares > 1"))


def _node_salt(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "node"), coalesce("shares", lit(1)))
