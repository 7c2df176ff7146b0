"""Exact top-k inner product search, using the threshold algorithm over sorted lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from adrank.llm.kernels.threshold import search_block

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 16_384


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)``, so products are exact.

    Drops rows with a null id or ``embedding``, a null or non-finite component, or a squared norm
    that would overflow 64 bits. Other columns are not read.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm_bound < float(2**63))
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs use the output schema of ``quantize``. Each pair of query block and vector block is
    searched in a task of bounded size that emits at most ``k`` rows per query. The search stops
    earlier when the vectors' mass is concentrated in few dimensions, but is always exact.

    A query never matches its own id, and gets fewer than ``k`` rows if there are too few
    candidates. Ties go to the lower id. Shorter vectors are treated as zero-padded. Ids are
    deduplicated, keeping the greatest vector. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    block_counts = {
        "query_block": queries.count() // queries_per_block + 1,
        "row_block": vectors.count() // rows_per_block + 1,
    }

    def group_by_block_pair(df: DataFrame, hash_col: str, replica_col: str):
        return (
            df.groupBy("vec_id")
            .agg(F.max("vector").alias("vector"))
            .withColumn(hash_col, pmod(F.hash("vec_id"), lit(block_counts[hash_col])))
            .withColumn(
                replica_col,
                explode(sequence(lit(0), lit(block_counts[replica_col] - 1))),
            )
            .groupBy(*block_counts)
        )

    candidates = (
        group_by_block_pair(queries, "query_block", "row_block")
        .cogroup(group_by_block_pair(vectors, "row_block", "query_block"))
        .applyInArrow(
            lambda query_block, vector_block: search_block(
                query_block, vector_block, k
            ),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
