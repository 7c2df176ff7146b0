"""Connected components by randomised contraction.

Each iteration merges every node into the lowest-hash node found to be reachable from it. Each task
follows paths within its own edge partition, so at least a node's neighbours are considered. The
graph shrinks by a constant factor on average, and even a long chain takes a logarithmic number of
iterations (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from adrank.operators.in_task import lowest_connected
from adrank.operators.skew import salted_join
from adrank.schemas import COUNT, build_schema
from adrank.session import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the undirected ``(a, b)`` edges to its ``component`` representative."""
    edges = materialize(edges)
    num_edges, mappings = edges.count(), []
    for seed in count():
        mappings.append(
            materialize(
                _find_merge_targets(edges, num_edges // edges_per_task + 1, seed)
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if not (num_edges := edges.count()):
            break

    # Resolve backwards from the last and smallest mapping, so each table is joined only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = components.toDF("component", "final")
        components = salted_join(
            mapping, resolved, ["component"], "node", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return materialize(components) if mappings else components


def _find_merge_targets(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType
    return (
        edges.repartition(num_partitions, "a", "b")
        .withColumns(
            {f"{endpoint}_priority": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInArrow(
            lowest_connected,
            build_schema(node=node_type, root=node_type, priority=COUNT),
        )
        .groupBy("node")
        .agg(min_by("root", "priority").alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the edges between merged nodes, dropping self-loops and duplicates.

    Both joins read materialized tables and are followed by a new shuffle, so adaptive query
    execution splits the skewed partition of a high-degree node.
    """
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
