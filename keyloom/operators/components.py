"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.operators.python_rows import map_partition_rows
from keyloom.operators.skew import lookup_join
from keyloom.workspace import materialize

# Maximum number of edges a task processes in one union-find pass.
EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``edges`` (``node``, ``other``).

    Each component is identified by one of its nodes. Every iteration sorts the edges by node, contracts each task's
    local components to randomly chosen roots, and links the roots that share a node. This removes a constant fraction
    of the nodes, so even a long chain converges in O(log n) iterations. The edges of a high-degree node can span any
    number of tasks.
    """
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        local_components = materialize(
            _find_local_components(edges, len(levels), chunk_size)
        )
        parents = materialize(
            local_components.groupBy("node").agg(F.min("root").alias("component"))
        )
        root_links = lookup_join(local_components, parents, ["node"]).filter(
            "root != component"
        )
        edges = root_links.selectExpr("root AS node", "component AS other")
        levels.append(parents)

    components = levels.pop()
    for parents in reversed(levels):
        final_components = components.selectExpr(
            "node AS component", "component AS final"
        )
        resolved = lookup_join(parents, final_components, ["component"], "left")
        components = materialize(
            resolved.select("node", F.coalesce("final", "component").alias("component"))
        )
    return components


def _find_local_components(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    both_directions = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    sorted_edges = (
        edges.select(F.inline(both_directions)).distinct().orderBy("node", "other")
    )
    ranked_edges = sorted_edges.select(
        F.xxhash64(F.lit(seed), "node"),
        "node",
        F.xxhash64(F.lit(seed), "other"),
        "other",
    )
    node_type = edges.schema["node"].dataType
    schema = StructType().add("node", node_type).add("root", node_type)
    return map_partition_rows(
        ranked_edges, lambda rows: _union_find_chunks(rows, chunk_size), schema
    )


def _union_find_chunks(edges: Iterator[tuple], chunk_size: int) -> Iterator[tuple]:
    """Run union-find on each chunk of edges. Nodes are (rank, id) tuples, and the lowest rank becomes the root."""
    while chunk := list(islice(edges, chunk_size)):
        parent: dict[tuple, tuple] = {}
        for edge in chunk:
            low_root, high_root = sorted(
                (_find_root(parent, edge[:2]), _find_root(parent, edge[2:]))
            )
            parent[high_root] = low_root
        yield from ((node[1], _find_root(parent, node)[1]) for node in parent)


def _find_root(parent: dict[tuple, tuple], node: tuple) -> tuple:
    while (parent_node := parent.setdefault(node, node)) != node:
        parent[node] = node = parent[parent_node]
    return node
