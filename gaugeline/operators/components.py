"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from gaugeline.operators.batches import rows_to_batches, to_list
from gaugeline.operators.lookups import lookup_join
from gaugeline.session import materialize

# A task flushes its union-find state once it holds this many nodes.
MAX_NODES_PER_TASK = 1_000_000


def connected_components(
    edge_list: DataFrame, *, max_nodes_per_task: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Label each `node` of a two-column edge list with `root`, the minimum node in its component.

    Use a self-loop to include an isolated node. Long paths shrink geometrically. Skew from
    high-degree nodes is handled with partial aggregation and salted joins.
    """
    edges = edge_list.toDF("node", "root")
    while True:
        edges = materialize(_merge_within_partitions(edges, max_nodes_per_task))
        # Every root has a self-loop, so one root per node means the graph has converged to stars.
        if edges.groupBy("node").count().where("count > 1").isEmpty():
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's greater-or-equal neighbours to the minimum of it and its neighbours."""
    symmetric = edges.union(edges.select("root", "node"))
    min_neighbours = symmetric.groupBy("node").agg(
        least(F.min("root"), "node").alias("least")
    )
    joined = lookup_join(symmetric.where("root >= node"), min_neighbours, ["node"])
    return joined.select(
        col("root").alias("node"), col("least").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to its minimum root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    root_edges = lookup_join(edges, min_roots, ["node"]).select("root", "least")
    return min_roots.union(root_edges).toDF("node", "root")


def _merge_within_partitions(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Merge each partition's edges into stars using union-find, as a map-side combiner."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}
        for batch in batches:
            for edge in zip(*map(to_list, batch.columns)):
                min_root, max_root = sorted(_find_root(parents, node) for node in edge)
                parents[max_root] = min_root
                if len(parents) >= max_nodes:
                    yield from _emit_star_edges(parents, batch.schema)
                    parents = {}
        if parents:
            yield from _emit_star_edges(parents, batch.schema)

    # Rebalancing splits large stars across partitions. Sorting keeps the flush boundaries
    # deterministic across task retries.
    sorted_edges = edges.hint("rebalance", "root").sortWithinPartitions("root", "node")
    return sorted_edges.mapInArrow(merge, edges.schema).distinct()


def _find_root(parents: dict, node: Hashable) -> Hashable:
    """Find the root of `node` with path halving. An unseen node is added as its own root."""
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parents[node]
    return node


def _emit_star_edges(parents: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return rows_to_batches(
        ((node, _find_root(parents, node)) for node in parents), schema
    )
