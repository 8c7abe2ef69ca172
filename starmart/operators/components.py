"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
In each iteration, every node picks as its leader the lowest-hash node among itself and its
neighbours. This shrinks any graph by a constant factor on average, so a chain of n nodes takes
about log n iterations and the total cost is a small multiple of the first iteration's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import find_hot_keys, salted_join
from starmart.storage import checkpoint

# A contracted graph with at most this many edges (8 MB) is labelled in a single task.
SMALL_GRAPH_MAX_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_local_edges: int = SMALL_GRAPH_MAX_EDGES
) -> DataFrame:
    """Label the nodes of the undirected ``edges`` (``a`` and ``b``, both non-null bigint).

    Returns ``node`` and ``component``, which is the id of one of the component's nodes. Nodes with
    only self-loops are omitted.
    """
    edges = _normalize_edges(edges)
    levels = []
    while True:
        levels.append(_choose_leaders(edges, seed=len(levels)))
        edges = _normalize_edges(_contract_edges(edges, levels[-1]))
        if edges.count() <= max_local_edges:
            break
    labels = _label_small_graph(edges)
    for leaders in reversed(levels):
        (hot_keys,) = find_hot_keys("leader", leaders)
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = checkpoint(
            salted_join(leaders, leader_labels, "leader", hot_keys, how="left").select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint(ordered_edges.filter(F.col("a") != F.col("b")).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str):
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return checkpoint(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("leader")
        )
        .groupBy("node")
        .agg(F.min_by("leader", hash_node("leader")).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    endpoint_dfs = [edges.select(F.col(endpoint).alias("node")) for endpoint in "ab"]
    for endpoint, hot_keys in zip("ab", find_hot_keys("node", *endpoint_dfs)):
        edges = (
            salted_join(
                edges.withColumnRenamed(endpoint, "node"), leaders, "node", hot_keys
            )
            .drop("node")
            .withColumnRenamed("leader", endpoint)
        )
    return edges


def _label_small_graph(edges: DataFrame) -> DataFrame:
    """Label a graph known to be small in a single task, using hooking and pointer jumping."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not edge_arrays:
            return
        nodes, node_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        a, b = node_indices.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes[root]})

    return edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
