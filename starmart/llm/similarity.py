"""Similarity self-join using locality-sensitive hashing (LSH), shared by the text and vector joins.

Identical values are deduplicated into one *node*. Nodes with the same key in a hash table form a
bucket. Large buckets are split into slices, and each pair of slices is a *tile* of bounded size. A
node pair is assigned to the first table in which it collides, so it is compared only once. Tiles
are processed in two passes: the first prunes unlikely pairs using only signatures, and the second
verifies the remaining candidates using their values. Pairs exist only inside a task; for each
node, a tile emits its link count and one edge that preserves connectivity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    slice_by_size,
    group_sums,
    concat_ranges,
    run_bounds,
    text_bytes,
)
from starmart.llm.frames import MAX_RANK, ROW_KEY, join_lookup
from starmart.operators.components import connected_components
from starmart.operators.joins import prefilter_by_keys
from starmart.session import get_shuffle_partitions
from starmart.storage import checkpoint

SLICE_ROWS = 1024
SLICE_BYTES = 4 * 1024 * 1024
_PAIRS_PER_BATCH = 1 << 17

_TILE_KEY = ["table", "bucket", "tile"]
_ASSIGNMENT_KEY = [*_TILE_KEY, "side"]
# A single-slice tile compares all pairs of nodes. A two-slice tile compares left against right.
_ALONE, _LEFT, _RIGHT = range(3)

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class HashFamily(Protocol):
    """An LSH family for hashing and comparing values. Signatures have ``key_bytes`` per table."""

    tables: int
    key_bytes: int

    def sign(self, values: pa.Array) -> pa.Array:
        """Return the signature of each value, or null if the value cannot match anything."""

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the row pairs in ``signatures`` that are candidates for verification."""

    def verifier(self, values: pa.Array) -> PairPredicate:
        """Return the exact similarity predicate for index pairs in ``values``, called per tile."""


def link_similar(
    items: DataFrame, family: HashFamily, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Cluster similar ``items``, given ``id``, the ``ROW_KEY``, ``value`` and its byte ``size``.

    Returns for every row ``id``, the ``ROW_KEY``, ``n_links`` (the number of directly linked rows),
    ``class_id`` (the minimum id in its connected component) and ``leads``, which is true for the
    cluster representative (the row with the minimum key) and its duplicates.
    """

    @F.arrow_udf("binary")
    def signature(values: pa.Array) -> pa.Array:
        return family.sign(values)

    hashed_items = checkpoint(
        items.select("id", *ROW_KEY, "size", signature("value").alias("signature"))
    )
    nodes = checkpoint(
        hashed_items.filter(F.col("signature").isNotNull())
        .groupBy("digest")
        .agg(
            *(F.min(name).alias(name) for name in ("rank", "size", "signature")),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = _prune_assignments(_assign_tiles(nodes, family, slice_rows), family)
    clusters = _assign_components(
        nodes,
        checkpoint(_verify_candidates(_with_values(candidates, nodes, items), family)),
    )
    row_key = F.struct(*ROW_KEY)
    leader = F.coalesce("leader", row_key)
    return join_lookup(
        hashed_items.select("id", *ROW_KEY), clusters, ["digest"], "rank", "left"
    ).select(
        "id",
        *ROW_KEY,
        F.zeroifnull("n_links").alias("n_links"),
        F.when(leader["rank"] < MAX_RANK, leader["rank"])
        .otherwise(F.col("id"))
        .alias("class_id"),
        (leader == row_key).alias("leads"),
    )


def _assign_tiles(nodes: DataFrame, family: HashFamily, slice_rows: int) -> DataFrame:
    """Return one row for each node and each tile in which it is compared with other nodes."""
    table = F.col("table")
    key_bytes = family.key_bytes
    entries = nodes.withColumn(
        "table", F.explode(F.lit(list(range(family.tables))))
    ).select(
        "node",
        "size",
        "table",
        F.xxhash64(
            table, F.substring("signature", table * key_bytes + 1, key_bytes)
        ).alias("bucket"),
    )
    num_slices = F.ceil(
        F.greatest(F.count("*") / slice_rows, F.sum("size") / SLICE_BYTES)
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.count("*").alias("n_rows"),
            F.least(num_slices, F.count("*")).alias("slices"),
        )
        .filter(F.col("n_rows") > 1)
    )
    # Shared buckets grow as a multiple of the input, so use a non-broadcast join at every scale.
    memberships = (
        join_lookup(
            entries.drop("size"),
            buckets,
            ["bucket"],
            spread_by="node",
            may_broadcast=False,
        )
        .groupBy("node")
        .agg(F.collect_list(F.struct("table", "bucket", "slices")).alias("buckets"))
    )
    own_slice = F.pmod(F.xxhash64("digest"), F.col("slices"))
    other_slice = F.col("other")
    return (
        nodes.join(memberships, "node")
        .select("node", "digest", "signature", F.inline("buckets"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumn(
            "tile",
            F.least(own_slice, other_slice) * F.col("slices")
            + F.greatest(own_slice, other_slice),
        )
        .withColumn(
            "side",
            F.when(own_slice == other_slice, _ALONE)
            .when(own_slice < other_slice, _LEFT)
            .otherwise(_RIGHT),
        )
        .select(*_ASSIGNMENT_KEY, "node", "signature")
    )


def _map_tiles(
    assignments: DataFrame, row_size: Column, transform: Callable, schema: str
) -> DataFrame:
    """Apply ``transform`` to tables of complete tiles, batched by their total ``row_size``."""

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            yield from transform(tiles.combine_chunks()).to_batches()

    return (
        assignments.repartition(
            get_shuffle_partitions(assignments.sparkSession), *_TILE_KEY
        )
        .sortWithinPartitions(F.xxhash64(*_TILE_KEY), *_ASSIGNMENT_KEY)
        .withColumn("size", row_size)
        .mapInArrow(transform_partition, schema)
    )


def _prune_assignments(assignments: DataFrame, family: HashFamily) -> DataFrame:
    """Keep the assignments of nodes that belong to a candidate pair in their tile."""

    def filter_candidates(tiles: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _generate_candidate_pairs(tiles, family):
            is_candidate[left] = is_candidate[right] = True
        return tiles.select([*_ASSIGNMENT_KEY, "node"]).filter(is_candidate)

    schema = "table int, bucket long, tile long, side int, node long"
    return _map_tiles(assignments, F.length("signature"), filter_candidates, schema)


def _with_values(
    assignments: DataFrame, nodes: DataFrame, items: DataFrame
) -> DataFrame:
    node_assignments = assignments.groupBy("node").agg(
        F.collect_list(F.struct(*_ASSIGNMENT_KEY)).alias("seats")
    )
    candidate_nodes = checkpoint(nodes.join(node_assignments, "node"))
    return (
        prefilter_by_keys(
            items.select(*ROW_KEY, "value"), candidate_nodes.select("rank")
        )
        .dropDuplicates(ROW_KEY)
        .join(candidate_nodes, ROW_KEY)
        .select(F.inline("seats"), "node", "copies", "size", "signature", "value")
    )


def _verify_candidates(assignments: DataFrame, family: HashFamily) -> DataFrame:
    """Verify pairs and return each linked node's ``links`` count and component ``root`` per tile."""

    def verify_tiles(tiles: pa.Table) -> pa.Table:
        nodes = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        is_link = family.verifier(tiles["value"].chunk(0))
        bounds = _tile_bounds(tiles)
        link_counts = np.zeros(len(tiles), np.int64)
        roots = np.arange(len(tiles))
        for left, right in _generate_candidate_pairs(tiles, family):
            tile_splits = np.unique(np.searchsorted(left, bounds))[1:-1]
            linked = np.concatenate(
                [
                    *map(
                        is_link,
                        np.split(left, tile_splits),
                        np.split(right, tile_splits),
                    )
                ]
            )
            left, right = left[linked], right[linked]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _union_roots(roots, left, right)
        return pa.table(
            {"node": nodes, "links": link_counts, "root": nodes[roots]}
        ).filter(link_counts > 0)

    return _map_tiles(
        assignments, F.col("size"), verify_tiles, "node long, links long, root long"
    )


def _assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``n_links`` and the cluster ``leader`` for each digest with duplicates or links."""
    components = connected_components(
        edges.select(F.col("node").alias("a"), edges.root.alias("b"))
    )
    link_counts = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    members = checkpoint(
        nodes.join(link_counts, "node", "left")
        .select(
            *ROW_KEY,
            "copies",
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
        .filter(F.col("n_links") > 0)
    )
    leaders = members.groupBy("component").agg(
        F.min(F.struct(*ROW_KEY)).alias("leader"), F.count("*").alias("n_rows")
    )
    return join_lookup(members, leaders, ["component"], spread_by="digest").select(
        "digest", "n_links", "leader", F.col("copies").alias("n_rows")
    )


def _tile_bounds(assignments: pa.Table) -> np.ndarray:
    return run_bounds(*(assignments[name].to_numpy() for name in _TILE_KEY))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending = []
    for batch in filter(len, batches):
        assignments = pa.Table.from_batches([*pending, batch])
        bounds = _tile_bounds(assignments)[:-1]
        for chunk in slice_by_size(
            group_sums(assignments["size"].to_numpy(), bounds), SLICE_BYTES // 4
        ):
            yield assignments[bounds[chunk.start] : bounds[chunk.stop]]
        pending = assignments[bounds[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _generate_candidate_pairs(
    tiles: pa.Table, family: HashFamily
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs in row order, skipping those that collide in an earlier hash table."""
    bounds = _tile_bounds(tiles)
    sides = tiles["side"].to_numpy()
    tables = tiles["table"].to_numpy()
    rows = np.arange(len(tiles))
    ends = np.repeat(bounds[1:], np.diff(bounds))
    right_counts = np.repeat(group_sums(sides == _RIGHT, bounds), np.diff(bounds))
    pair_counts = np.select(
        [sides == _ALONE, sides == _LEFT], [ends - rows - 1, right_counts]
    )

    signatures = text_bytes(tiles["signature"])[0].reshape(len(tiles), -1)
    keys = np.zeros((family.tables, len(tiles), 8), np.uint8)
    keys[..., : family.key_bytes] = signatures.reshape(
        len(tiles), family.tables, -1
    ).swapaxes(0, 1)
    for chunk in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(ends[chunk] - pair_counts[chunk], pair_counts[chunk])
        for table_idx, key in enumerate(
            keys.view(np.uint64)[: tables[chunk].max(), :, 0]
        ):
            is_new = (key[left] != key[right]) | (tables[left] <= table_idx)
            left, right = left[is_new], right[is_new]
        is_candidate = family.plausible(signatures, left, right)
        if is_candidate.any():
            yield left[is_candidate], right[is_candidate]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's components using union-find with root hooking and pointer jumping."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
