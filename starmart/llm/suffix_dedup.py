"""Exact substring deduplication across documents, using a sharded suffix array.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is a substring selected from the
window's content alone (a mod-minimizer; Groot Koerkamp and Pibiri, 2024), so equal windows have
equal anchors and can be partitioned by anchor and sorted independently. Adjacent windows usually
share an anchor and are shuffled as one *segment*. Documents are hash-partitioned into blocks,
which exchange data with the shards in two rounds:

1. Blocks emit their anchor hashes, and shards return those that occur in multiple documents. Other
   windows can't be duplicates, so most text is never sent to a shard.
2. Blocks emit the segments of those anchors. Each shard sorts their suffixes by bucket-pointer
   refinement, and returns the windows whose bucket contains an earlier document.

Hashes are only used for routing; matches are determined by comparing bytes. Each block deduplicates
its anchors and segments before the shuffle. To avoid skew, the windows of a hot anchor are
partitioned by their full content instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    slice_by_size,
    byte_ngrams,
    group_sums,
    hash_slices,
    isin_sorted,
    list_array,
    list_sizes,
    list_values,
    mix_hash,
    group_indices,
    concat_ranges,
    run_bounds,
    text_bytes,
)
from starmart.llm.frames import MAX_RANK
from starmart.llm.suffix_array import SuffixBuckets
from starmart.session import get_shuffle_partitions

BLOCK_BYTES = 4 * 1024 * 1024
_BLOCKS_PER_ANCHOR_SHARD = 8
# A single anchor occurring once per this many bytes of a block would double its shard's load.
_HOT_KEY_BYTES = 64
# Anchors are selected in chunks so that a position fits in 16 bits, packed with a 16-bit hash.
_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_ANCHORS_SCHEMA = (
    "shard int, origin int, key array<int>, uses array<int>, several array<boolean>"
)
_SHARED_ANCHORS_SCHEMA = "shard int, origin int, key array<int>, crowded array<boolean>"
# Runs of windows in a block. A run with `twin` set copies its duplicate flags from the identical
# run at that offset; in any other run, every window is a duplicate.
_RUNS_SCHEMA = "origin int, start array<bigint>, windows array<int>, twin array<bigint>"
_SEGMENTS_SCHEMA = f"{_RUNS_SCHEMA}, shard int, rank array<bigint>, text binary"
_RESULT_SCHEMA = (
    "doc_id bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, the ``kept`` bytes and the maximal ``removed`` byte ranges for each row.
    Matches are computed on the original input and never span documents. A removed range may split
    a UTF-8 character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Long documents
    are not split, so memory use is proportional to their size. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 2 <= length <= _CHUNK_SIZE:
        raise ValueError(f"length must be between 2 and {_CHUNK_SIZE}")
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.col(text_column).cast("binary").alias("text"),
    )
    total_bytes = (
        texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 16)).first()[0] or 0
    )
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_blocks = max(num_partitions, math.ceil(total_bytes / block_bytes))
    job = _SuffixDedupJob(
        length,
        anchor_shards=max(num_partitions, num_blocks // _BLOCKS_PER_ANCHOR_SHARD),
        suffix_shards=2 * num_blocks,
        crowd=max(total_bytes // num_blocks // _HOT_KEY_BYTES, _HOT_KEY_BYTES),
    )

    def group_by_block():
        """Group texts by block. All three calls share a plan, so Spark reuses the shuffle."""
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).cast("int")
        return (
            texts.toDF("doc_id", "text").withColumn("block", block_id).groupBy("block")
        )

    anchors = group_by_block().applyInArrow(
        lambda block: job.list_anchors(block), _ANCHORS_SCHEMA
    )
    shared_anchors = anchors.groupBy("shard").applyInArrow(
        lambda shard: job.find_shared(shard), _SHARED_ANCHORS_SCHEMA
    )
    segments = (
        group_by_block()
        .cogroup(shared_anchors.groupBy("origin"))
        .applyInArrow(
            lambda block, shared: job.list_segments(block, shared), _SEGMENTS_SCHEMA
        )
    )
    duplicate_runs = segments.groupBy("shard").applyInArrow(
        lambda shard: job.find_repeats(shard), _RUNS_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(duplicate_runs.groupBy("origin"))
        .applyInArrow(lambda block, runs: job.cut(block, runs), _RESULT_SCHEMA)
    )


class _Block:
    """The texts of one block, concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.bounds = text_bytes(self.rows["text"])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def rank_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.rows["doc_id"]
            .fill_null(MAX_RANK)
            .to_numpy()[self.document_at(positions)]
        )

    def messages(self, shards: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Build one row per run of equal ``shards``, with its slice of each column as a list."""
        bounds = run_bounds(shards)
        return pa.table(
            {
                "shard": shards[bounds[:-1]].astype(np.int32),
                "origin": np.full(len(bounds) - 1, self.number, np.int32),
                **{
                    name: list_array(values, bounds) for name, values in columns.items()
                },
            }
        )


def _anchor_offsets(data: np.ndarray, modulus: int) -> np.ndarray:
    """Return the offset of each window's minimum-hash byte 4-gram, modulo ``modulus``."""
    num_candidates = 2 * modulus
    ngrams = byte_ngrams(
        np.concatenate([data, np.zeros(num_candidates, np.uint8)]), "<u4"
    )
    positions = np.arange(_CHUNK_SIZE + num_candidates, dtype=np.uint32)
    offsets = np.empty(len(data), np.uint16)
    for start in range(0, len(data), _CHUNK_SIZE):
        count = min(_CHUNK_SIZE, len(data) - start)
        minima = ngrams[
            start : start + count + num_candidates - 1
        ] * _HASH_MULTIPLIER & np.uint32(0xFFFF0000)
        minima |= positions[: len(minima)]
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        min_offsets = (minima - positions[:count]).astype(np.uint16)
        offsets[start : start + count] = np.minimum(
            min_offsets, min_offsets - np.uint16(modulus)
        )
    return offsets


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the sorted, disjoint ranges."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


@dataclass(frozen=True)
class _SuffixDedupJob:
    """The five deduplication stages, each applied to a single block or shard."""

    length: int
    anchor_shards: int
    suffix_shards: int
    crowd: int

    def _segments(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start, window count and anchor key (shard in the high 32 bits)."""
        modulus = max(1, (self.length - 3) // 2)
        offsets = _anchor_offsets(block.data, modulus)
        doc_starts = block.bounds[:-1]
        doc_ends = block.bounds[1:]
        is_valid = _coverage_mask(
            len(offsets), doc_starts, np.maximum(doc_starts, doc_ends - self.length + 1)
        )
        same_anchor = np.zeros(len(offsets) + 1, bool)
        same_anchor[1:-1] = (
            is_valid[1:] & is_valid[:-1] & (offsets[1:] + 1 == offsets[:-1])
        )
        starts = np.flatnonzero(is_valid & ~same_anchor[:-1])
        window_counts = (
            np.flatnonzero(is_valid & ~same_anchor[1:]) + 1 - starts
        ).astype(np.int32)
        sizes = np.full(len(starts), self.length - modulus + 1)
        hashes = hash_slices(block.data, starts + offsets[starts], sizes).view(np.int64)
        return (
            starts,
            window_counts,
            (hashes >> 32) % self.anchor_shards << 32 | hashes & 0xFFFFFFFF,
        )

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        starts, _, keys = self._segments(block)
        order = np.argsort(keys)
        keys = keys[order]
        ranks = block.rank_at(starts)[order]
        bounds = run_bounds(keys)
        run_starts = bounds[:-1]
        return block.messages(
            keys[run_starts] >> 32,
            key=keys[run_starts].astype(np.int32),
            uses=np.diff(bounds).astype(np.int32),
            several=group_sums(
                ranks != np.repeat(ranks[run_starts], np.diff(bounds)), bounds
            )
            > 0,
        )

    def find_shared(self, anchors: pa.Table) -> pa.Table:
        keys = list_values(anchors["key"])
        _, anchor_ids, block_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_shared = (block_counts > 1)[anchor_ids] | list_values(anchors["several"])
        is_hot = np.bincount(anchor_ids, list_values(anchors["uses"])) > self.crowd
        bounds = sizes_to_bounds(
            group_sums(is_shared, sizes_to_bounds(list_sizes(anchors["key"])))
        )
        return (
            anchors.select(["shard", "origin"])
            .append_column("key", list_array(keys[is_shared], bounds))
            .append_column("crowded", list_array(is_hot[anchor_ids[is_shared]], bounds))
            .filter(np.diff(bounds) > 0)
        )

    def list_segments(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        block = _Block(rows)
        starts, window_counts, keys = self._segments(block)
        shards = np.repeat(
            shared_anchors["shard"].to_numpy().astype(np.int64),
            list_sizes(shared_anchors["key"]),
        )
        shared_keys = shards << 32 | list_values(shared_anchors["key"]).astype(
            np.uint32
        )
        is_hot = list_values(shared_anchors["crowded"]).astype(bool)

        has_cold_key = isin_sorted(keys, np.sort(shared_keys[~is_hot]))
        has_hot_key = isin_sorted(keys, np.sort(shared_keys[is_hot]))
        hot_starts = concat_ranges(starts[has_hot_key], window_counts[has_hot_key])
        starts = np.concatenate([starts[has_cold_key], hot_starts])
        window_counts = np.concatenate(
            [window_counts[has_cold_key], np.ones(len(hot_starts), np.int32)]
        )
        keys = np.concatenate([keys[has_cold_key], np.full(len(hot_starts), -1)])
        batches = list(slice_by_size(window_counts + self.length, 2 * BLOCK_BYTES)) or [
            slice(0)
        ]
        tables = (
            self._offer(block, starts[batch], window_counts[batch], keys[batch])
            for batch in batches
        )
        return pa.concat_tables(tables)

    def _offer(
        self,
        block: _Block,
        starts: np.ndarray,
        window_counts: np.ndarray,
        keys: np.ndarray,
    ) -> pa.Table:
        """Emit each segment's first occurrence for sorting, and only metadata for its copies.

        Segments without an anchor key are partitioned by a hash of their full content.
        """
        sizes = window_counts + self.length - 1
        ranks = block.rank_at(starts)
        texts = binary_array(
            block.data[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)
        )
        content_ids = texts.dictionary_encode().indices.to_numpy()
        min_starts = np.full(len(starts), MAX_RANK)
        np.minimum.at(min_starts, content_ids, starts)
        canonical_starts = min_starts[content_ids]
        is_duplicate = block.rank_at(canonical_starts) < ranks
        is_tied_copy = ~is_duplicate & (canonical_starts != starts)

        unique_idx = np.flatnonzero(canonical_starts == starts)
        hashes = mix_hash(keys[unique_idx].view(np.uint64))
        is_unkeyed = keys[unique_idx] < 0
        hashes[is_unkeyed] = hash_slices(
            block.data, starts[unique_idx[is_unkeyed]], sizes[unique_idx[is_unkeyed]]
        )
        shards = hashes % np.uint64(self.suffix_shards)
        unique_idx = unique_idx[np.argsort(shards)]
        shards = np.sort(shards)
        data, bounds = text_bytes(texts.take(unique_idx))
        unique_segments = block.messages(
            shards,
            start=starts[unique_idx],
            windows=window_counts[unique_idx],
            rank=ranks[unique_idx],
        )

        origins = np.full(len(starts), block.number)
        tables = [
            block.messages(
                origins[is_duplicate],
                start=starts[is_duplicate],
                windows=window_counts[is_duplicate],
            ),
            block.messages(
                origins[is_tied_copy],
                start=starts[is_tied_copy],
                windows=window_counts[is_tied_copy],
                twin=canonical_starts[is_tied_copy],
            ),
            unique_segments.append_column(
                "text", binary_array(data, bounds[run_bounds(shards)])
            ),
        ]
        return pa.concat_tables(tables, promote_options="default")

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        passthrough = messages.filter(messages["text"].is_null()).select(
            ["origin", "start", "windows", "twin"]
        )
        messages = messages.filter(messages["text"].is_valid())
        starts, window_counts, ranks = (
            list_values(messages[name]) for name in ("start", "windows", "rank")
        )
        segments = binary_array(
            text_bytes(messages["text"])[0],
            sizes_to_bounds(window_counts + self.length - 1),
        )
        encoded = segments.dictionary_encode()
        data, bounds = text_bytes(encoded.dictionary)
        content_ids = encoded.indices.to_numpy()
        min_ranks = np.full(len(bounds) - 1, MAX_RANK)
        np.minimum.at(min_ranks, content_ids, ranks)

        buckets = SuffixBuckets(data, bounds, self.length)
        bucket_min_ranks = buckets.bucket_minimum(np.repeat(min_ranks, np.diff(bounds)))
        segment_ids = group_indices(window_counts)
        is_duplicate = (
            bucket_min_ranks[concat_ranges(bounds[content_ids], window_counts)]
            < ranks[segment_ids]
        )

        runs = run_bounds(segment_ids, is_duplicate)
        run_starts = runs[:-1][is_duplicate[runs[:-1]]]
        run_sizes = np.diff(runs)[is_duplicate[runs[:-1]]]
        window_bounds = sizes_to_bounds(window_counts)
        row_bounds = np.searchsorted(
            run_starts, window_bounds[sizes_to_bounds(list_sizes(messages["start"]))]
        )
        columns = {
            "origin": messages["origin"],
            "start": list_array(
                (starts - window_bounds[:-1])[segment_ids[run_starts]] + run_starts,
                row_bounds,
            ),
            "windows": list_array(run_sizes.astype(np.int32), row_bounds),
        }
        duplicate_runs = pa.table(columns).filter(np.diff(row_bounds) > 0)
        return pa.concat_tables(
            [passthrough, duplicate_runs], promote_options="default"
        )

    def cut(self, rows: pa.Table, runs: pa.Table) -> pa.Table:
        def expand_runs(table: pa.Table, column: str) -> np.ndarray:
            return concat_ranges(
                list_values(table[column]), list_values(table["windows"])
            )

        block = _Block(rows)
        is_duplicate = np.zeros(len(block.data), bool)
        is_duplicate[expand_runs(runs.filter(runs["twin"].is_null()), "start")] = True
        tied_copies = runs.filter(runs["twin"].is_valid())
        is_duplicate[expand_runs(tied_copies, "start")] = is_duplicate[
            expand_runs(tied_copies, "twin")
        ]

        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + self.length - 1
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            np.diff(block.document_at(starts)) > 0
        )
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]

        range_bounds = np.searchsorted(starts, block.bounds)
        kept_bytes = block.data[~_coverage_mask(len(block.data), starts, ends)]
        doc_starts = block.bounds[block.document_at(starts)]
        removed_ranges = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "kept": binary_array(
                    kept_bytes,
                    block.bounds - sizes_to_bounds(ends - starts)[range_bounds],
                ),
                "removed": list_array(removed_ranges, range_bounds),
            }
        )
