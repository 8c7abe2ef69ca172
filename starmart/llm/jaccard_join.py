"""Self-join texts on the Jaccard similarity of their word shingles.

Candidates come from MinHash bands and are pruned as in Satuluri and Parthasarathy, "Bayesian
locality sensitive hashing for fast similarity search" (2012): hashes are compared incrementally,
and a pair is dropped once its posterior probability of reaching the threshold falls below a
tolerance. The remaining pairs are verified by comparing their shingle sets exactly.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    slice_by_size,
    hash_runs,
    mix_hash,
    combine_hashes,
    group_indices,
    concat_ranges,
    is_duplicate,
    slice_by_text_bytes,
)
from starmart.llm.frames import ROW_KEY, with_row_key
from starmart.llm.similarity import SLICE_ROWS, PairPredicate, link_similar
from starmart.llm.words import split_on_whitespace

_HASHES_PER_STEP = 32
# Only one byte of each MinHash value is stored, so distinct values collide with this probability.
_RANDOM_MATCH_RATE = 1 / 256
_COLUMNS_PER_BATCH = 1 << 13
_WORDS_PER_BATCH = 1 << 17


class ShingleSimilarity:
    """MinHash LSH over word shingles, with a Jaccard threshold and a false-negative tolerance.

    A shingle is ``words`` consecutive lowercased words, split on whitespace and compared by a
    64-bit hash. Uses the widest bands for which a pair exactly at ``threshold`` misses every band
    with probability at most ``tolerance``.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        words: int = 5,
        tolerance: float = 1e-5,
        n_hashes: int = 240,
    ):
        band_widths = [
            w for w in range(1, 9) if (1 - threshold**w) ** (n_hashes // w) <= tolerance
        ]
        if not (0 < threshold <= 1 and band_widths):
            raise ValueError(
                f"{n_hashes} hashes cannot find a similarity of {threshold} so surely"
            )
        self.threshold, self.words = threshold, words
        self.key_bytes = max(band_widths)
        self.tables = n_hashes // max(band_widths)
        n_hashes = self.key_bytes * self.tables
        self.multipliers = (
            mix_hash(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        match_rate = threshold + (1 - threshold) * _RANDOM_MATCH_RATE
        self.min_matches = {
            n_compared: next(
                m
                for m in range(n_compared + 1)
                if posterior(m, n_compared, match_rate) >= tolerance
            )
            for n_compared in [
                *range(_HASHES_PER_STEP, n_hashes, _HASHES_PER_STEP),
                n_hashes,
            ]
            if threshold < 1
        }

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and the count per text. A short text forms a single shingle."""
        words = split_on_whitespace(pc.utf8_lower(texts))
        lengths = np.diff(words.bounds)
        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        padded = np.pad(words.hashes, (0, self.words))
        hashes = words.hashes
        for offset in range(1, self.words):
            hashes = mix_hash(hashes) + padded[offset : offset + len(hashes)]
        is_short = (0 < lengths) & (lengths < self.words)
        starts = words.bounds[:-1]
        hashes[starts[is_short]] = hash_runs(
            words.hashes, starts[is_short], lengths[is_short]
        )
        return hashes[concat_ranges(starts, counts)], counts

    def sign(self, values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._min_hashes(values[batch]) for batch in slice_by_text_bytes(values)]
        )

    def _min_hashes(self, texts: pa.Array) -> pa.Array:
        shingles, counts = self.shingles(texts)
        shingles, starts = (
            shingles.astype(np.uint32),
            sizes_to_bounds(counts)[:-1][counts > 0],
        )
        minima = np.stack(
            [np.minimum.reduceat(shingles * m, starts) for m in self.multipliers], 1
        )
        signatures = mix_hash(minima.ravel().astype(np.uint64)).astype(np.uint8)
        bounds = sizes_to_bounds(counts > 0) * len(self.multipliers)
        return pc.if_else(counts > 0, binary_array(signatures, bounds), None)

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        candidates = np.arange(len(left))
        n_matches = 0
        start = 0
        for end, min_matches in self.min_matches.items():
            chunk = np.ascontiguousarray(signatures[:, start:end])
            is_match = chunk.take(left[candidates], axis=0) == chunk.take(
                right[candidates], axis=0
            )
            n_matches = n_matches + is_match.sum(axis=1, dtype=np.int32)
            start = end
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        is_candidate = np.zeros(len(left), bool)
        is_candidate[candidates] = True
        return is_candidate

    def verifier(self, values: pa.Array) -> PairPredicate:
        shingles, counts = self.shingles(values)
        text_idx = group_indices(counts)
        is_first = ~is_duplicate(combine_hashes(shingles, text_idx))
        sizes = np.bincount(text_idx[is_first], minlength=len(counts))
        return partial(
            self._reach_threshold, shingles[is_first], sizes_to_bounds(sizes), sizes
        )

    def _reach_threshold(self, shingles, bounds, sizes, left, right) -> np.ndarray:
        text_idx, inverse = np.unique(
            np.concatenate([left, right]), return_inverse=True
        )
        members = shingles[concat_ranges(bounds[text_idx], sizes[text_idx])]
        n_shared = _intersection_sizes(
            members, sizes[text_idx], *inverse.reshape(2, -1)
        )
        return n_shared / (sizes[left] + sizes[right] - n_shared) >= self.threshold


def posterior(n_matches: int, n_compared: int, rate: float) -> float:
    """Return the posterior probability that the hash match rate is at least ``rate``.

    Under a uniform prior this is the upper tail of Beta(matches + 1, misses + 1), which equals a
    binomial sum.
    """
    n = n_compared + 1
    return sum(
        math.comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n_matches + 1)
    )


def _intersection_sizes(
    members: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size using bitmaps of the members found in multiple sets."""
    _, inverse, counts = np.unique(members, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    rows = group_indices(sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    n_shared = np.zeros(len(left), np.int64)
    n_columns = np.count_nonzero(counts > 1)
    for start in range(0, n_columns, _COLUMNS_PER_BATCH):
        bitmap_words = math.ceil(min(_COLUMNS_PER_BATCH, n_columns - start) / 64)
        in_range = (start <= columns) & (columns < start + _COLUMNS_PER_BATCH)
        membership = np.zeros((len(sizes), 64 * bitmap_words), bool)
        membership[rows[in_range], columns[in_range] - start] = True
        bitmaps = np.packbits(membership, axis=1).view(np.uint64)
        for batch in slice_by_size(np.full(len(left), bitmap_words), _WORDS_PER_BATCH):
            intersection = bitmaps.take(left[batch], axis=0) & bitmaps.take(
                right[batch], axis=0
            )
            n_shared[batch] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return n_shared


def _link_near_duplicates(
    keyed_docs: DataFrame, similarity: ShingleSimilarity | None, slice_rows: int
) -> DataFrame:
    items = keyed_docs.select(
        F.col("doc_id").alias("id"),
        *ROW_KEY,
        F.col("text").alias("value"),
        F.octet_length("text").alias("size"),
    )
    return link_similar(items, similarity or ShingleSimilarity(), slice_rows)


def near_duplicate_classes(
    docs: DataFrame,
    similarity: ShingleSimilarity | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Cluster near-duplicate texts by ``similarity`` (default: Jaccard 0.8 on five-word shingles).

    For every input row, returns ``doc_id``, ``class_id`` (the minimum id in its connected
    component), ``n_links`` (the number of other rows directly linked) and ``kept``, which marks the
    first row of each component.

    Null texts and texts without words are never linked. Texts shorter than a shingle link to texts
    with the same words, and long texts are compared in full. Duplicate rows link to each other and
    get the same ``kept`` value; ties between different texts with the same id are broken by digest.
    Null ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    linked = _link_near_duplicates(
        with_row_key(docs, id_column, text_column), similarity, slice_rows
    )
    return linked.selectExpr("id AS doc_id", "class_id", "n_links", "leads AS kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the first row of each ``near_duplicate_classes`` cluster, with all its columns."""
    keyed_docs = with_row_key(docs, id_column, text_column)
    canonical_keys = (
        _link_near_duplicates(keyed_docs, similarity, SLICE_ROWS)
        .filter("leads")
        .select(*ROW_KEY)
    )
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        keyed_docs.join(canonical_keys, ROW_KEY, "semi")
        .withColumn("place", F.row_number().over(dedup_window))
        .filter(F.col("place") == 1)
        .select("row.*")
    )
