"""Depth-limited suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array
construction" (2007). All buckets at one recursion level are refined together with array
operations, so the next level sees fully updated pointers and can double the prefix length.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.arrays import byte_ngrams, run_bounds

GRAM_BYTES = 8


class SuffixBuckets:
    """The suffixes of several texts, sorted into buckets by their first ``depth`` bytes.

    ``suffixes`` is the suffix array. For each position in ``data``, ``pointers`` holds the start
    index of its bucket and ``room`` the number of bytes remaining in its text. Two suffixes of at
    least ``depth`` bytes share a pointer if and only if their first ``depth`` bytes are equal.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, depth: int):
        ngram_len = min(GRAM_BYTES, depth)
        self.depth = depth
        self.room = (
            np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
        ).astype(np.int32)
        self.suffixes = np.flatnonzero(self.room >= ngram_len).astype(np.int32)
        self.pointers = np.full(len(data), -1, np.int32)
        ngrams = byte_ngrams(data, ">u8")[self.suffixes] >> np.uint64(
            8 * (GRAM_BYTES - ngram_len)
        )
        self._refine(
            self._split(np.arange(len(ngrams), dtype=np.int32), ngrams), ngram_len
        )

    def _split(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes in ``slots`` into one bucket per key and return the slots still tied."""
        order = np.argsort(keys)
        members = self.suffixes[slots[order]]
        bucket_bounds = run_bounds(keys[order])
        sizes = np.diff(bucket_bounds)
        self.suffixes[slots] = members
        self.pointers[members] = np.repeat(slots[bucket_bounds[:-1]], sizes)
        return slots[np.repeat(sizes > 1, sizes)]

    def _refine(self, slots: np.ndarray, prefix_len: int) -> None:
        """Split buckets sharing a ``prefix_len``-byte prefix by the pointers at a later offset."""
        if prefix_len >= self.depth or not len(slots):
            return
        offset = min(prefix_len, self.depth - prefix_len)
        members = self.suffixes[slots]
        secondary_keys = self.pointers.take(members + offset, mode="clip") + 1
        secondary_keys[self.room[members] < prefix_len + offset] = 0
        tied = self._split(
            slots, self.pointers[members].astype(np.int64) << 32 | secondary_keys
        )
        self._refine(
            tied[self.room[self.suffixes[tied]] >= prefix_len + offset],
            prefix_len + offset,
        )

    def bucket_minimum(self, values: np.ndarray) -> np.ndarray:
        """Return a copy of ``values`` with each full-depth suffix set to its bucket's minimum."""
        full_suffixes = self.suffixes[self.room[self.suffixes] >= self.depth]
        bucket_bounds = run_bounds(self.pointers[full_suffixes])
        minima = values.copy()
        minima[full_suffixes] = np.repeat(
            np.minimum.reduceat(values[full_suffixes], bucket_bounds[:-1]),
            np.diff(bucket_bounds),
        )
        return minima
