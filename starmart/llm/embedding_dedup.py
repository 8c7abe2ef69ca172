"""Find near-duplicate vectors using random-hyperplane LSH (Charikar, 2002) and exact cosine."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    slice_by_size,
    list_sizes,
    list_values,
    concat_ranges,
)
from starmart.llm.frames import content_digest, rank_of
from starmart.llm.similarity import SLICE_ROWS, PairPredicate, link_similar

_MIN_BITS, _SPARE_BITS = 8, 2
# Skip verification if a pair's Hamming distance is more than this many standard deviations above
# the distance expected at the threshold.
_DEVIATIONS = 7
_VALUES_PER_BATCH = 1 << 19


class CosineSimilarity:
    """Cosine LSH with ``bits`` hyperplane sign bits per hash table.

    Uses enough tables for a pair exactly at ``threshold`` to collide in at least one with
    probability ``recall``. More similar pairs collide with higher probability.
    """

    def __init__(self, threshold: float, recall: float, bits: int, seed: int = 0):
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        flip_prob = math.acos(threshold) / math.pi
        self.threshold = threshold
        self.bits = bits
        self.seed = seed
        self.key_bytes = math.ceil(bits / 8)
        self.tables = math.ceil(
            math.log1p(-recall) / math.log1p(-((1 - flip_prob) ** bits))
        )
        mean_flips = self.tables * bits * flip_prob
        self.max_flips = mean_flips + _DEVIATIONS * (
            math.sqrt(mean_flips * (1 - flip_prob)) + 1
        )

    def sign(self, values: pa.Array) -> pa.Array:
        components, bounds, is_valid = _scale_vectors(values)
        sizes = np.diff(bounds)
        n_planes = self.tables * self.bits
        keys = np.zeros((len(values), self.tables, self.key_bytes), np.uint8)
        for size in np.unique(sizes[is_valid]):
            normals = np.random.default_rng([self.seed, size]).standard_normal(
                (size, n_planes)
            )
            rows = np.flatnonzero(is_valid & (sizes == size))
            for batch in slice_by_size(sizes[rows] + n_planes, _VALUES_PER_BATCH):
                signs = (
                    components[bounds[rows[batch], None] + np.arange(size)] @ normals
                    > 0
                )
                keys[rows[batch]] = np.packbits(
                    signs.reshape(-1, self.tables, self.bits), axis=2
                )
        key_bounds = np.arange(len(values) + 1) * self.tables * self.key_bytes
        return pc.if_else(is_valid, binary_array(keys.ravel(), key_bounds), None)

    def plausible(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        packed = np.pad(signatures, [(0, 0), (0, -signatures.shape[1] % 8)]).view(
            np.uint64
        )
        distances = np.empty(len(left), np.int64)
        for batch in slice_by_size(
            np.full(len(left), packed.shape[1]), _VALUES_PER_BATCH
        ):
            distances[batch] = np.bitwise_count(
                packed[left[batch]] ^ packed[right[batch]]
            ).sum(axis=1)
        return distances <= self.max_flips

    def verifier(self, values: pa.Array) -> PairPredicate:
        components, bounds, _ = _scale_vectors(values)
        squared_norms = np.add.reduceat(components**2, bounds[:-1])
        return partial(
            self._reach_threshold, components, bounds, np.diff(bounds), squared_norms
        )

    def _reach_threshold(
        self, components, bounds, sizes, squared_norms, left, right
    ) -> np.ndarray:
        dot_products = np.empty(len(left))
        min_sizes = np.minimum(sizes[left], sizes[right])
        for batch in slice_by_size(min_sizes, _VALUES_PER_BATCH):
            a, b = (
                components[concat_ranges(bounds[rows[batch]], min_sizes[batch])]
                for rows in (left, right)
            )
            dot_products[batch] = np.add.reduceat(
                a * b, sizes_to_bounds(min_sizes[batch])[:-1]
            )
        cosines = dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
        return (sizes[left] == sizes[right]) & (cosines >= self.threshold)


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened, scaled components, vector bounds, and a mask of finite, nonzero vectors.

    Each vector is scaled by a power of two, which is exact and keeps its squared norm from
    overflowing or underflowing.
    """
    components = list_values(vectors).astype(np.float64)
    sizes = list_sizes(vectors)
    bounds = sizes_to_bounds(sizes)
    max_abs = np.zeros(len(sizes))
    max_abs[sizes > 0] = np.maximum.reduceat(np.abs(components), bounds[:-1][sizes > 0])
    exponents = np.repeat(np.frexp(max_abs)[1], sizes)
    return (
        np.ldexp(components, -exponents),
        bounds,
        np.isfinite(max_abs) & (max_abs > 0),
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    For every input row, returns ``vec_id``, ``n_links`` (the number of other rows directly linked),
    ``component_id`` (the minimum id in its connected component) and ``kept``, which marks the first
    row of each component. There are no false positives, and each true link is found with
    probability at least ``recall`` at any scale: hash keys lengthen with the row count to keep
    buckets small, and hash tables are added to compensate.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked.
    Vectors of different lengths don't link to each other. Duplicate rows link to each other and get
    the same ``kept`` value. Null ids sort last. Other columns are ignored, and empty input produces
    empty output.
    """
    bits = max(_MIN_BITS, vectors.count().bit_length() + _SPARE_BITS)
    vec_id = F.col(id_column)
    vector = F.col(vector_column)
    items = vectors.select(
        vec_id.cast("bigint").alias("id"),
        rank_of(vec_id).alias("rank"),
        # Hashing skips null elements, so include the length to account for them.
        content_digest(F.struct(vector, F.size(vector))).alias("digest"),
        vector.alias("value"),
        (8 * F.size(vector)).alias("size"),
    )
    linked = link_similar(items, CosineSimilarity(threshold, recall, bits), slice_rows)
    return linked.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "leads AS kept"
    )
