"""Latent semantic analysis: a distributed randomised SVD of the passage TF-IDF matrix.

Feature hashing maps words to a fixed number of terms, so everything collected or broadcast has a
fixed size. The SVD is the Nyström form of randomised subspace iteration (Halko, Martinsson and
Tropp, "Finding structure with randomness", 2011), which only needs products of ``A.T @ A`` with a
thin matrix. Each product takes one pass over the texts; the matrix A is never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.llm.arrays import (
    sizes_to_bounds,
    group_indices,
    concat_ranges,
    run_bounds,
    text_bytes,
    slice_by_text_bytes,
)
from starmart.llm.words import Words, extract_normalized_words
from starmart.session import get_shuffle_partitions

NUM_TERMS = 1 << 14
PASSAGE_WORDS = 32
# Term 0 is reserved and has zero weight. It pads short passages and replaces duplicate terms.
_PADDING_TERM = 0
_OVERSAMPLING = 8
_SUM_PARTS, _FAN_IN = 64, 64
_GRAM_CHUNK_BYTES = 2 * 1024 * 1024
_ROWS_PER_BATCH = 1024


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a non-zero term index."""
    return np.maximum(word_hashes.astype(np.uint16) % NUM_TERMS, 1)


class Passages:
    """Sliding windows of ``width`` words that start every ``stride`` words and cover the texts.

    For each passage, ``terms`` holds a row of its distinct terms, ``firsts`` the index of its first
    word and ``text`` the index of its source text.
    """

    def __init__(
        self, words: Words, width: int = PASSAGE_WORDS, stride: int = PASSAGE_WORDS
    ):
        self.words = words.hashes
        self.word_bounds = words.bounds
        self.width = width
        lengths = np.diff(words.bounds)
        last_starts = np.maximum(lengths - width, 0)
        counts = -(-last_starts // stride) + (lengths > 0)
        self.text = text_idx = group_indices(counts)
        self.firsts = words.bounds[text_idx] + np.minimum(
            concat_ranges(0, counts) * stride, last_starts[text_idx]
        )
        self.sizes = np.minimum(lengths[text_idx], width)

        terms = hashes_to_terms(words.hashes)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(terms, (0, width)), width
        )
        in_text = np.arange(width) < self.sizes[:, None]
        self.terms = np.sort(windows[self.firsts] * in_text)
        self.terms[:, 1:] *= self.terms[:, 1:] != self.terms[:, :-1]

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector, using binary term frequencies."""
        return np.sqrt((idf**2).take(self.terms).sum(axis=1))


class LatentSpace(NamedTuple):
    """IDF weights, right singular vectors (one row per term) and singular values."""

    idf: np.ndarray
    axes: np.ndarray
    singular_values: np.ndarray

    def term_vectors(self) -> np.ndarray:
        """Return each term's contribution to the latent vector of a passage."""
        return self.idf[:, None] * self.axes


def sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``."""
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    ones = np.ones(indices.shape[1], matrix.dtype)
    step = max(1, _ROWS_PER_BATCH // indices.shape[1])
    for start in range(0, len(indices), step):
        selected = matrix.take(indices[start : start + step].T, axis=0)
        np.dot(
            ones,
            selected.reshape(len(ones), -1),
            out=sums[start : start + step].reshape(-1),
        )
    return sums


def _add_by_term(totals: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
    """Add each passage's vector to the totals of its terms, reducing in groups of eight."""
    order = np.argsort(terms.ravel(), kind="stable")[
        np.count_nonzero(terms == _PADDING_TERM) :
    ]
    term_ids = terms.ravel()[order]
    vector_idx = order // terms.shape[1]
    while len(term_ids):
        bounds = run_bounds(term_ids)
        sizes = np.diff(bounds)
        num_groups = -(-sizes // 8)
        padded = np.full(8 * num_groups.sum(), len(vectors))
        padded[concat_ranges(8 * sizes_to_bounds(num_groups)[:-1], sizes)] = vector_idx
        vectors = sum_rows(np.pad(vectors, [(0, 1), (0, 0)]), padded.reshape(-1, 8))
        term_ids = np.repeat(term_ids[bounds[:-1]], num_groups)
        done = np.repeat(num_groups == 1, num_groups)
        totals[term_ids[done]] += vectors[done]
        term_ids = term_ids[~done]
        vector_idx = np.flatnonzero(~done)


def _tree_aggregate(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, Passages], None],
    shape: Sequence[int],
    dtype: type,
) -> np.ndarray:
    """Accumulate passages into one array per partition, then tree-reduce the arrays in parts.

    The accumulator size is independent of the partition size, so partitions are coalesced first.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, dtype)
        for batch in batches:
            for chunk in slice_by_text_bytes(batch["text"], _GRAM_CHUNK_BYTES):
                accumulate(
                    totals, Passages(extract_normalized_words(batch["text"][chunk]))
                )
        if totals.any():
            parts = [part.tobytes() for part in totals.reshape(_SUM_PARTS, -1)]
            part_ids = TaskContext.get().partitionId() * _SUM_PARTS + np.arange(
                _SUM_PARTS
            )
            yield pa.record_batch({"part": part_ids, "values": parts})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            values = text_bytes(batch["values"])[0].view(dtype).reshape(len(batch), -1)
            for part_id, row in zip(batch["part"].to_pylist(), values):
                sums[part_id] = sums.get(part_id, 0) + row.astype(np.float64)
        for part_id, row in sums.items():
            yield pa.record_batch(
                {"part": [part_id], "values": [row.astype(dtype).tobytes()]}
            )

    spark = texts.sparkSession
    schema = "part long, values binary"
    num_arrays = max(
        2 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 4
    )
    sums = (
        texts.select("text")
        .coalesce(num_arrays)
        .mapInArrow(aggregate_partition, schema)
    )
    while num_arrays > 1:
        num_arrays = math.ceil(num_arrays / _FAN_IN)
        rekeyed = sums.withColumn("part", sums["part"] % (num_arrays * _SUM_PARTS))
        sums = rekeyed.repartition("part").mapInArrow(merge_partial_sums, schema)
    totals = np.zeros(shape, dtype)
    for part_id, values in sums.collect():
        totals.reshape(_SUM_PARTS, -1)[part_id] = np.frombuffer(values, dtype)
    return totals


def _count_passage_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the passages containing each term. The padding index holds the total passage count."""

    def accumulate(totals: np.ndarray, passages: Passages) -> None:
        counts = np.bincount(passages.terms.ravel(), minlength=NUM_TERMS)
        counts[_PADDING_TERM] = len(passages.terms)
        totals += counts

    return _tree_aggregate(texts, accumulate, [NUM_TERMS], np.int64)


def _gram_product(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where A has one L2-normalised TF-IDF row per passage."""
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(idf[:, None] * basis)

    def accumulate(totals: np.ndarray, passages: Passages) -> None:
        projected = (
            sum_rows(broadcast_basis.value, passages.terms)
            / passages.norms(idf)[:, None] ** 2
        )
        _add_by_term(totals, passages.terms, projected)

    product = idf[:, None] * _tree_aggregate(texts, accumulate, basis.shape, np.float32)
    broadcast_basis.destroy()
    return product


def _inverse_sqrt(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return W such that ``W.T @ gram @ W`` is the identity, and the eigenvalues' square roots.

    Components are sorted by descending eigenvalue, and numerically negligible ones are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T).astype(np.float64) / 2)
    significant = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1]
    roots = np.sqrt(eigenvalues[significant])
    return (eigenvectors[:, significant] / roots).astype(np.float32), roots


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    rank: int = 120,
    passes: int = 1,
    seed: int = 0,
) -> LatentSpace:
    """Fit the top ``rank`` components to the ``text`` passages of ``corpus`` and ``queries``.

    Query rows are scaled to the same total weight as corpus rows; otherwise a large corpus would
    leave no component for the query terms. The random initial basis is first multiplied by the
    queries' Gram matrix as a cheap warm start, then refined by ``passes`` full-matrix iterations.
    """
    datasets = [(df, _count_passage_frequencies(df)) for df in (queries, corpus)]
    counts = sum(counts for _, counts in datasets)
    idf = np.log((counts[_PADDING_TERM] + 2) / (counts + 1)).astype(np.float32)
    idf[_PADDING_TERM] = 0

    def weighted_gram_product(basis: np.ndarray, inputs: list) -> np.ndarray:
        products = (
            _gram_product(df, idf, basis) / int(freqs[_PADDING_TERM])
            for df, freqs in inputs
            if freqs[_PADDING_TERM]
        )
        return sum(products, np.zeros_like(basis))

    random_basis = np.random.default_rng(seed).standard_normal(
        (NUM_TERMS, rank + _OVERSAMPLING), np.float32
    )
    sketch = weighted_gram_product(random_basis, datasets[:1])
    for _ in range(passes):
        # A small random perturbation keeps the columns independent when there are few queries.
        basis = np.linalg.qr(sketch + random_basis * (1e-3 * sketch.std() or 1))[0]
        sketch = weighted_gram_product(basis, datasets)
    factor = sketch @ _inverse_sqrt(basis.T @ sketch)[0]
    rotation, singular_values = _inverse_sqrt(factor.T @ factor)
    return LatentSpace(idf, factor @ rotation[:, :rank], singular_values[:rank])
