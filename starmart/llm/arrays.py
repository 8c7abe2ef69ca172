"""NumPy helpers for ragged arrays: texts or lists stored as flat values plus offsets (bounds)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrow batches are processed in chunks of about this many text bytes to limit memory per task.
CHUNK_BYTES = 1 << 19
_TERMS_PER_BATCH = 1 << 16

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given consecutive group ``sizes``."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers in each group delimited by ``bounds``. Empty groups sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices covering ``sizes``, each summing to at most ``limit`` or holding one element."""
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``limit`` bytes each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each has about ``CHUNK_BYTES`` in its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_text_bytes(batch["text"])
    )


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their bounds, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and bounds; the inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in an Arrow array, treating nulls as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit ``values``."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(values: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Hash each unsigned 64-bit value together with an integer salt."""
    return mix_hash(values + np.atleast_1d(salts).astype(np.uint64) * _GOLDEN)


def byte_ngrams(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice of ``data``."""
    ngrams = byte_ngrams(data, "<u8")
    hashes = combine_hashes(
        ngrams[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)], -sizes
    )
    long_rows = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_rows] - 1) >> 3
    rows = np.repeat(long_rows, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tails = (
        ngrams[starts[rows] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[rows] - offsets, 8)]
    )
    hashes[long_rows] += group_sums(
        combine_hashes(tails, offsets), sizes_to_bounds(tail_counts)
    )
    return hashes


def hash_runs(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each run of ``hashes``."""
    run_hashes = np.empty(len(sizes), np.uint64)
    for chunk in slice_by_size(sizes, _TERMS_PER_BATCH):
        offsets = concat_ranges(0, sizes[chunk])
        terms = combine_hashes(
            hashes[np.repeat(starts[chunk], sizes[chunk]) + offsets], offsets + 1
        )
        run_hashes[chunk] = group_sums(terms, sizes_to_bounds(sizes[chunk]))
    return run_hashes


def is_duplicate(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate ``hashes``, excluding the first occurrence of each."""
    order = np.argsort(hashes)
    mask = np.ones(len(hashes), bool)
    mask[np.minimum.reduceat(order, run_bounds(hashes[order])[:-1])] = False
    return mask


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` found in ``sorted_values``, using binary search."""
    if not len(sorted_values):
        return np.zeros(values.shape, bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
