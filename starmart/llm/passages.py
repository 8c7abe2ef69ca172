"""Encode text passages as surface feature vectors, without language-specific word lists."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    sizes_to_bounds,
    mix_hash,
    combine_hashes,
    group_indices,
    concat_ranges,
    is_duplicate,
)
from starmart.llm.words import split_on_whitespace

PASSAGE_WORDS = 64

# Classes for the byte histogram. Unlisted bytes fall into an additional class 0.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
    *(character.encode() for character in string.punctuation + " \n"),
]
_CLASS_OF_BYTE = np.array(
    [
        next((n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
        for byte in range(256)
    ]
)
_CLASSES = len(_BYTE_CLASSES) + 1
_LENGTHS = 16
_WORD_BUCKETS = 64
NUM_FEATURES = _CLASSES + _LENGTHS + _WORD_BUCKETS + 5


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``NUM_FEATURES`` features per passage, and the row bounds of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; an empty text yields
    one passage. Features are the square roots of the relative frequencies of byte classes, word
    lengths, hashed words, and repeated words or trigrams. The last two encode passage and text size.
    """
    words = split_on_whitespace(texts)
    lengths = np.diff(words.bounds)
    passage_counts = np.maximum(1, -(-lengths // PASSAGE_WORDS))
    text_idx = group_indices(passage_counts)
    bounds = sizes_to_bounds(passage_counts)
    first_words = (
        words.bounds[text_idx]
        + concat_ranges(0, passage_counts)
        * lengths[text_idx]
        // passage_counts[text_idx]
    )
    first_bytes = np.append(words.starts, 0)[first_words]
    first_bytes[bounds[:-1]] = words.text_bounds[:-1]
    word_counts = np.diff(first_words, append=len(words.starts))
    byte_counts = np.diff(first_bytes, append=len(words.data))

    def normalized_histogram(
        bin_ids: np.ndarray, num_bins: int, sizes: np.ndarray = word_counts
    ) -> np.ndarray:
        flat_idx = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + bin_ids
        bin_counts = np.bincount(flat_idx, minlength=len(sizes) * num_bins).reshape(
            -1, num_bins
        )
        return bin_counts / np.maximum(sizes, 1)[:, None]

    word_keys = combine_hashes(words.hashes, group_indices(lengths))
    lag1 = np.roll(word_keys, 1)
    lag2 = np.roll(word_keys, 2)
    position = concat_ranges(0, lengths)
    repeat_masks = [
        (position >= 1) & (word_keys == lag1),
        is_duplicate(combine_hashes(words.hashes, group_indices(word_counts))),
        (position >= 2)
        & is_duplicate((mix_hash(mix_hash(lag2) + lag1) + word_keys) * (position >= 2)),
    ]
    columns = [
        normalized_histogram(_CLASS_OF_BYTE.take(words.data), _CLASSES, byte_counts),
        normalized_histogram(
            np.minimum(words.ends - words.starts, _LENGTHS) - 1, _LENGTHS
        ),
        normalized_histogram(
            words.hashes.view(np.int64) & _WORD_BUCKETS - 1, _WORD_BUCKETS
        ),
        *(normalized_histogram(mask, 2)[:, 1] for mask in repeat_masks),
        word_counts / PASSAGE_WORDS,
        1 / passage_counts[text_idx],
    ]
    return np.sqrt(np.column_stack(columns), dtype=np.float32), bounds
