"""Vectorized word tokenization, producing byte ranges and 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import hash_slices, text_bytes


class Words(NamedTuple):
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. The words of text ``t`` start at index ``bounds[t]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and control characters, preserving case and punctuation."""
    data, text_bounds = text_bytes(texts)
    return _words_from_mask(data, text_bounds, data > ord(" "))


def extract_normalized_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    data, text_bounds = text_bytes(normalized)
    is_letter = (data >= ord("a")) & (data <= ord("z")) | (data > 0x7F)
    return _words_from_mask(
        data, text_bounds, is_letter | (data >= ord("0")) & (data <= ord("9"))
    )


def _words_from_mask(
    data: np.ndarray, text_bounds: np.ndarray, word_mask: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    hashes = hash_slices(data, starts, ends - starts)
    return Words(
        data, text_bounds, starts, ends, hashes, np.searchsorted(starts, text_bounds)
    )
