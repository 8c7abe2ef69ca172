"""Byte-level BPE encoding and decoding using a file of merge ranks.

The distinct pre-tokens of a batch are stored in one linked list of tokens. Adjacent pairs are
bucketed by merge rank, and a hierarchical bitmap finds the lowest non-empty bucket. Pre-tokens are
never scanned for their best pair, so a very long one costs the same as many short ones.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    slice_by_size,
    list_array,
    list_sizes,
    concat_ranges,
    run_bounds,
    text_bytes,
    slice_by_text_bytes,
)

# Pre-tokenization pattern of GPT-2 and its successors. Each pre-token is merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points of letters and digits added after Unicode 16. The ``regex`` package recognizes them,
# but tiktoken treats them as unassigned and splits them like punctuation.
_AFTER_UNICODE_16 = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_AFTER_UNICODE_16_PATTERN = (
    "["
    + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", span) for span in _AFTER_UNICODE_16)
    + "]"
)
_NONCHARACTER = "\uffff"
# Pre-tokens are deduplicated and merged once per batch of this many text bytes.
_BATCH_BYTES = 8 * 1024 * 1024
_TOKENS_PER_BATCH = 1 << 17
_WORD_BITS = 256
_NO_RANK = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class Tokenizer:
    """Column functions for BPE encoding and decoding with a vocabulary that is broadcast once.

    They run row by row without a shuffle, so row ids, duplicate rows, other columns and empty
    tables need no special handling. Special-token strings are encoded as ordinary text. Letters
    and digits are classified according to Unicode 16, as in tiktoken.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        split: str = SPLIT_PATTERN,
    ):
        self._tables = spark.sparkContext.broadcast(tuple(Vocabulary.of(ranks)))
        self._split = split

    def encode(self, text: Column) -> Column:
        """Encode the full ``text`` as token ids. Null or empty text yields an empty array."""
        broadcast_vocab, split = self._tables, self._split

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode_batches(batches, split, Vocabulary(*broadcast_vocab.value))

        return _encode_once(token_ids, text)

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to bytes (empty for a null array). Unknown or null ids raise an error."""
        broadcast_vocab = self._tables

        @F.arrow_udf("binary")
        def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = Vocabulary(*broadcast_vocab.value).tokens()
            return (
                _decode(id_lists, tokens)
                for batch in batches
                for id_lists in _batch_by_token_count(batch)
            )

        return token_bytes(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode ``text`` in one worker into a struct of ``ids`` and ``decoded``."""
        broadcast_vocab, split = self._tables, self._split

        @F.arrow_udf("ids array<int>, decoded binary")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(*broadcast_vocab.value)
            tokens = vocabulary.tokens()
            for ids in _encode_batches(batches, split, vocabulary):
                yield pa.StructArray.from_arrays(
                    [ids, _decode(ids, tokens)], ["ids", "decoded"]
                )

        return _encode_once(token_ids, text)


def _encode_once(encoder: Callable[[Column], Column], text: Column) -> Column:
    """Apply the UDF as nondeterministic so the optimizer doesn't re-evaluate it per reference."""
    return encoder.asNondeterministic()(F.make_valid_utf8(text))


class Vocabulary(NamedTuple):
    """Token ranks keyed by bytes, plus sorted arrays of all id pairs that merge into a token."""

    ranks: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes"
            )
        merges = [
            (ranks[token[:pos]] << 32 | ranks[token[pos:]], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
            if token[:pos] in ranks and token[pos:] in ranks
        ]
        pairs, pair_ranks = np.array([(-1, _NO_RANK), *sorted(merges)]).T
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(dict(ranks), byte_ids, pairs.copy(), pair_ranks.astype(np.int32))

    def tokens(self) -> pa.Array:
        """Return token bytes indexed by id, with null for unused ids."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each id pair, or ``_NO_RANK`` if it can't be merged."""
        pairs = np.left_shift(left, 32, dtype=np.int64) | right
        indices = np.searchsorted(self.pairs, pairs, "right") - 1
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], _NO_RANK
        )


class RankQueue:
    """A bucket queue of positions keyed by merge rank, indexed by a two-level bitmap.

    A bit in ``_words`` marks a non-empty bucket, and a bit in ``_summary`` marks a non-zero word.
    Finding the lowest rank takes two find-first-set operations, regardless of queue size.
    """

    def __init__(self):
        self._buckets = defaultdict(list)
        self._words = defaultdict(int)
        self._summary = 0

    def __bool__(self) -> bool:
        return self._summary != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to its rank's bucket, skipping those with ``_NO_RANK``."""
        order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_RANK)]
        ranks, positions = ranks[order], positions[order]
        bounds = run_bounds(ranks)
        for rank, (start, stop) in zip(
            ranks[bounds[:-1]].tolist(), pairwise(bounds.tolist())
        ):
            if rank not in self._buckets:
                word, bit = divmod(rank, _WORD_BITS)
                self._words[word] |= 1 << bit
                self._summary |= 1 << word
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-rank bucket and return its rank and sorted positions."""
        word = _lowest_set_bit(self._summary)
        rank = word * _WORD_BITS + _lowest_set_bit(self._words[word])
        self._words[word] &= self._words[word] - 1
        if not self._words[word]:
            self._summary &= self._summary - 1
        return rank, np.sort(np.concatenate(self._buckets.pop(rank)))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _TokenLinkedList:
    """A doubly linked list of tokens. Sentinels (``fences``) prevent merges across pre-tokens."""

    def __init__(self, pre_tokens: Sequence[bytes], vocabulary: Vocabulary):
        pre_token_ranks = np.array(
            [vocabulary.ranks.get(pre_token, _NO_RANK) for pre_token in pre_tokens],
            np.int32,
        )
        is_token = pre_token_ranks != _NO_RANK
        raw_bytes = pa.array(pre_tokens, pa.large_binary())
        data, bounds = text_bytes(
            pc.if_else(is_token, pc.binary_slice(raw_bytes, 0, 1), raw_bytes)
        )
        self.fences = bounds + np.arange(len(bounds))
        self.tokens = np.insert(vocabulary.byte_ids[data], bounds, _NO_RANK)
        self.tokens[self.fences[:-1][is_token] + 1] = pre_token_ranks[is_token]

        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.following = positions + 1
        self.preceding = positions - 1
        self.rank_of = vocabulary.rank_of
        self.queue = RankQueue()
        self.pair_ranks = np.full(len(positions), _NO_RANK, np.int32)
        for pos in np.array_split(
            positions[:-1], len(positions) // _TOKENS_PER_BATCH + 1
        ):
            self.pair_ranks[pos] = self.rank_of(self.tokens[pos], self.tokens[pos + 1])
            self.queue.push(self.pair_ranks[pos], pos)

    def merge_next_rank(self) -> None:
        """Merge the lowest-rank pairs, matching the result of sequential left-to-right merging."""
        rank, queued = self.queue.pop()
        pos = candidates = queued[self.pair_ranks[queued] == rank]
        if not len(pos):
            return
        overlaps = self.following[pos[:-1]] == pos[1:]
        if overlaps.any():
            run_lengths = np.diff(
                np.flatnonzero(np.concatenate([[True], ~overlaps, [True]]))
            )
            pos = pos[concat_ranges(0, run_lengths) % 2 == 0]

        left, right = self.preceding[pos], self.following[self.following[pos]]
        left_tokens = self.tokens[left]
        adjacent = np.flatnonzero(right[:-1] == pos[1:])
        left[adjacent + 1], left_tokens[adjacent + 1] = pos[adjacent], rank
        left_ranks, right_ranks = self.rank_of(left_tokens, rank), self.rank_of(
            rank, self.tokens[right]
        )

        # If ranks aren't in training order, a new pair can take priority over those still queued.
        preempting = pos[np.minimum(left_ranks, right_ranks) < rank]
        if len(preempting):
            pre_token_starts = self.fences[np.searchsorted(self.fences, pos) - 1]
            can_merge = np.searchsorted(preempting, pos) == np.searchsorted(
                preempting, pre_token_starts
            )
            pos, left, right, left_ranks, right_ranks = (
                x[can_merge] for x in (pos, left, right, left_ranks, right_ranks)
            )
            self.queue.push(self.pair_ranks[candidates], candidates)

        removed = self.following[pos]
        self.tokens[pos], self.tokens[removed], self.pair_ranks[removed] = (
            rank,
            _NO_RANK,
            _NO_RANK,
        )
        self.following[pos], self.preceding[right] = right, pos
        self.pair_ranks[pos] = right_ranks
        self.pair_ranks[left] = left_ranks
        self.queue.push(
            np.concatenate([right_ranks, left_ranks]), np.concatenate([pos, left])
        )


def apply_merges(pre_tokens: Sequence[bytes], vocabulary: Vocabulary) -> pa.Array:
    """Return the ids of each pre-token, which must be non-empty. In-vocabulary ones stay whole."""
    linked_list = _TokenLinkedList(pre_tokens, vocabulary)
    while linked_list.queue:
        linked_list.merge_next_rank()
    remaining = np.flatnonzero(linked_list.tokens != _NO_RANK)
    return list_array(
        linked_list.tokens[remaining], np.searchsorted(remaining, linked_list.fences)
    )


def _batch_by_token_count(id_lists: pa.Array) -> Iterator[pa.Array]:
    return (
        id_lists[chunk]
        for chunk in slice_by_size(list_sizes(id_lists), _TOKENS_PER_BATCH)
    )


def _encode_batches(
    batches: Iterator[pa.Array], split: str, vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    pattern = regex.compile(split)
    for texts in batches:
        for chunk in slice_by_text_bytes(texts, _BATCH_BYTES):
            yield from _encode(texts[chunk], pattern, vocabulary)


def _split(texts: pa.Array, pattern: regex.Pattern) -> Iterator[list[str]]:
    """Pre-tokenize each text, treating characters added after Unicode 16 as unassigned."""
    for text, needs_masking in zip(
        texts, pc.match_substring_regex(texts, _AFTER_UNICODE_16_PATTERN).to_pylist()
    ):
        original = text.as_py() or ""
        if needs_masking:
            masked = pc.replace_substring_regex(
                text, _AFTER_UNICODE_16_PATTERN, _NONCHARACTER
            ).as_py()
            yield [original[slice(*match.span())] for match in pattern.finditer(masked)]
        else:
            yield pattern.findall(original, concurrent=False)


def _encode(
    texts: pa.Array, pattern: regex.Pattern, vocabulary: Vocabulary
) -> Iterator[pa.Array]:
    """Encode ``texts`` and yield their token ids in batches."""
    pre_token_to_index = defaultdict(count().__next__)
    indices = array("i")
    bounds = [0]
    for pre_tokens in _split(texts, pattern):
        indices.fromlist(list(map(pre_token_to_index.__getitem__, pre_tokens)))
        bounds.append(len(indices))
    unique_pre_tokens = [pre_token.encode() for pre_token in pre_token_to_index]
    pre_token_to_index.clear()
    merged = apply_merges(unique_pre_tokens, vocabulary)
    for batch in _batch_by_token_count(
        list_array(np.frombuffer(indices, np.int32), np.array(bounds))
    ):
        ids = merged.take(pc.list_flatten(batch))
        yield list_array(
            ids.values, ids.offsets.to_numpy()[sizes_to_bounds(list_sizes(batch))]
        )


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    decoded_tokens = tokens.take(pc.list_flatten(id_lists))
    if decoded_tokens.null_count:
        raise ValueError("A token id is null or not in the vocabulary")
    data, bounds = text_bytes(decoded_tokens)
    return binary_array(data, bounds[sizes_to_bounds(list_sizes(id_lists))])
