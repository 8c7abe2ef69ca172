"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
space fitted to both. Candidate pairs are verified by word overlap: enough of the item must appear
in order, with a lower threshold if its answer also appears. A long quotation or a complete item is
a leak on its own. It may be too small a fraction of its passages to reach the cosine threshold, so
it is found by exact matching.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmart.llm.arrays import (
    isin_sorted,
    mix_hash,
    group_indices,
    rebatch_by_text_bytes,
)
from starmart.llm.frames import ROW_KEY, with_row_key, join_lookup
from starmart.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    sum_rows,
    hashes_to_terms,
)
from starmart.llm.words import Words, extract_normalized_words
from starmart.storage import checkpoint, checkpoint_with_metric

BLOCK_BYTES = 4 * 1024 * 1024
# Surrounding text can dilute an item shorter than a passage, so half-width windows are searched too.
# Items up to this length are searched for only in half-width windows.
_SHORT_ITEM_WORDS = 12
# Long items are verified in windows of this many words, so that partial copies are detected.
_WINDOW_WORDS = 2 * PASSAGE_WORDS
# An item without an answer is treated as a completion task: this many final words are the answer.
_CLOSING_WORDS = 5
# Passages below this lexical cosine are similar only through related words and can't be copies.
_MIN_LITERAL_COSINE = 0.2
_COSINES_PER_BATCH = 1 << 19
# A lookup table on this many leading hash bits rejects most n-grams without a search.
_PREFILTER_BITS = 20

_LEAK_SCHEMA = (
    "struct<item_id: bigint, coverage: double, has_answer: boolean, cosine: double>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a benchmark item as leaked.

    Passage pairs whose latent similarity reaches ``cosine`` are candidates. Their longest common
    subsequence of words must then reach ``coverage`` of the item, or ``answered_coverage`` if the
    answer appears nearby. Items shorter than ``min_words`` are ignored as too generic. A match that
    short must also cover ``coverage`` of the item's IDF weight, so that common words alone can't
    trigger it.

    An exact match of at least ``quoted_words`` consecutive words is a leak regardless of cosine and
    coverage, if its IDF weight is at least ``coverage * min_words`` times the item's mean word IDF.
    """

    cosine: float = 0.4
    coverage: float = 0.7
    answered_coverage: float = 0.5
    min_words: int = 8
    quoted_words: int = 13


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    answer_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag ``docs`` that contain ``benchmark`` items (``item_id``, ``text``, optional answer).

    For every input row, returns ``doc_id``, ``contaminated``, ``leaks`` (the best match per item)
    and the original row, nested in the struct ``row`` to avoid column name collisions. Matching
    ignores case and punctuation. The benchmark is broadcast in blocks of about ``block_bytes``,
    with one corpus scan per block.

    Null and empty documents are clean, and null and empty items match nothing. Long texts are
    searched in full. Each row is evaluated on its own text regardless of id, so duplicate rows get
    identical results. Items that share an id count as one item. An empty benchmark leaves all rows
    clean, and an empty corpus produces empty output.
    """
    keyed_docs = with_row_key(docs, id_column, text_column)
    items, total_bytes = checkpoint_with_metric(
        benchmark.select(
            F.col("item_id").cast("bigint"),
            F.make_valid_utf8("text").alias("text"),
            F.make_valid_utf8(answer_column or F.lit("")).alias("answer"),
        ).distinct(),
        F.zeroifnull(F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))),
    )
    space = fit_latent_space(keyed_docs, items)
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    block_id = F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks))
    block_leaks = [
        checkpoint(
            _find_leaks(keyed_docs, items.where(block_id == i).toArrow(), space, rule)
        )
        for i in range(n_blocks)
    ]
    match_score = F.struct("coverage", "has_answer", "cosine")
    leaks = (
        reduce(DataFrame.union, block_leaks)
        .select(*ROW_KEY, F.inline("leaks"))
        .groupBy(*ROW_KEY, "item_id")
        .agg(F.max(match_score).alias("best"), F.count("*").alias("n_rows"))
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", "best.*"))).alias("leaks"),
            F.max("n_rows").alias("n_rows"),
        )
    )
    return join_lookup(keyed_docs, leaks, ROW_KEY, "doc_id", "left").select(
        "doc_id",
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
        "row",
    )


def _find_leaks(
    keyed_docs: DataFrame, items: pa.Table, space: LatentSpace, rule: LeakRule
) -> DataFrame:
    """Return the row key and leaks of each document that matches this block of ``items``."""
    broadcast_data = keyed_docs.sparkSession.sparkContext.broadcast(
        (items, tuple(space))
    )
    leaks_type = pa.list_(to_arrow_type(DataType.fromDDL(_LEAK_SCHEMA)))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, space_arrays = broadcast_data.value
        index = _BenchmarkIndex(block, LatentSpace(*space_arrays), rule)
        for batch in rebatch_by_text_bytes(batches):
            leaks = index.leaks_in(batch["text"])
            if leaks:
                leaks_array = pa.array(leaks.values(), leaks_type)
                yield batch.select(ROW_KEY).take(list(leaks)).append_column(
                    "leaks", leaks_array
                )

    schema = f"rank bigint, digest array<bigint>, leaks array<{_LEAK_SCHEMA}>"
    return keyed_docs.select(*ROW_KEY, "text").mapInArrow(search_partition, schema)


def _hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete n-gram of ``width`` words."""
    hashes, covered = words, 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix_hash(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return hashes


class _ExactMatchIndex:
    """An index of the shortest n-gram at each item offset that is a leak on its own."""

    def __init__(self, items: Words, idf: np.ndarray, rule: LeakRule):
        self.words = items.hashes
        self.width = min(rule.quoted_words, rule.min_words)
        lengths = np.diff(items.bounds)
        starts = np.arange(len(self.words))
        item_idx = group_indices(lengths)
        cum_weights = np.append(
            0, np.cumsum(idf[hashes_to_terms(self.words)], dtype=np.float64)
        )
        min_weights = (
            rule.coverage
            * rule.min_words
            * np.diff(cum_weights[items.bounds])
            / lengths
        )
        min_weight_ends = np.searchsorted(
            cum_weights, cum_weights[:-1] + min_weights[item_idx]
        )
        self.ends = np.maximum(starts + rule.quoted_words, min_weight_ends)
        item_starts = items.bounds[:-1]
        self.ends[item_starts] = np.minimum(self.ends[item_starts], items.bounds[1:])
        starts = starts[self.ends <= items.bounds[item_idx + 1]]
        ngrams = _hash_ngrams(self.words, self.width)[starts]
        order = np.argsort(ngrams)
        self.grams = ngrams[order]
        self.starts = starts[order]
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[ngrams >> (64 - _PREFILTER_BITS)] = True

    def places_in(self, texts: Words) -> Iterator[tuple[int, int]]:
        """Yield the starting word offsets of each exact match, in ``texts`` and in the items."""
        ngrams = _hash_ngrams(texts.hashes, self.width)
        hits = np.flatnonzero(self.sieve[ngrams >> (64 - _PREFILTER_BITS)])
        hits = hits[isin_sorted(ngrams[hits], self.grams)]
        text_ends = texts.bounds[np.searchsorted(texts.bounds, hits, "right")]
        lows, highs = (
            np.searchsorted(self.grams, ngrams[hits], side)
            for side in ("left", "right")
        )
        for hit, text_end, low, high in zip(hits, text_ends, lows, highs):
            remaining = texts.hashes[hit:text_end]
            for start in self.starts[low:high]:
                phrase = self.words[start : self.ends[start]]
                if phrase.tobytes() == remaining[: len(phrase)].tobytes():
                    yield hit, start


class _BenchmarkIndex:
    """Normalized benchmark passage embeddings, with item words and answers for verification."""

    def __init__(self, items: pa.Table, space: LatentSpace, rule: LeakRule):
        items = items.filter(
            np.diff(extract_normalized_words(items["text"]).bounds)
            >= max(rule.min_words, 1)
        )
        self.rule = rule
        self.idf = space.idf
        self.term_vectors = space.term_vectors()
        self.ids = items["item_id"].to_pylist()
        self.answers = extract_normalized_words(items["answer"])
        words = extract_normalized_words(items["text"])
        self.passages = Passages(words, stride=PASSAGE_WORDS // 2)
        self.quotations = _ExactMatchIndex(words, self.idf, rule)
        self.vectors, self.norms = self._embed(
            self.passages.terms
        ), self.passages.norms(self.idf)

    def _embed(self, terms: np.ndarray) -> np.ndarray:
        vectors = sum_rows(self.term_vectors, terms)
        vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None] + 1e-12
        return vectors

    def _candidates(
        self, texts: pa.Array
    ) -> Iterator[tuple[Passages, int, int, float, bool]]:
        """Yield document and benchmark passage pairs that are similar or share an exact match.

        Each tuple holds the document passages, the document and benchmark passage indices, their
        cosine similarity, and whether the pair was found by exact matching.
        """
        words = extract_normalized_words(texts)
        sizes = self.passages.sizes
        wide_windows = Passages(words, stride=PASSAGE_WORDS // 2)
        for pair in self._quoting_pairs(words, wide_windows):
            yield wide_windows, *pair, True
        narrow_mask = sizes < PASSAGE_WORDS
        wide_mask = sizes > _SHORT_ITEM_WORDS
        for width, mask in [
            (PASSAGE_WORDS // 2, narrow_mask),
            (PASSAGE_WORDS, wide_mask),
        ]:
            if mask.any():
                windows = (
                    wide_windows
                    if width == wide_windows.width
                    else Passages(words, width, width // 2)
                )
                for pair in self._close_pairs(windows, np.flatnonzero(mask)):
                    yield windows, *pair, False

    def _quoting_pairs(self, words: Words, passages: Passages) -> Iterator[tuple]:
        pairs = {
            (_find_passage(passages, hit), _find_passage(self.passages, start))
            for hit, start in self.quotations.places_in(words)
        }
        for doc_passage, item_passage in pairs:
            yield doc_passage, item_passage, float(
                self._embed(passages.terms[[doc_passage]])[0]
                @ self.vectors[item_passage]
            )

    def _close_pairs(
        self, passages: Passages, target_idx: np.ndarray
    ) -> Iterator[tuple]:
        vectors = self.vectors[target_idx]
        norms = passages.norms(self.idf)
        batch_size = max(1, _COSINES_PER_BATCH // max(vectors.shape))
        for start in range(0, len(passages.terms), batch_size):
            cosines = (
                self._embed(passages.terms[start : start + batch_size]) @ vectors.T
            ).ravel()
            hits = np.flatnonzero(cosines >= self.rule.cosine)
            doc_passages, item_passages = (
                start + hits // len(target_idx),
                target_idx[hits % len(target_idx)],
            )
            terms = np.sort(
                np.hstack(
                    [passages.terms[doc_passages], self.passages.terms[item_passages]]
                )
            )
            lexical_dots = (
                (self.idf**2)
                .take(terms[:, 1:] * (terms[:, 1:] == terms[:, :-1]))
                .sum(axis=1)
            )
            has_overlap = (
                lexical_dots
                >= _MIN_LITERAL_COSINE * norms[doc_passages] * self.norms[item_passages]
            )
            yield from zip(
                *(
                    x[has_overlap].tolist()
                    for x in (doc_passages, item_passages, cosines[hits])
                )
            )

    def _answer(self, item_idx: int) -> np.ndarray:
        answer = self.answers.hashes[
            slice(*self.answers.bounds[item_idx : item_idx + 2])
        ]
        words = self.passages.words[
            slice(*self.passages.word_bounds[item_idx : item_idx + 2])
        ]
        return answer if len(answer) else words[-_CLOSING_WORDS:]

    def _weight_in(self, words: np.ndarray, doc_window: np.ndarray) -> float:
        """Return the IDF-weighted fraction of ``words`` that appear in ``doc_window``."""
        return np.average(
            np.isin(words, doc_window), weights=self.idf[hashes_to_terms(words)] + 1e-6
        )

    def leaks_in(self, texts: pa.Array) -> dict[int, list[tuple]]:
        """Map the index of each contaminated text to its best match per leaked item."""
        rule, best_matches = self.rule, {}
        for passages, doc_passage, item_passage, cosine, is_exact in self._candidates(
            texts
        ):
            item_idx, item_window = self.passages.text[
                item_passage
            ], _get_context_words(self.passages, item_passage, _WINDOW_WORDS)
            doc_window = _get_context_words(
                passages, doc_passage, passages.width + 2 * len(item_window)
            )
            n_matched = lcs_length(item_window.tolist(), doc_window.tolist())
            coverage = n_matched / len(item_window)
            if not is_exact and coverage < min(rule.coverage, rule.answered_coverage):
                continue
            answer = self._answer(item_idx)
            answer_window = _get_context_words(
                passages,
                doc_passage,
                len(doc_window) + 2 * (PASSAGE_WORDS + len(answer)),
            )
            has_answer = answer.tobytes() in answer_window.tobytes()
            is_significant = (
                n_matched >= rule.min_words
                or self._weight_in(item_window, doc_window) >= rule.coverage
            )
            if is_exact or has_answer or (coverage >= rule.coverage and is_significant):
                matches = best_matches.setdefault(int(passages.text[doc_passage]), {})
                matches[item_idx] = max(
                    matches.get(item_idx, ()), (coverage, has_answer, cosine)
                )
        return {
            text_idx: [
                (self.ids[item_idx], *match) for item_idx, match in matches.items()
            ]
            for text_idx, matches in best_matches.items()
        }


def _find_passage(passages: Passages, word_offset: int) -> int:
    """Return the index of the last passage that contains ``word_offset``."""
    return int(passages.firsts.searchsorted(word_offset, "right")) - 1


def _get_context_words(
    passages: Passages, passage_idx: int, n_words: int
) -> np.ndarray:
    """Return a window of ``n_words`` around a passage, or its entire source text if shorter."""
    text_idx = passages.text[passage_idx]
    text_start, text_end = passages.word_bounds[text_idx : text_idx + 2].tolist()
    centered_start = (
        int(passages.firsts[passage_idx])
        + (int(passages.sizes[passage_idx]) - n_words) // 2
    )
    start = max(text_start, min(centered_start, text_end - n_words))
    return passages.words[start : min(start + n_words, text_end)]


def lcs_length(left: Sequence, right: Sequence) -> int:
    """Return the longest common subsequence length, using Hyyrö's bit-vector algorithm (2004)."""
    position_masks = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for mask in filter(None, map(position_masks.get, right)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()
