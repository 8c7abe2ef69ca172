"""Passage deduplication using sliding spans of consecutive sentences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    binary_array,
    sizes_to_bounds,
    group_sums,
    hash_runs,
    isin_sorted,
    list_sizes,
    list_values,
    mix_hash,
    combine_hashes,
    group_indices,
    concat_ranges,
    is_duplicate,
    slice_by_text_bytes,
    rebatch_by_text_bytes,
)
from starmart.llm.frames import with_row_key, join_lookup
from starmart.llm.words import Words, split_on_whitespace

# A sentence ends at a line break, or at a terminator plus an optional closing quote or bracket.
_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
# A run-on sentence is split into clauses of at most this many words.
CLAUSE_WORDS = 8


@dataclass(frozen=True)
class SpanRule:
    """Thresholds at which a span of consecutive sentences is too long to repeat by chance.

    A span qualifies with at least ``sentences`` sentences and ``min_words`` words. A span of
    ``long_words`` words qualifies regardless of sentence count, so long sentences are detected too.

    Transcripts and lists may have no sentence boundaries, so a sentence of over ``run_on_words``
    words is split into clauses, which count as sentences. Split points are content-defined, so
    copies of a passage inside such sentences are split the same way regardless of context.
    """

    sentences: int = 3
    min_words: int = 15
    long_words: int = 25
    run_on_words: int = 50


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove sentences in spans already seen under a smaller id or earlier in the same text.

    Returns ``doc_id``, the remaining ``text``, ``n_sentences`` and ``n_removed`` for every row. The
    input row, with its text set to null, is nested in the struct ``row`` to avoid name collisions.
    Sentences are compared word for word using 96-bit span hashes, and are removed together with
    their trailing whitespace. All other bytes are preserved.

    Null and empty texts are unchanged, and long texts are processed whole. Rows with equal ids are
    not deduplicated against each other, and null ids sort last. Empty input yields empty output.
    """
    texts = with_row_key(docs, id_column, text_column)

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            spans = _Spans(batch["text"], rule)
            is_first = ~is_duplicate(spans.keys)
            yield pa.record_batch(
                {
                    "rank": batch["rank"].take(spans.text[is_first]),
                    "span": spans.hashes[is_first].view(np.int64),
                    "check": spans.second_hashes()[is_first].astype(np.int32),
                }
            )

    @F.arrow_udf("text binary, n_sentences bigint, n_removed bigint")
    def remove_spans(text: pa.Array, duplicate_hashes: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(text[chunk], duplicate_hashes[chunk], rule)
                for chunk in slice_by_text_bytes(text)
            ]
        )

    spans = texts.select("rank", "text").mapInArrow(
        hash_spans, "rank long, span long, check int"
    )
    repeated_spans = (
        spans.groupBy("span", "check")
        .agg(F.min("rank").alias("first"), F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )
    spans_to_remove = (
        join_lookup(spans, repeated_spans, ["span", "check"], spread_by="rank")
        .filter(F.col("rank") > F.col("first"))
        .groupBy("rank")
        .agg(F.collect_set("span").alias("repeats"))
    )
    row = F.col("row").withField(text_column, F.lit(None).cast("string"))
    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for downstream filters.
    deduped = remove_spans.asNondeterministic()("text", "repeats")
    return (
        texts.select("doc_id", "rank", "text", row.alias("row"))
        .join(spans_to_remove, "rank", "left")
        .select("doc_id", deduped.alias("cut"), "row")
        .select("doc_id", "cut.*", "row")
        .withColumn("text", F.col("text").cast("string"))
    )


def _sentence_bounds(words: Words, rule: SpanRule) -> np.ndarray:
    """Return the word offset of each sentence or clause, followed by the final end offset."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    is_start = np.concatenate(
        [
            [True],
            _IS_TERMINATOR[last_byte]
            | _IS_CLOSING_PUNCTUATION[last_byte] & _IS_TERMINATOR[prev_byte],
        ]
    )
    is_start[np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))] = (
        True
    )
    is_start[words.bounds] = True
    is_start[_clause_starts(words.hashes, np.flatnonzero(is_start), rule)] = True
    return np.flatnonzero(is_start)


def _clause_starts(
    hashes: np.ndarray, bounds: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Locate the minimum-hash word in each ``CLAUSE_WORDS``-word window of a run-on sentence."""
    sizes = np.diff(bounds)
    is_run_on = sizes > max(rule.run_on_words, CLAUSE_WORDS)
    min_idx = windows = concat_ranges(
        bounds[:-1][is_run_on], sizes[is_run_on] - CLAUSE_WORDS + 1
    )
    for offset in range(1, CLAUSE_WORDS):
        min_idx = np.where(
            hashes[windows + offset] < hashes[min_idx], windows + offset, min_idx
        )
    return min_idx


def _min_span_lengths(bounds: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the number of sentences needed to satisfy ``rule``, starting at each sentence."""
    starts = np.arange(len(bounds) - 1)

    def sentences_needed(num_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds[:-1] + num_words) - starts

    default_lengths = np.maximum(sentences_needed(rule.min_words), rule.sentences)
    return np.minimum(default_lengths, sentences_needed(rule.long_words))


class _Spans:
    """The shortest spans that satisfy the rule, starting or ending at each sentence.

    Any longer span is covered by the minimal spans it contains, so only these need comparing.
    """

    def __init__(self, texts: pa.Array, rule: SpanRule):
        self.words = words = split_on_whitespace(texts)
        self.word_bounds = bounds = _sentence_bounds(words, rule)
        self.sentence_hashes = hash_runs(words.hashes, bounds[:-1], np.diff(bounds))
        self.text_bounds = np.searchsorted(bounds, words.bounds)
        self.text_of_sentence = text_idx = group_indices(np.diff(self.text_bounds))

        sentence_idx = np.arange(len(text_idx))
        forward_lengths = _min_span_lengths(bounds, rule)
        backward_lengths = _min_span_lengths(bounds[-1] - bounds[::-1], rule)[::-1]
        backward_starts = sentence_idx + 1 - backward_lengths
        keep_forward = sentence_idx + forward_lengths <= self.text_bounds[text_idx + 1]
        keep_backward = backward_starts >= self.text_bounds[text_idx]
        keep_backward &= (
            forward_lengths.take(backward_starts, mode="clip") != backward_lengths
        )

        self.firsts = np.concatenate(
            [sentence_idx[keep_forward], backward_starts[keep_backward]]
        )
        self.sizes = np.concatenate(
            [forward_lengths[keep_forward], backward_lengths[keep_backward]]
        )
        order = np.argsort(self.firsts, kind="stable")
        self.firsts, self.sizes = self.firsts[order], self.sizes[order]
        self.text = text_idx[self.firsts]
        self.hashes = hash_runs(self.sentence_hashes, self.firsts, self.sizes)
        self.keys = combine_hashes(self.hashes, self.text)

    def second_hashes(self) -> np.ndarray:
        return hash_runs(mix_hash(self.sentence_hashes), self.firsts, self.sizes)


def _remove_duplicate_spans(
    texts: pa.Array, duplicate_hashes: pa.Array, rule: SpanRule
) -> pa.Array:
    """Remove the spans in each text's ``duplicate_hashes`` and any repeats within the text."""
    spans = _Spans(texts, rule)
    duplicate_keys = combine_hashes(
        list_values(duplicate_hashes).view(np.uint64),
        group_indices(list_sizes(duplicate_hashes)),
    )
    is_repeat = isin_sorted(spans.keys, np.sort(duplicate_keys)) | is_duplicate(
        spans.keys
    )
    is_removed = np.zeros(len(spans.text_of_sentence), bool)
    is_removed[concat_ranges(spans.firsts[is_repeat], spans.sizes[is_repeat])] = True

    data = spans.words.data
    text_bounds = spans.words.text_bounds
    byte_offsets = np.append(spans.words.starts[spans.word_bounds[:-1]], len(data))
    removed_sizes = (
        np.minimum(byte_offsets[1:], text_bounds[spans.text_of_sentence + 1])
        - byte_offsets[:-1]
    ) * is_removed
    deduped_texts = binary_array(
        np.delete(data, concat_ranges(byte_offsets[:-1], removed_sizes)),
        text_bounds - sizes_to_bounds(removed_sizes)[spans.text_bounds],
    )
    columns = {
        "text": pc.if_else(texts.is_valid(), deduped_texts, None),
        "n_sentences": pa.array(np.diff(spans.text_bounds)),
        "n_removed": pa.array(group_sums(is_removed, spans.text_bounds)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
