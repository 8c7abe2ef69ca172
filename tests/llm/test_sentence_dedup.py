import random
import re
from itertools import pairwise
from unittest import mock

import pyarrow as pa

from starmart.llm.sentence_dedup import CLAUSE_WORDS, SpanRule, remove_repeated_spans
from starmart.llm.words import split_on_whitespace
from tests.llm.made_up import TextGenerator, make_documents, nulls_last_key
from tests.support import assert_rows_equal, collect_tuples

SENTENCE = re.compile(
    r"""(?=\S).*?(?:[.!?]["')\]]?(?=\s)|(?=\n)|\Z)\s*""", re.DOTALL | re.ASCII
)
WORD = re.compile(r"\S+", re.ASCII)


def find_sentence_spans(text, rule):
    """Yield the (start, end) offsets of each sentence, or of each clause in a run-on sentence."""
    for sentence in SENTENCE.finditer(text or ""):
        word_offsets = [word.start() for word in WORD.finditer(text, *sentence.span())]
        boundaries = set(sentence.span())
        if len(word_offsets) > rule.run_on_words:
            hashed_words = list(
                zip(split_on_whitespace(pa.array([sentence[0]])).hashes, word_offsets)
            )
            window_starts = range(len(hashed_words) - CLAUSE_WORDS + 1)
            boundaries |= {
                min(hashed_words[i : i + CLAUSE_WORDS])[1] for i in window_starts
            }
        yield from pairwise(sorted(boundaries))


def brute_force_dedup(rows, rule=SpanRule()):
    """Deduplicate by comparing every sentence span that satisfies ``rule``, with no length cap."""

    def iter_spans(text):
        sentences = [
            tuple(text[start:end].split())
            for start, end in find_sentence_spans(text, rule)
        ]
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                num_words = sum(map(len, sentences[start:end]))
                is_span = end - start >= rule.sentences and num_words >= rule.min_words
                if is_span or num_words >= rule.long_words:
                    yield range(start, end), tuple(sentences[start:end])

    first_doc_by_span = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        for _, span in iter_spans(text):
            first_doc_by_span.setdefault(span, nulls_last_key(doc_id))
    for doc_id, text in rows:
        seen_in_doc, removed_indices = set(), set()
        for sentence_indices, span in iter_spans(text):
            if first_doc_by_span[span] < nulls_last_key(doc_id) or span in seen_in_doc:
                removed_indices.update(sentence_indices)
            seen_in_doc.add(span)
        sentence_offsets = list(find_sentence_spans(text, rule))
        for i in sorted(removed_indices, reverse=True):
            text = text[: sentence_offsets[i][0]] + text[sentence_offsets[i][1] :]
        yield doc_id, text, len(sentence_offsets), len(removed_indices)


def cut(spark, rows, **options):
    return remove_repeated_spans(make_documents(spark, rows), **options).drop("row")


def test_random_sentence_sequences_match_brute_force(spark):
    rng = random.Random(1)
    generator = TextGenerator(1)
    endings = [". ", "! ", '?" ', "\n", ".\n\n", ", "]
    sentence_pool = [
        " ".join(generator.words(n)) + rng.choice(endings)
        for n in (1, 1, 3, 6, 9, 14, 30)
    ]
    rows = [
        (n, " " + "".join(rng.choices(sentence_pool, k=rng.randint(0, 12))))
        for n in range(120)
    ]
    assert_rows_equal(cut(spark, rows), brute_force_dedup(rows))


def test_keeps_only_first_occurrence_of_passage(spark):
    generator = TextGenerator(2)
    passage, prefix, suffix, unique_text = (generator.prose(6) for _ in range(4))
    short_repeats = "Yes. No. Yes. " * 3
    rows = [
        (9, f"{prefix} {passage}\n{suffix}"),
        (4, passage),
        (5, unique_text),
        (6, short_repeats),
    ]
    assert_rows_equal(
        cut(spark, rows).select("doc_id", "text"),
        [(9, f"{prefix} {suffix}"), *rows[1:]],
    )


def test_deduplicates_unpunctuated_passage_at_any_offset(spark):
    generator = TextGenerator(7)
    passages = [" ".join(generator.words(51)) for _ in range(60)]
    contexts = [
        (" ".join(generator.words(n + 1)), " ".join(generator.words(20)))
        for n in range(60)
    ]
    copies = [
        f"{prefix} {passage} {suffix}"
        for passage, (prefix, suffix) in zip(passages, contexts)
    ]
    rows = list(enumerate([*passages, *copies, "la " * 200]))
    result_df = cut(spark, rows)
    assert_rows_equal(result_df, brute_force_dedup(rows))

    texts = [
        text for _, text in sorted(collect_tuples(result_df.select("doc_id", "text")))
    ]
    assert texts[:60] == passages
    for text, copy, (prefix, suffix) in zip(texts[60:], copies, contexts):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(text.split()) <= len(copy.split()) - 25


def test_handles_edge_case_rows(spark):
    text = TextGenerator(3).prose(5)
    other_text = TextGenerator(4).prose(5)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, text),
        (5, text),
        (5, other_text),
        (None, text),
    ]
    assert_rows_equal(cut(spark, rows), brute_force_dedup(rows))
    assert_rows_equal(cut(spark, []), [])


def test_removes_duplicate_at_end_of_long_text(spark):
    generator = TextGenerator(5)
    long_text = generator.prose(20_000)
    passage = generator.prose(8)
    result_df = cut(spark, [(1, passage), (2, f"{long_text} {passage}")]).select(
        "doc_id", "text"
    )
    assert dict(collect_tuples(result_df)) == {1: passage, 2: f"{long_text} "}


def test_handles_skew_from_span_in_every_document(spark):
    generator = TextGenerator(6)
    passage = generator.prose(4)
    rows = [(n, f"{generator.sentence()} {passage}") for n in range(600)]
    with mock.patch("starmart.llm.frames.BROADCAST_BYTES", -1):
        assert_rows_equal(cut(spark, rows), brute_force_dedup(rows))
