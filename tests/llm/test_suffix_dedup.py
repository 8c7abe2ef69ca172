import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.arrays import text_bytes
from starmart.llm.suffix_array import SuffixBuckets
from starmart.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.made_up import TextGenerator, make_documents, nulls_last_key
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    get_physical_plan,
    collect_tuples,
)


def brute_force_dedup(rows, min_length):
    """Yield the document ID, retained bytes and removed byte ranges for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, text in sorted(encoded_docs, key=lambda row: nulls_last_key(row[0])):
        for start in range(len(text) - min_length + 1):
            first_doc_by_substring.setdefault(
                text[start : start + min_length], nulls_last_key(doc_id)
            )
    for doc_id, text in encoded_docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if first_doc_by_substring[
                text[start : start + min_length]
            ] < nulls_last_key(doc_id):
                duplicate_mask[start : start + min_length] = b"x" * min_length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, retained_bytes, tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        )


def assert_matches_brute_force(spark, rows, min_length, **options):
    deduped_df = remove_repeated_bytes(
        make_documents(spark, rows), min_length, **options
    )
    actual = [
        (
            doc_id,
            retained_bytes,
            tuple((span["start"], span["end"]) for span in removed_spans),
        )
        for doc_id, retained_bytes, removed_spans in collect_tuples(deduped_df)
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup(rows, min_length), key=repr
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("a\0", max_size=70), max_size=5), st.integers(1, 40))
def test_suffixes_are_sorted_and_bucketed_by_prefix(texts, depth):
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    buckets = SuffixBuckets(data, offsets, depth)
    full_depth_starts = [
        start for start in buckets.suffixes if buckets.room[start] >= depth
    ]
    prefixes = [data[start : start + depth].tobytes() for start in full_depth_starts]
    assert len(full_depth_starts) == np.maximum(np.diff(offsets) - depth + 1, 0).sum()
    assert prefixes == sorted(prefixes)
    pointers = buckets.pointers[full_depth_starts].tolist()
    assert len(set(zip(pointers, prefixes))) == len(set(pointers)) == len(set(prefixes))


@pytest.mark.parametrize("length", [2, 7, 12, 50])
def test_random_overlapping_duplicates_match_brute_force(spark, length):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab é", k=rng.randint(1, 90))) for _ in range(25)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 8)))) for n in range(150)
    ]
    rng.shuffle(rows)
    assert_matches_brute_force(spark, rows, length, block_bytes=4000)


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(1)
    text = generator.prose(5)
    other_text = generator.prose(5)
    long_text = generator.prose(3000)
    rows = [
        *[(1, None), (2, ""), (3, "short"), (4, "short")],
        *[
            (5, text),
            (5, text),
            (6, text),
            (None, text),
            (None, other_text),
            (None, other_text),
        ],
        *[
            (-7, long_text),
            (8, long_text[5000:150_000] + "tail"),
            (9, "x" * 70_000),
            (10, "x" * 49),
        ],
        *[(11, "x" * 50), (12, other_text[:30]), (13, other_text[30:60])],
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_deduplicates_boilerplate_line_regardless_of_context(spark):
    rng = random.Random(3)
    line = TextGenerator(3).sentence(6)

    def make_noise():
        return "".join(rng.choices("ab", k=20))

    assert_matches_brute_force(
        spark, [(n, f"{make_noise()}{line}{make_noise()}" * 2) for n in range(2000)], 50
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "no bytes"])
def test_handles_empty_or_all_null_input(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_sample_corpus_matches_brute_force_and_shuffles_text_once(spark, sample_dir):
    rows = collect_tuples(
        query_duckdb(sample_dir, "SELECT doc_id, text FROM documents")
    )
    expected = [
        (
            doc_id,
            len(retained_bytes) + num_removed,
            num_removed,
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, retained_bytes, removed_spans in brute_force_dedup(rows, 50)
        for num_removed in [sum(end - start for start, end in removed_spans)]
    ]
    result_df = queries.suffix_array_dedup(spark, sample_dir)
    assert_rows_equal(result_df, expected)
    assert get_physical_plan(result_df).count("ReusedExchange") == 2
