import hashlib
import os
import random
from itertools import pairwise

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    Vocabulary,
    apply_merges,
    read_ranks,
)
from tests.llm.made_up import make_documents
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    evaluate_column_function,
    get_physical_plan,
    collect_tuples,
)

BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def brute_force_merge(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while True:
        pairs = [
            (ranks[a + b], n)
            for n, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not pairs:
            return [ranks[part] for part in parts]
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=4).map(str.encode), unique=True, min_size=5
    ),
    st.lists(st.text("ab", min_size=1, max_size=40).map(str.encode), max_size=8),
)
def test_merges_match_brute_force_for_any_rank_order(tokens, pieces):
    ranks = {token: 97 * index for index, token in enumerate(BYTES + tokens)}
    merged = apply_merges(pieces, Vocabulary.of(ranks)).to_pylist()
    assert merged == [brute_force_merge(piece, ranks) for piece in pieces]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, library):
    rng = random.Random(1)
    tokenizer = Tokenizer(spark, ranks)
    texts = [
        *[
            None,
            "",
            " ",
            "it's  WE'LL\r\n\n x\t\x1c\x85\xa0\u2028 ",
            "<|endoftext|>",
            "\0",
        ],
        *["a" * 20_001, " " * 5000 + "x", "".join(rng.choices("theinaéд", k=20_000))],
        "".join(chr(rng.randrange(0x800)) for _ in range(20_000)),
        "日本語 😀👍🏽 ١٢٣½",
    ]
    ids = evaluate_column_function(spark, tokenizer.encode, texts)
    assert ids == [tuple(library.encode_ordinary(text or "")) for text in texts]
    decoded = evaluate_column_function(
        spark, tokenizer.decode, [*ids, None], "array<int>"
    )
    assert decoded == [(text or "").encode() for text in [*texts, None]]


def test_letter_and_digit_classes_match_tiktoken_for_all_code_points(spark):
    # A letter or digit merges with the next byte only if both are in the same pre-token.
    tokens = BYTES + [prefix + byte for prefix in (b"a", b"1", b"!") for byte in BYTES]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = [
        "".join(
            f"a{char}1{char}!{char}"
            for char in map(chr, code_points[start : start + 4096])
        )
        for start in range(0, len(code_points), 4096)
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    encoded = docs.select(
        "doc_id", Tokenizer(spark, ranks).encode(docs.text).alias("ids")
    )
    actual = encoded.toArrow().sort_by("doc_id")["ids"]
    assert [
        n for n, text in enumerate(texts) if actual[n].as_py() != reference.encode(text)
    ] == []


def test_multi_megabyte_pre_token_round_trips(spark, ranks):
    text = "".join(random.Random(2).choices("abet", k=2_000_000))
    tokenizer = Tokenizer(spark, ranks)
    decoded = evaluate_column_function(
        spark, lambda value: tokenizer.decode(tokenizer.encode(value)), [text]
    )
    assert decoded == [text.encode()]


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark, ranks):
    with pytest.raises(Exception, match="out of bounds"):
        evaluate_column_function(
            spark, Tokenizer(spark, ranks).decode, [[10**6]], "array<int>"
        )
    with pytest.raises(ValueError):
        Tokenizer(spark, {b"a": 0})


def test_tokenize_handles_duplicate_rows_and_empty_input(spark):
    rows = [(1, "a"), (1, "a"), (None, None)]
    counts = queries.tokenize(make_documents(spark, rows)).select("doc_id", "n_tokens")
    assert_rows_equal(counts, [(1, 1), (1, 1), (None, 0)])
    assert_rows_equal(queries.tokenize(make_documents(spark, [])), [])


def test_sample_corpus_is_encoded_once_and_matches_tiktoken(spark, sample_dir, library):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(text))
        for doc_id, text in collect_tuples(
            query_duckdb(sample_dir, "SELECT doc_id, text FROM documents")
        )
        for ids in [library.encode_ordinary(text)]
    ]
    result = queries.bpe_round_trip(spark, sample_dir)
    assert_rows_equal(result, expected)
    assert get_physical_plan(result).count("[token_ids(") == 1
    assert "Exchange" not in get_physical_plan(result)
