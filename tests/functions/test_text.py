import pytest
from pyspark.ml.feature import Tokenizer

from starmart.functions.text import bare_words, has_keyword, keyword_hits, tokens, words
from tests.support import (
    evaluate_column_function,
    create_df,
    jvm_default,
    collect_tuples,
)


def test_tokens_match_ml_tokenizer(spark):
    texts = [
        "Good  film, GOOD ",
        "",
        " \t",
        " a\x0bb\x0cc\r\n",
        "a\u00a0b",
        "İ ÉCRAN ΟΔΟΣ",
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    expected = (
        Tokenizer(inputCol="text", outputCol="tokens").transform(df).select("tokens")
    )
    assert evaluate_column_function(spark, tokens, texts) == [
        row_tokens for (row_tokens,) in collect_tuples(expected)
    ]


def test_null_text_has_null_tokens(spark):
    assert evaluate_column_function(spark, tokens, [None]) == [None]


def test_words_excludes_empty_tokens(spark):
    assert evaluate_column_function(spark, words, [" A  b. ", ""]) == [("a", "b."), ()]


def test_bare_words_strips_punctuation_and_html_breaks(spark):
    texts = ["It's GOOD.<br />Décor, 10/10!", None]
    assert evaluate_column_function(spark, bare_words, texts) == [
        ("it's", "good", "décor", "10", "10"),
        (),
    ]


def test_keyword_matches_only_whole_tokens(spark):
    expected_hits = {
        "Good good GOOD": 3,
        "not\tgood\n": 1,
        "good. goodness nogood goodgood good\u00a0film": 0,
        "bad " * 50_000 + "good": 1,
        "": 0,
        None: 0,
    }
    assert evaluate_column_function(spark, keyword_hits, expected_hits) == list(
        expected_hits.values()
    )
    assert evaluate_column_function(spark, has_keyword, expected_hits) == [
        count > 0 for count in expected_hits.values()
    ]


def test_keyword_match_is_literal_and_case_insensitive(spark):
    assert evaluate_column_function(
        spark, lambda text: keyword_hits(text, "A+."), ["a+. A+.", "aab"]
    ) == [2, 0]


@pytest.mark.parametrize("keyword", ["", "very good"])
def test_keyword_must_be_single_token(spark, keyword):
    with pytest.raises(ValueError, match="single token"):
        evaluate_column_function(
            spark, lambda text: has_keyword(text, keyword), ["very good"]
        )


def test_tokenization_ignores_jvm_locale(spark):
    with jvm_default(spark, "Locale", "tr"):
        assert evaluate_column_function(spark, tokens, ["THIS FILM café"]) == [
            ("this", "film", "café")
        ]
