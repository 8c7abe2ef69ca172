import pytest

from starmart import schemas
from starmart.plans import queries, reviews
from tests import made_up
from tests.support import assert_rows_equal, create_df, collect_tuples

REVIEW_ROWS = [
    (1, 7, "Good good x"),
    (2, None, "not good"),
    (3, 7, "good. FINE"),
    (None, 8, None),
]


@pytest.fixture
def texts(spark):
    return create_df(spark, schemas.RAW_REVIEWS, REVIEW_ROWS)


def test_stages_one_row_per_occurrence_per_matching_review_or_per_review(texts):
    assert_rows_equal(
        reviews.stage_keyword_occurrences(texts), [(7, 1, 1), (7, 1, 1), (None, 1, 2)]
    )
    assert_rows_equal(reviews.stage_keyword_reviews(texts), [(7, 1, 1), (None, 1, 2)])
    assert_rows_equal(
        reviews.flag_reviews(texts), [(7, 1, 1), (None, 1, 2), (7, 0, 3), (8, 0, None)]
    )


def test_keyword_is_configurable(texts):
    assert_rows_equal(reviews.stage_keyword_reviews(texts, "Fine"), [(7, 1, 3)])


def test_keyword_in_stop_words_never_matches(spark, texts):
    stop_words_df = create_df(spark, schemas.STOP_WORDS, [("GOOD",)])
    assert_rows_equal(
        reviews.stage_keyword_occurrences(texts, stop_words=stop_words_df), []
    )


@pytest.mark.parametrize(
    "inline_limit", [1, reviews.MAX_INLINE_STOP_WORDS], ids=["joined", "inline"]
)
def test_stop_word_removal_preserves_order_and_duplicates(spark, inline_limit):
    rows = [(["b", "the", "", "a", "and", "b"],)] * 2 + [
        (["the"],),
        (["x"],),
        ([],),
        (None,),
    ]
    stop_words_df = create_df(spark, schemas.STOP_WORDS, [("the",), ("AND",), (None,)])
    tokens_df = create_df(spark, "tokens array<string>", rows)
    cleaned_df = reviews.drop_stop_tokens(
        tokens_df, "tokens", stop_words_df, inline_limit
    )
    assert_rows_equal(
        cleaned_df, [(("b", "", "a", "b"),)] * 2 + [((),), (("x",),), ((),), (None,)]
    )
    words_df = reviews.filter_stop_words(
        tokens_df.selectExpr("explode(tokens) AS word"), stop_words_df, inline_limit
    )
    assert_rows_equal(words_df, [("b",), ("",), ("a",), ("b",)] * 2 + [("x",)])


def test_all_reviews_are_flagged_and_share_one_timestamp(spark, odd_dir):
    flagged_rows = collect_tuples(queries.keyword_flag(spark, odd_dir))
    assert len(flagged_rows) == len(made_up.REVIEWS)
    (timestamp,) = {row[3] for row in flagged_rows}
    assert timestamp is not None
    assert_rows_equal(
        queries.keyword_reviews(spark, odd_dir),
        [row[:3] for row in flagged_rows if row[1]],
    )
