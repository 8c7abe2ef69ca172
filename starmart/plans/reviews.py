"""Tokenize reviews, flag keyword matches and derive the measures used by facts and reports."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import (
    KEYWORD,
    has_keyword,
    keyword_hits,
    keyword_matches,
    unicode_lower,
    tokens,
)
from starmart.operators.joins import broadcast_if_small

# Stop word lists up to this size are inlined as literals; larger lists use a join.
MAX_INLINE_STOP_WORDS = 5_000


def _normalize_stop_words(stop_words: DataFrame) -> DataFrame:
    return stop_words.filter(F.isnotnull("word")).select(
        unicode_lower(F.col("word")).alias("word")
    )


def _collect_stop_words(stop_words: DataFrame, limit: int) -> list[str] | None:
    """Collect all stop words, or return None if there are more than ``limit``."""
    words = [word for (word,) in _normalize_stop_words(stop_words).take(limit + 1)]
    return words if len(words) <= limit else None


def filter_stop_words(
    df: DataFrame, stop_words: DataFrame, inline_limit: int = MAX_INLINE_STOP_WORDS
) -> DataFrame:
    """Drop rows whose ``word`` is a stop word."""
    stop_list = _collect_stop_words(stop_words, inline_limit)
    if stop_list is not None:
        return df.filter(~F.col("word").isin(stop_list))
    return df.join(
        broadcast_if_small(_normalize_stop_words(stop_words)), "word", "anti"
    )


def drop_stop_tokens(
    df: DataFrame,
    column: str,
    stop_words: DataFrame,
    inline_limit: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Remove stop words from the token array ``column``, preserving order and duplicates."""
    stop_list = _collect_stop_words(stop_words, inline_limit)
    if stop_list is not None:
        return df.withColumn(
            column, F.filter(column, lambda token: ~token.isin(stop_list))
        )
    hashed_df = df.withColumn("_digest", F.sha2(F.array_join(column, " "), 256))
    matched_stop_words = (
        hashed_df.select("_digest", F.explode(F.array_distinct(column)).alias("word"))
        .join(_normalize_stop_words(stop_words), "word", "semi")
        .groupBy("_digest")
        .agg(F.collect_set("word").alias("_stops"))
    )
    clean_tokens = F.filter(
        column, lambda token: F.isnull("_stops") | ~F.array_contains("_stops", token)
    )
    return (
        hashed_df.join(matched_stop_words, "_digest", "left")
        .withColumn(column, clean_tokens)
        .select(*df.columns)
    )


def tokenize_reviews(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Tokenize reviews into ``review_token`` (all tokens) and ``review_clean`` (no stop words)."""
    tokenized_df = reviews.select(
        "review_id", "user_id", tokens(F.col("review_str")).alias("review_token")
    ).withColumn("review_clean", F.col("review_token"))
    return drop_stop_tokens(tokenized_df, "review_clean", stop_words)


def _select_staged_columns(df: DataFrame, is_positive: Column) -> DataFrame:
    return df.select(
        "user_id", is_positive.cast("int").alias("positive_review"), "review_id"
    )


def stage_keyword_occurrences(
    reviews: DataFrame, keyword: str = KEYWORD, stop_words: DataFrame | None = None
) -> DataFrame:
    """Return one staged row per occurrence of ``keyword``, or no rows if it is a stop word."""
    matches = keyword_matches(F.col("review_str"), keyword)
    if stop_words is not None:
        is_allowed = (
            _normalize_stop_words(stop_words)
            .filter(F.col("word") == keyword.lower())
            .isEmpty()
        )
        matches = F.when(F.lit(is_allowed), matches)
    return _select_staged_columns(
        reviews.withColumn("word", F.explode(matches)), F.lit(1)
    )


def stage_keyword_reviews(reviews: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Return one staged row per review that contains ``keyword`` at least once."""
    return _select_staged_columns(
        reviews.filter(has_keyword(F.col("review_str"), keyword)), F.lit(1)
    )


def flag_reviews(reviews: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Set ``positive_review`` to 1 for reviews that contain ``keyword`` and 0 otherwise."""
    return _select_staged_columns(reviews, has_keyword(F.col("review_str"), keyword))


def add_load_timestamp(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the same ``insert_date`` timestamp to all rows, defaulting to the current time."""
    return df.withColumn("insert_date", F.lit(loaded_at or datetime.now(UTC)))


def measure_staged(staged_df: DataFrame) -> DataFrame:
    """Derive measures from staged rows: a count of 1 each, and a score of 1 if positive."""
    return staged_df.select(
        "review_id",
        "user_id",
        F.lit(1).alias("review_count"),
        F.col("positive_review").alias("review_score"),
    )


def measure_reviews(reviews: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Derive measures from raw reviews: a count of 1 each, and a score of 1 on a keyword match."""
    return measure_staged(flag_reviews(reviews, keyword))


def measure_hits(reviews: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Compute the totals of ``stage_keyword_occurrences`` without exploding to a row per match."""
    hits = keyword_hits(F.col("review_str"), keyword)
    hit_counts = reviews.select("review_id", "user_id", hits.alias("review_count"))
    return hit_counts.withColumn("review_score", F.col("review_count"))


def aggregate_user_totals(reviews: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    """Count reviews, reviews containing ``keyword`` and total keyword ``hits`` per ``user_id``."""
    return (
        reviews.select(
            "user_id", keyword_hits(F.col("review_str"), keyword).alias("hits")
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(F.col("hits") > 0).alias("review_score"),
            F.sum("hits").alias("hits"),
        )
    )
