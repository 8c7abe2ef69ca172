"""Word frequency and rating reports over review text, used for keyword selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import words
from starmart.operators.joins import find_hot_keys, salted_join
from starmart.plans.ratings import aggregate_stars_per_review
from starmart.plans.reviews import filter_stop_words
from starmart.storage import checkpoint


def word_counts(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count each word's total ``occurrences`` and the ``review_rows`` that contain it.

    Each review's distinct words are prepended to its full word list to get both counts in one pass.
    """
    is_distinct_copy = F.col("pos") < F.col("distinct_words")
    counts = (
        reviews.select(words(F.col("review_str")).alias("all"))
        .withColumn("distinct", F.array_distinct("all"))
        .withColumn("distinct_words", F.size("distinct"))
        .select(
            "distinct_words",
            F.posexplode(F.concat("distinct", "all")).alias("pos", "word"),
        )
        .groupBy("word")
        .agg(
            F.count_if(~is_distinct_copy).alias("occurrences"),
            F.count_if(is_distinct_copy).alias("review_rows"),
        )
    )
    return filter_stop_words(counts, stop_words)


def word_star_scores(
    reviews: DataFrame, ratings: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Compute the mean rating of reviews containing each word and its lift over the global mean."""
    (hot_keys,) = find_hot_keys("review_id", reviews)
    texts = reviews.select(
        "review_id", F.coalesce("review_str", F.lit("")).alias("text")
    )
    # Words are never empty, so add '' to every review as a sentinel for the global mean.
    words_with_sentinel = F.array_append(F.array_distinct(words(F.col("text"))), "")
    scores = checkpoint(
        salted_join(texts, aggregate_stars_per_review(ratings), "review_id", hot_keys)
        .select("ratings", "total_stars", F.explode(words_with_sentinel).alias("word"))
        .groupBy("word")
        .agg(
            F.sum("ratings").alias("review_count"),
            (F.sum("total_stars") / F.sum("ratings")).alias("mean_stars"),
        )
    )
    global_mean = scores.filter(F.col("word") == "").select("mean_stars").scalar()
    scored_words = filter_stop_words(scores.filter(F.col("word") != ""), stop_words)
    return scored_words.withColumn("lift", F.col("mean_stars") / global_mean)
