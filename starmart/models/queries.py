"""Entry points that train and apply the models on a directory of Parquet tables.

Each model is saved to ``model_dir``, which defaults to a new scratch directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.models import recommendations, segments, sentiment, topics
from starmart.operators.partitions import repartition_small_scan
from starmart.sources.datasets import read_dataset, read_datasets
from starmart.storage import new_scratch_path

# The last quarter of the loaded history is held out to evaluate recommendations.
TRAIN_BEFORE = date(2022, 10, 1)


def review_sentiment_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on star ratings and predict each review's probability of being positive."""
    reviews, ratings = read_datasets(spark, data_dir, "movie_review", "rating_xml")
    output_dir = model_dir or new_scratch_path(spark, "sentiment")
    return sentiment.train_and_score(
        reviews, repartition_small_scan(ratings), output_dir
    )


def customer_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each buyer to one of five segments based on spending and review activity."""
    inputs = read_datasets(spark, data_dir, "user_purchase", "movie_review")
    return segments.train_and_assign(
        *inputs, model_dir or new_scratch_path(spark, "segments")
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Recommend ten new products per customer, based on purchases before ``train_before``."""
    purchases = read_dataset(spark, data_dir, "user_purchase")
    output_dir = model_dir or new_scratch_path(spark, "recommendations")
    return recommendations.train_and_recommend(purchases, train_before, output_dir)


def review_topics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each review's dominant topic and that topic's top words."""
    reviews, stop_words = read_datasets(spark, data_dir, "movie_review", "stop_words")
    output_dir = model_dir or new_scratch_path(spark, "topics")
    return topics.train_and_assign_topics(
        repartition_small_scan(reviews), stop_words, output_dir
    )
