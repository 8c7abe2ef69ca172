"""Queries that run the review and numbering plans on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import KEYWORD
from starmart.operators.numbering import number_occurrences, generate_surrogate_keys
from starmart.operators.partitions import repartition_small_scan
from starmart.plans import reviews
from starmart.plans.dimensions import (
    ALL_DIMENSIONS,
    DEVICES,
    unpivot_dimension_values,
    find_failed_lookups,
)
from starmart.sources.datasets import read_dataset, read_datasets


def review_clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's tokens, with and without stop words."""
    reviews_df, stop_words = read_datasets(
        spark, data_dir, "movie_review", "stop_words"
    )
    return reviews.tokenize_reviews(repartition_small_scan(reviews_df), stop_words)


def keyword_reviews(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Return one row for each review that contains the keyword."""
    return reviews.stage_keyword_reviews(
        read_dataset(spark, data_dir, "movie_review"), keyword
    )


def keyword_flag(
    spark: SparkSession, data_dir: str, keyword: str = KEYWORD
) -> DataFrame:
    """Flag each review as positive or not, and add the load timestamp."""
    flagged_reviews = reviews.flag_reviews(
        read_dataset(spark, data_dir, "movie_review"), keyword
    )
    return reviews.add_load_timestamp(flagged_reviews)


def ip_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    attribute: str = "ip",
    id_column: str = "id_dim_ip",
) -> DataFrame:
    """Generate dense, ordered surrogate keys for a log attribute of any cardinality."""
    return generate_surrogate_keys(
        read_dataset(spark, data_dir, "log_reviews"), attribute, id_column
    )


def number_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every log row in device order. Devices repeat, so the result is not a dimension."""
    logs = read_dataset(spark, data_dir, "log_reviews")
    return number_occurrences(logs, DEVICES.attribute, DEVICES.id_column)


def unmatched_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookups that fail even against dimensions built from the same logs."""
    logs = read_dataset(spark, data_dir, "log_reviews")
    return find_failed_lookups(logs, unpivot_dimension_values(logs, ALL_DIMENSIONS))
