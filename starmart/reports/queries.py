"""Entry points that run each report against a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.partitions import repartition_small_scan
from starmart.reports import (
    accounts,
    baskets,
    customers,
    estimates,
    feeds,
    quality,
    revenue,
    sentiment,
    words,
)
from starmart.sinks import tables
from starmart.sources.datasets import read_dataset, read_datasets

_REVIEW_LOG_INPUTS = ("movie_review", "log_reviews")
_TEXT_INPUTS = ("movie_review", "stop_words")
_STAR_INPUTS = ("user_purchase", *_REVIEW_LOG_INPUTS)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts and max string length for each source column."""
    inputs = {name: read_dataset(spark, data_dir, name) for name in _STAR_INPUTS}
    return quality.profile_tables(inputs)


def required_field_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the reviews and logs that the warehouse would reject for a missing required value."""
    return quality.find_required_violations(
        *read_datasets(spark, data_dir, *_REVIEW_LOG_INPUTS), strict
    )


def repeated_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate log ids."""
    return quality.find_duplicate_log_ids(
        *read_datasets(spark, data_dir, "log_reviews", "movie_review")
    )


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how joining purchases to staged reviews inflates each customer's rows and spend."""
    return quality.join_fanout(
        *read_datasets(spark, data_dir, "user_purchase", "movie_review")
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reviews included in the fact table, and the rest by exclusion reason."""
    return quality.reconcile_reviews(*read_datasets(spark, data_dir, *_STAR_INPUTS))


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and review count for each cleaned word."""
    reviews, stop_words = read_datasets(spark, data_dir, *_TEXT_INPUTS)
    return words.word_counts(repartition_small_scan(reviews), stop_words)


def word_rating_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean star rating of the reviews that contain each word."""
    ratings, reviews, stop_words = read_datasets(
        spark, data_dir, "rating_xml", *_TEXT_INPUTS
    )
    return words.word_star_scores(
        repartition_small_scan(reviews), repartition_small_scan(ratings), stop_words
    )


def rating_counts_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs per rating in SQL using ``parse_xml``."""
    return sentiment.rating_counts(
        repartition_small_scan(read_dataset(spark, data_dir, "rating_xml"))
    )


def keyword_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between keyword-based sentiment and star ratings."""
    reviews, ratings = read_datasets(spark, data_dir, "movie_review", "rating_xml")
    return sentiment.compare_keyword_with_stars(
        reviews, repartition_small_scan(ratings)
    )


def platform_sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by device, OS and browser, with all subtotals."""
    return sentiment.platform_cube(*read_datasets(spark, data_dir, *_REVIEW_LOG_INPUTS))


def sentiment_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and positive share by year, season and weekday."""
    return sentiment.seasonal_sentiment(
        *read_datasets(spark, data_dir, *_REVIEW_LOG_INPUTS)
    )


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily review counts and the rolling 7-day positive share per location."""
    return sentiment.daily_trend(*read_datasets(spark, data_dir, *_REVIEW_LOG_INPUTS))


def top_device_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device most used for reviews in each location and year."""
    return sentiment.top_device_per_location(
        read_dataset(spark, data_dir, "log_reviews")
    )


def star_rollup_location_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up keyword hits, customers and spend by location and device, with subtotals."""
    return customers.location_device_rollup(
        *read_datasets(spark, data_dir, *_STAR_INPUTS)
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase totals, review totals and latest log date."""
    return customers.customer_profiles(*read_datasets(spark, data_dir, *_STAR_INPUTS))


def top_spenders_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reviewers in each location, ranked by total spend."""
    return customers.top_spenders(*read_datasets(spark, data_dir, *_STAR_INPUTS))


def spend_around_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend in the 30 days before and after each of their review dates."""
    return customers.spend_around_reviews(
        *read_datasets(spark, data_dir, *_STAR_INPUTS)
    )


def linked_reviewer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by shared IP addresses or phone numbers."""
    return accounts.find_linked_accounts(
        *read_datasets(spark, data_dir, *_REVIEW_LOG_INPUTS)
    )


def monthly_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, returns, invoices and customers by month and country."""
    return revenue.monthly_by_country(read_dataset(spark, data_dir, "user_purchase"))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per country by net revenue."""
    return revenue.top_products(read_dataset(spark, data_dir, "user_purchase"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and spend for each first-purchase cohort."""
    return revenue.cohort_retention(read_dataset(spark, data_dir, "user_purchase"))


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for products often bought together, with confidence and lift."""
    return baskets.mine_association_rules(
        read_dataset(spark, data_dir, "user_purchase")
    )


def chart_artist_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the music chart feed by artist."""
    return feeds.artist_summary(read_dataset(spark, data_dir, "chart_raw"))


def open_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the open-data sales feed by month and item type."""
    return feeds.monthly_sales(
        repartition_small_scan(read_dataset(spark, data_dir, "open_sales_raw"))
    )


def approx_distinct_reviewers(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Estimate distinct reviewers by location and month, storing the sketches in ``schema``."""
    sketches = estimates.build_reviewer_sketches(
        *read_datasets(spark, data_dir, *_REVIEW_LOG_INPUTS)
    )
    table = f"{schema or tables.create_scratch_schema(spark)}.reviewer_sketches"
    return estimates.merge_reviewer_sketches(tables.replace_table(sketches, table))


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of invoice totals per country."""
    return estimates.invoice_quantiles(read_dataset(spark, data_dir, "user_purchase"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent review words with approximate counts."""
    reviews, stop_words = read_datasets(spark, data_dir, *_TEXT_INPUTS)
    return estimates.frequent_words(repartition_small_scan(reviews), stop_words)
