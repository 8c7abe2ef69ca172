"""How many reviews are written, and how many are positive, by platform, place and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_labels
from starmart.operators.validation import all_not_null
from starmart.plans.matching import MEASURES, measure_sums, aggregate_review_log_pairs
from starmart.plans.ratings import register_parse_xml, extract_star_ratings
from starmart.plans.reviews import measure_reviews
from starmart.storage import checkpoint

PLATFORM_COLUMNS = ("device", "os", "browser")


def _positive_share() -> Column:
    return (F.col("review_score") / F.col("review_count")).alias("positive_share")


def platform_cube(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Reviews, positive share and distinct users for every subset of device, os and browser.

    ``rolled_up`` tells a subtotal from a null value. It adds 4 for device, 2 for os, 1 for browser.
    """
    return (
        aggregate_review_log_pairs(
            measure_reviews(reviews), logs, ["user_id", *PLATFORM_COLUMNS]
        )
        .cube(*PLATFORM_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *measure_sums(),
            F.count_distinct("user_id").alias("reviewers"),
        )
        .select(
            "rolled_up", *PLATFORM_COLUMNS, *MEASURES, _positive_share(), "reviewers"
        )
    )


def seasonal_sentiment(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Reviews and positive share per year, season and weekday."""
    dated = logs.filter(F.isnotnull("log_date"))
    return (
        aggregate_review_log_pairs(measure_reviews(reviews), dated, ["log_date"])
        .withColumns(calendar_labels(F.col("log_date")))
        .groupBy("year", "season", "day")
        .agg(*measure_sums())
        .select("*", _positive_share())
    )


def daily_trend(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Each location's reviews per day, and its positive share over the last seven calendar days."""
    placed = logs.filter(all_not_null("log_date", "location"))
    week = (
        Window.partitionBy("location")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-6, 0)
    )
    week_count, week_score = (F.sum(name).over(week) for name in MEASURES)
    days = aggregate_review_log_pairs(
        measure_reviews(reviews), placed, ["location", "log_date"]
    )
    return days.withColumns(
        {"week_count": week_count, "week_share": week_score / week_count}
    )


def compare_keyword_with_stars(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """For each number of stars, the share of its reviews that the keyword rule calls positive."""
    stars = checkpoint(extract_star_ratings(ratings)).withColumnRenamed(
        "review_id", "log_id"
    )
    totals = aggregate_review_log_pairs(measure_reviews(reviews), stars, ["stars"])
    return totals.select("*", _positive_share())


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rows and distinct logs per rating, asked in SQL through the function ``parse_xml``."""
    register_parse_xml(ratings.sparkSession)
    return ratings.sparkSession.sql(
        """
        SELECT rating, count(*) AS log_rows, count(DISTINCT log_id) AS distinct_logs
        FROM (SELECT log_id, parse_xml(xml) AS rating FROM {ratings})
        GROUP BY rating
        """,
        ratings=ratings,
    )


def top_device_per_location(logs: DataFrame) -> DataFrame:
    """Per year and location: the most used device, and the location's rank by logs in that year."""
    most_used = F.min_by("device", F.struct(-F.col("count"), "device"))
    by_size = Window.partitionBy("log_year").orderBy(F.desc("location_logs"))
    return (
        logs.filter(all_not_null("log_date", "location", "device"))
        .groupBy(F.year("log_date").alias("log_year"), "location", "device")
        .count()
        .groupBy("log_year", "location")
        .agg(
            most_used.alias("device"),
            F.max("count").alias("device_logs"),
            F.sum("count").alias("location_logs"),
        )
        .withColumn("location_rank", F.rank().over(by_size).cast("bigint"))
    )
