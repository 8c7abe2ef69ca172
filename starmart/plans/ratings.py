"""Extract star ratings from the XML column of the log export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.xml import extract_child_text, register_child_text


def extract_ratings(export: DataFrame) -> DataFrame:
    """Replace the ``xml`` column with the raw ``rating`` text, preserving all other columns."""
    return export.withColumn("rating", extract_child_text(F.col("xml"), "rating")).drop(
        "xml"
    )


def register_parse_xml(spark: SparkSession) -> None:
    """Register the SQL function ``parse_xml(xml)``, returning the rating or null for bad XML."""
    register_child_text(spark, "parse_xml", "rating")


def extract_star_ratings(export: DataFrame) -> DataFrame:
    """Return ``review_id`` and ``stars`` for rows whose rating is a single digit from 1 to 5.

    Exploding the zero or one regex matches drops invalid rows; a filter would parse the XML twice.
    """
    matches = F.regexp_extract_all(
        extract_child_text(F.col("xml"), "rating"), F.lit(r"\A([1-5])\z")
    )
    return export.filter(F.isnotnull("log_id")).select(
        F.col("log_id").alias("review_id"),
        F.explode(matches.cast("array<int>")).alias("stars"),
    )


def aggregate_stars_per_review(export: DataFrame) -> DataFrame:
    """Compute the ``ratings`` count and ``total_stars`` for each rated ``review_id``."""
    return (
        extract_star_ratings(export)
        .groupBy("review_id")
        .agg(F.count("*").alias("ratings"), F.sum("stars").alias("total_stars"))
    )
