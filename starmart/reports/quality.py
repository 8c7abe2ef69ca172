"""Data quality checks for the warehouse inputs, and source-to-fact reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.functions.text import KEYWORD, keyword_hits
from starmart.operators.profiling import profile_columns
from starmart.operators.validation import split_by_required_columns
from starmart.plans.dimensions import is_complete_log
from starmart.plans.matching import with_log_summary
from starmart.plans.purchases import aggregate_customer_spend
from starmart.plans.reviews import aggregate_user_totals
from starmart.schemas import LOGS, STAGED_REVIEWS
from starmart.storage import checkpoint


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts and max string length for each column of each table."""
    profiles = (
        profile_columns(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def find_required_violations(
    reviews: DataFrame, logs: DataFrame, strict: bool = False
) -> DataFrame:
    """Return reviews and logs missing a required value. If ``strict``, raise on any violation."""
    review_result = split_by_required_columns(
        reviews.select("user_id", "review_id"), STAGED_REVIEWS
    )
    log_result = split_by_required_columns(logs.select("log_id", "log_date"), LOGS)
    violations = []
    for table_name, result, id_column in (
        ("movie_review", review_result, "review_id"),
        ("log_reviews", log_result, "log_id"),
    ):
        if strict:
            result.require_clean(table_name)
        rejected = result.rejected.withColumnRenamed(id_column, "record_id")
        violations.append(rejected.withColumn("table_name", F.lit(table_name)))
    return DataFrame.unionByName(*violations, allowMissingColumns=True).select(
        "table_name",
        "record_id",
        "user_id",
        "log_date",
        F.col("reason").alias("missing_columns"),
    )


def find_duplicate_log_ids(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return duplicate log ids, which fan out their matching reviews in the fact table."""
    duplicates = (
        logs.filter(F.isnotnull("log_id"))
        .groupBy(*LOGS.names)
        .count()
        .groupBy("log_id")
        .agg(
            F.sum("count").alias("log_rows"),
            F.count("*").alias("versions"),
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
        )
        .filter(F.col("log_rows") > 1)
    )
    review_counts = reviews.groupBy(F.col("review_id").alias("log_id")).count()
    joined = duplicates.join(review_counts, "log_id", "left")
    return joined.withColumn("review_rows", F.zeroifnull("count")).drop("count")


def join_fanout(
    purchases: DataFrame, reviews: DataFrame, keyword: str = KEYWORD
) -> DataFrame:
    """Compute the per-customer fan-out that joining purchases to staged reviews would cause."""
    staged_counts = aggregate_user_totals(reviews, keyword).select(
        F.col("user_id").alias("customer_id"), F.col("hits").alias("staged_rows")
    )
    customers = checkpoint(
        aggregate_customer_spend(purchases)
        .join(staged_counts.filter(F.col("staged_rows") > 0), "customer_id")
        .withColumn("joined_rows", F.col("purchase_rows") * F.col("staged_rows"))
    )
    total_joined_rows = customers.agg(
        F.sum(F.col("joined_rows").cast("double"))
    ).scalar()
    return customers.select(
        "customer_id",
        "purchase_rows",
        "staged_rows",
        "joined_rows",
        (F.col("joined_rows") / total_joined_rows).alias("joined_share"),
        F.col("amount_spent").alias("true_amount"),
        money.multiply_amount(F.col("amount_spent"), F.col("staged_rows")).alias(
            "joined_amount"
        ),
    )


def reconcile_reviews(
    purchases: DataFrame, reviews: DataFrame, logs: DataFrame, keyword: str = KEYWORD
) -> DataFrame:
    """Count raw reviews and keyword hits by outcome: ``in_fact`` or the first exclusion reason."""
    hits = keyword_hits(F.col("review_str"), keyword)
    review_hits = reviews.select("review_id", "user_id", hits.alias("hits"))
    user_totals = (
        with_log_summary(
            review_hits, logs, F.bool_or(is_complete_log()).alias("has_complete_log")
        )
        .groupBy(
            "user_id", "has_complete_log", (F.col("hits") > 0).alias("has_keyword")
        )
        .agg(F.count("*").alias("review_rows"), F.sum("hits").alias("hits"))
    )
    buyers = purchases.select("customer_id").distinct()
    outcome = (
        F.when(~F.col("has_keyword"), "no_keyword")
        .when(F.isnull("customer_id"), "no_purchase")
        .when(F.isnull("has_complete_log"), "no_log")
        .when(~F.col("has_complete_log"), "incomplete_log")
        .otherwise("in_fact")
    )
    return (
        user_totals.join(buyers, F.col("user_id") == F.col("customer_id"), "left")
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum("review_rows").alias("review_rows"), F.sum("hits").alias("hits"))
    )
