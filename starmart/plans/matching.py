"""Joins between reviews and their logs.

A review should have one log, but duplicate IDs occur on both sides, and every matching pair counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import find_hot_keys, salted_join

MEASURES = ("review_count", "review_score")


def measure_sums() -> list[Column]:
    """Return a sum expression for each review measure, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in MEASURES]


def _prepare_join_inputs(
    reviews: DataFrame, logs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    has_id = F.isnotnull("review_id")
    return reviews.filter(has_id), logs.withColumnRenamed("log_id", "review_id").filter(
        has_id
    )


def join_reviews_with_logs(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Inner-join reviews to logs on ID, returning one row per pair with the columns of both."""
    reviews, logs = _prepare_join_inputs(reviews, logs)
    return salted_join(
        reviews, logs, "review_id", *find_hot_keys("review_id", reviews, logs)
    )


def aggregate_review_log_pairs(
    review_measures: DataFrame, logs: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Sum ``review_count`` and ``review_score`` over all matching review-log pairs.

    ``group_by`` may name columns from either side. The pairs are never materialized: each side is
    pre-aggregated to one row per ID and group, and the measures are multiplied by the log count.
    """
    reviews, logs = _prepare_join_inputs(review_measures, logs)
    hot_keys = find_hot_keys("review_id", reviews, logs)
    # The generator blocks predicate pushdown, which would search each review text again.
    pushdown_barrier = F.inline(F.array(F.struct(*MEASURES)))
    other_cols = [name for name in reviews.columns if name not in MEASURES]
    reviews = reviews.select(*other_cols, pushdown_barrier).filter(
        F.col("review_count") > 0
    )
    if not any(hot_keys):
        # No keys are skewed, so the aggregation and the join can share one shuffle.
        reviews, logs = reviews.repartition("review_id"), logs.repartition("review_id")
    review_keys = ["review_id", *(name for name in group_by if name in reviews.columns)]
    review_sums = reviews.groupBy(review_keys).agg(*measure_sums())
    log_counts = logs.groupBy(
        "review_id", *(name for name in group_by if name in logs.columns)
    ).count()
    return (
        salted_join(review_sums, log_counts, "review_id", *hot_keys)
        .groupBy(*group_by)
        .agg(*(F.sum(F.col(name) * F.col("count")).alias(name) for name in MEASURES))
    )


def with_log_summary(
    reviews: DataFrame, logs: DataFrame, agg_expr: Column
) -> DataFrame:
    """Add ``agg_expr`` computed over each review's logs, or null if the review has none."""
    log_summary = logs.groupBy(F.col("log_id").alias("review_id")).agg(agg_expr)
    (hot_keys,) = find_hot_keys("review_id", reviews)
    return salted_join(reviews, log_summary, "review_id", hot_keys, how="left")
