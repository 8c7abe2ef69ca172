"""Approximate aggregations using sketches whose size is independent of the input size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.functions.text import words
from starmart.operators.joins import null_safe_join
from starmart.operators.sketches import approx_frequent_items
from starmart.operators.validation import all_not_null
from starmart.plans.logs import log_month
from starmart.plans.matching import aggregate_review_log_pairs
from starmart.plans.reviews import measure_reviews, filter_stop_words

# 2^14 nominal entries: exact up to that many users, with a 0.8% standard error above that.
SKETCH_LG_NOM_ENTRIES = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000


def build_reviewer_sketches(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the exact ``review_count`` and a theta ``sketch`` of users per location and month."""
    valid_logs = logs.filter(all_not_null("log_date", "location")).select(
        "log_id", "location", log_month().alias("log_month")
    )
    review_measures = measure_reviews(reviews.filter(F.isnotnull("user_id")))
    return (
        aggregate_review_log_pairs(
            review_measures, valid_logs, ["user_id", "location", "log_month"]
        )
        .groupBy("location", "log_month")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.theta_sketch_agg("user_id", SKETCH_LG_NOM_ENTRIES).alias("sketch"),
        )
    )


def merge_reviewer_sketches(sketches: DataFrame) -> DataFrame:
    """Return review counts and approximate distinct users, cubed by location and month.

    A union of theta sketches depends only on the set of users, not on ordering or duplicates.
    """
    grains = F.array(*map(F.lit, ("location_month", "location", "month", "total")))
    return (
        sketches.cube("location", "log_month")
        .agg(
            grains[F.grouping_id()].alias("grain"),
            F.sum("review_count").alias("review_count"),
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", SKETCH_LG_NOM_ENTRIES)
            ).alias("reviewers"),
        )
        .select("grain", "location", "log_month", "review_count", "reviewers")
    )


def invoice_quantiles(purchases: DataFrame) -> DataFrame:
    """Return the invoice count and approximate p50, p90 and p99 invoice totals per country.

    The sketch operates on doubles, so each estimate is joined back to recover the exact decimal.
    """
    totals = (
        purchases.filter(all_not_null("invoice_number", "quantity", "unit_price"))
        .groupBy("country", "invoice_number")
        .agg(money.sum_spend().alias("total"))
        .select("country", "total", F.col("total").cast("double").alias("estimate"))
    )
    estimates = F.percentile_approx(
        "estimate", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    country_quantiles = (
        totals.groupBy("country")
        .agg(F.count("*").alias("invoices"), estimates.alias("estimates"))
        .select(
            "country",
            "invoices",
            F.posexplode("estimates").alias("position", "estimate"),
        )
    )
    return (
        null_safe_join(totals, country_quantiles, ["country", "estimate"], "inner")
        .groupBy("country", "invoices")
        .agg(
            *(
                F.min(F.when(F.col("position") == position, F.col("total"))).alias(name)
                for position, name in enumerate(QUANTILES)
            )
        )
    )


def frequent_words(
    reviews: DataFrame, stop_words: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all words with a relative frequency of at least ``min_share``, none below half of it.

    ``total_words`` is exact. The error in ``occurrences`` is at most ``min_share / 8`` of that.
    """
    tokens = reviews.select(F.explode(words(F.col("review_str"))).alias("word"))
    counts = approx_frequent_items(
        filter_stop_words(tokens, stop_words), "word", 0.75 * min_share, min_share / 8
    )
    return counts.toDF("word", "occurrences", "total_words")
