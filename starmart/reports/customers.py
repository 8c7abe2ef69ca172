"""Reports that combine customer spend with review activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.operators.numbering import top_k_per_group
from starmart.plans.dimensions import is_complete_log
from starmart.plans.matching import (
    MEASURES,
    measure_sums,
    aggregate_review_log_pairs,
    with_log_summary,
)
from starmart.plans.purchases import aggregate_customer_spend, aggregate_daily_spend
from starmart.plans.reviews import measure_hits, measure_reviews


def _key_by_customer(df: DataFrame) -> DataFrame:
    return df.filter(F.isnotnull("user_id")).withColumnRenamed("user_id", "customer_id")


def location_device_rollup(
    purchases: DataFrame, reviews: DataFrame, logs: DataFrame
) -> DataFrame:
    """Roll up keyword hits, customers and spend by location and device, by location, and overall.

    Each customer's spend is counted once per group, so it is not additive across rollup levels.
    """
    dims = ["location", "device"]
    hits = aggregate_review_log_pairs(
        _key_by_customer(measure_hits(reviews)),
        logs.filter(is_complete_log()),
        ["customer_id", *dims],
    )
    grains = F.array(*map(F.lit, ("location_device", "location", "total")))
    rollup_level = F.grouping("location") + F.grouping("device")
    customer_cols = ["customer_id", "amount_spent"]
    return (
        hits.join(aggregate_customer_spend(purchases), "customer_id")
        .groupingSets(
            [[*customer_cols, *dims], [*customer_cols, "location"], customer_cols],
            *customer_cols,
            *dims,
        )
        .agg(
            grains[rollup_level].alias("grain"),
            F.sum("review_count").alias("review_count"),
        )
        .groupBy("grain", *dims)
        .agg(
            F.sum("review_count").alias("review_count"),
            F.count("*").alias("customers"),
            F.sum("amount_spent").alias("amount_spent"),
        )
    )


def customer_profiles(
    purchases: DataFrame, reviews: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return one row per buyer or reviewer, with their totals and latest log date."""
    purchase_totals = (
        purchases.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_rows"),
            F.count_distinct("invoice_number").alias("invoices"),
            money.sum_spend().alias("amount_spent"),
        )
    )
    last_log_date = F.max("log_date").alias("log_date")
    review_totals = (
        with_log_summary(
            _key_by_customer(measure_reviews(reviews)), logs, last_log_date
        )
        .groupBy("customer_id")
        .agg(*measure_sums(), F.max("log_date").alias("last_log_date"))
    )
    profiles = purchase_totals.join(review_totals, "customer_id", "full")
    return profiles.fillna(0, ["purchase_rows", "invoices", *MEASURES])


def top_spenders(
    purchases: DataFrame, reviews: DataFrame, logs: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` reviewers in each location, ranked by total spend."""
    reviewers = aggregate_review_log_pairs(
        _key_by_customer(measure_reviews(reviews)),
        logs.filter(F.isnotnull("location")),
        ["customer_id", "location"],
    )
    spenders = reviewers.join(
        aggregate_customer_spend(purchases), "customer_id"
    ).dropna(subset="amount_spent")
    order_by = [F.desc("amount_spent"), "customer_id"]
    return top_k_per_group(spenders, ["location"], order_by, k, "spend_rank").select(
        "location", "spend_rank", "customer_id", "amount_spent", *MEASURES
    )


def spend_around_reviews(
    purchases: DataFrame, reviews: DataFrame, logs: DataFrame, days: int = 30
) -> DataFrame:
    """Return each user's spend in the ``days`` before and after each of their review dates.

    Purchases and reviews are aggregated to one row per user and day. This replaces a range join
    with a window and bounds each window partition by the number of calendar days, despite skew.
    """
    daily_reviews = aggregate_review_log_pairs(
        _key_by_customer(measure_reviews(reviews)),
        logs.filter(F.isnotnull("log_date")),
        ["customer_id", "log_date"],
    )
    daily_spend = aggregate_daily_spend(
        purchases.filter(F.isnotnull("customer_id")), "customer_id"
    )
    daily_spend = daily_spend.withColumnRenamed("invoice_day", "log_date")
    timeline = daily_reviews.join(daily_spend, ["customer_id", "log_date"], "full")
    window = Window.partitionBy("customer_id").orderBy(F.unix_date("log_date"))
    purchase_day = F.when(F.isnotnull("purchase_rows"), F.col("log_date"))
    preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)

    def sum_spend_between(start: int, end: int):
        return money.coalesce_zero(
            F.sum("amount_spent").over(window.rangeBetween(start, end))
        )

    return timeline.select(
        F.col("customer_id").alias("user_id"),
        "log_date",
        (F.col("review_score") > 0).cast("int").alias("positive_review"),
        sum_spend_between(-days, -1).alias("spend_before"),
        sum_spend_between(1, days).alias("spend_after"),
        F.max(purchase_day).over(preceding_window).alias("last_purchase_day"),
    ).filter(F.isnotnull("positive_review"))
