"""The fact tables of the star schema.

The customer fact is defined over every combination of a customer's purchase rows, staged reviews
and the logs of those reviews. A direct join would fan out to the product of the three per customer.
Because the sums factorize, each side is pre-aggregated and the totals are multiplied instead.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.functions.dates import date_key
from starmart.plans.dimensions import (
    ATTRIBUTES,
    DATE,
    ID_COLUMNS,
    is_complete_log,
    look_up_dimension_ids,
)
from starmart.plans.matching import join_reviews_with_logs, aggregate_review_log_pairs
from starmart.plans.purchases import aggregate_customer_spend
from starmart.session import run_concurrently
from starmart.storage import checkpoint

FACT_KEY = ("customerid", *ID_COLUMNS)
FACT_MEASURES = ("amount_spent", "review_score", "review_count")


def aggregate_review_activity(review_measures: DataFrame, logs: DataFrame) -> DataFrame:
    """Sum the review measures by ``customer_id``, device, location, OS and browser."""
    totals = aggregate_review_log_pairs(
        review_measures, logs.filter(is_complete_log()), ["user_id", *ATTRIBUTES]
    )
    return totals.filter(F.isnotnull("user_id")).withColumnRenamed(
        "user_id", "customer_id"
    )


def join_spend(
    activity: DataFrame, spend: DataFrame, multiply: bool = True
) -> DataFrame:
    """Inner-join review ``activity`` to customer ``spend``, renaming the key to ``customerid``.

    With ``multiply``, the measures are summed over all combinations: spend counts once per review
    and each review once per purchase row. Otherwise each measure counts once.

    Checkpoint ``spend`` first: AQE can only split a skewed customer across tasks if there is no
    aggregate between the join and its shuffles.
    """
    joined_df = activity.join(spend, "customer_id")
    if multiply:
        joined_df = joined_df.withColumns(
            {
                "amount_spent": money.multiply_amount(
                    F.col("amount_spent"), F.col("review_count")
                ),
                "review_score": F.col("review_score") * F.col("purchase_rows"),
                "review_count": F.col("review_count") * F.col("purchase_rows"),
            }
        )
    return joined_df.withColumnRenamed("customer_id", "customerid").drop(
        "purchase_rows"
    )


def build_customer_fact(
    purchases: DataFrame,
    review_measures: DataFrame,
    logs: DataFrame,
    members: DataFrame,
    run_date: date | None = None,
    multiply: bool = True,
) -> DataFrame:
    """Aggregate spend and reviews by customer and by device, location, OS and browser ID.

    ``review_measures`` comes from a ``measure_*`` function in ``plans.reviews``. ``insert_date`` is
    ``run_date``, which defaults to today in UTC. See ``join_spend`` for ``multiply``.
    """
    activity, spend = run_concurrently(
        purchases.sparkSession,
        lambda: look_up_dimension_ids(
            aggregate_review_activity(review_measures, logs), members
        ),
        lambda: checkpoint(aggregate_customer_spend(purchases)),
    )
    insert_date = F.lit(run_date or datetime.now(UTC).date()).alias("insert_date")
    fact = join_spend(activity, spend, multiply)
    return fact.select(*FACT_KEY, *FACT_MEASURES, insert_date)


def detect_fact_drift(stored_fact: DataFrame, current_fact: DataFrame) -> DataFrame:
    """Return the keys where the stored customer fact differs from the current one.

    ``drift`` marks the stored row as 'missing', 'outdated' or 'surplus'. Each measure is returned
    for both sides, prefixed with ``stored_`` and ``current_``.
    """

    def pack_measures(fact: DataFrame, side: str) -> DataFrame:
        return fact.select(*FACT_KEY, F.struct(*FACT_MEASURES).alias(side))

    drift = F.when(F.isnull("stored"), "missing").when(F.isnull("current"), "surplus")
    measure_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in FACT_MEASURES
        for side in ("stored", "current")
    ]
    return (
        pack_measures(stored_fact, "stored")
        .join(pack_measures(current_fact, "current"), list(FACT_KEY), "full")
        .filter(~F.col("stored").eqNullSafe(F.col("current")))
        .select(*FACT_KEY, drift.otherwise("outdated").alias("drift"), *measure_cols)
    )


def build_review_fact(
    flagged_reviews: DataFrame, logs: DataFrame, members: DataFrame
) -> DataFrame:
    """Build one row per flagged review and matching complete log, with all five dimension IDs."""
    complete_logs = logs.filter(is_complete_log()).select(
        "log_id", DATE.attribute, *ATTRIBUTES
    )
    return look_up_dimension_ids(
        join_reviews_with_logs(flagged_reviews, complete_logs), members
    ).select(
        "review_id",
        "user_id",
        date_key(F.col(DATE.attribute)).alias(DATE.id_column),
        *ID_COLUMNS,
        "positive_review",
    )
