"""Incremental maintenance of the customer fact table.

A new purchase joins to all of a customer's earlier reviews, and a new log to all of their earlier
purchases. To avoid rescanning that history, each increment updates running totals of the fact's two
factors: spend and review activity. The fact's delta for the affected customers is the product of
the updated factors minus the product of their previous values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import prefilter_by_keys
from starmart.plans.dimensions import ATTRIBUTES
from starmart.plans.facts import FACT_MEASURES, join_spend, aggregate_review_activity
from starmart.plans.matching import MEASURES
from starmart.plans.purchases import aggregate_customer_spend
from starmart.plans.reviews import measure_hits
from starmart.sinks.totals import RunningTotals
from starmart.storage import checkpoint

_SPEND_COLUMNS = ("purchase_rows", "amount_spent")


def merge_fact_increment(
    purchases: DataFrame,
    reviews: DataFrame,
    logs: DataFrame,
    table: str,
    increment_id: str,
) -> DataFrame:
    """Merge new ``purchases`` and ``logs`` into the fact table.

    ``reviews`` must contain the reviews those logs reference. The result matches a full rebuild,
    and the merge is idempotent per ``increment_id``. Returns the fact table with a ``change_type``
    column showing how this increment affected each row.
    """
    spark = purchases.sparkSession
    fact = RunningTotals(spark, table, ["customerid", *ATTRIBUTES])
    factors = RunningTotals(spark, f"{table}_factors", ["customer_id", *ATTRIBUTES])
    _apply_pending_increment(fact, factors)
    if not factors.has_applied(increment_id):
        activity_df = aggregate_review_activity(measure_hits(reviews), logs)
        spend_df = aggregate_customer_spend(purchases)
        factors.add(
            activity_df.unionByName(spend_df, allowMissingColumns=True), increment_id
        )
        _apply_pending_increment(fact, factors)
    return fact.read_after(increment_id)


def _apply_pending_increment(fact: RunningTotals, factors: RunningTotals) -> None:
    """Apply the delta from the latest ``factors`` increment to ``fact``, unless already applied."""
    increment_id = factors.last_change()
    if increment_id is None or fact.has_applied(increment_id):
        return
    factors_df = factors.unsummed()
    affected_df = checkpoint(
        prefilter_by_keys(
            factors_df, factors_df.filter("is_new").select("customer_id").distinct()
        )
        .groupBy(*factors.keys, "is_new")
        .agg(*(F.sum(name).alias(name) for name in (*MEASURES, *_SPEND_COLUMNS)))
    )
    is_spend = F.isnotnull("purchase_rows")
    spend_df = affected_df.filter(is_spend).select(
        "customer_id", *_SPEND_COLUMNS, "is_new"
    )
    joined_df = join_spend(
        affected_df.filter(~is_spend).drop(*_SPEND_COLUMNS),
        spend_df.withColumnRenamed("is_new", "is_new_spend"),
    )
    delta_df = joined_df.filter(F.col("is_new") | F.col("is_new_spend"))
    fact.add(delta_df.select(*fact.keys, *FACT_MEASURES), increment_id)
