"""Streaming updates to the star schema: dimensions from logs and the fact table from purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import storage
from starmart.jobs.dimensions import (
    extend_dimensions,
    get_members_for_fact,
    read_members,
)
from starmart.operators.joins import broadcast_if_small, null_safe_join
from starmart.plans.dimensions import (
    ATTRIBUTES,
    MEMBER_KEY,
    unpivot_dimension_values,
    look_up_dimension_ids,
)
from starmart.plans.facts import (
    FACT_KEY,
    FACT_MEASURES,
    join_spend,
    aggregate_review_activity,
)
from starmart.plans.purchases import aggregate_customer_spend
from starmart.plans.reviews import measure_hits
from starmart.schemas import LOGS, PURCHASES
from starmart.sinks import tables
from starmart.sinks.totals import RunningTotals
from starmart.streaming.watch import Watch, parse_batch_number

USAGE_TABLE = "dim_usage"


def grow_dimensions(
    spark: SparkSession, logs: str, schema: str, watch: Watch
) -> StreamingQuery:
    """Insert new dimension members from files arriving in ``logs`` and count usage per member."""

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        combinations_df = storage.checkpoint(batch.groupBy(*ATTRIBUTES).count())
        extend_dimensions(combinations_df, schema, parse_batch_number(batch_name))
        values_df = unpivot_dimension_values(combinations_df, keep=["count"])
        usage_df = values_df.groupBy(*MEMBER_KEY).agg(F.sum("count").alias("log_rows"))
        tables.overwrite_partition(
            usage_df, f"{schema}.{USAGE_TABLE}", "batch", batch_name
        )

    return watch.start(watch.rows(spark, logs, LOGS).select(*ATTRIBUTES), process_batch)


def read_members_with_usage(spark: SparkSession, schema: str) -> DataFrame:
    """Read the members written by ``grow_dimensions``, with their usage counts in ``log_rows``."""
    batch_usage_df = tables.read_table(spark, f"{schema}.{USAGE_TABLE}")
    usage_df = batch_usage_df.groupBy(*MEMBER_KEY).agg(
        F.sum("log_rows").alias("log_rows")
    )
    joined_df = null_safe_join(
        read_members(spark, schema), usage_df, MEMBER_KEY, "left"
    )
    return joined_df.select(
        *MEMBER_KEY, "dim_id", F.zeroifnull("log_rows").alias("log_rows")
    )


def keep_fact_current(
    purchases: str, reviews: DataFrame, logs: DataFrame, table: str, watch: Watch
) -> StreamingQuery:
    """Incrementally update the customer fact table from files arriving in ``purchases``.

    Reviews and logs are static, so their activity is computed once. The measures are additive over
    purchases, so the fact rows computed from a single batch are exactly the delta to apply.
    """
    activity_df = aggregate_review_activity(measure_hits(reviews), logs)
    activity_df = storage.checkpoint(
        look_up_dimension_ids(activity_df, get_members_for_fact(logs, table))
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        spend_df = broadcast_if_small(aggregate_customer_spend(batch))
        delta_df = join_spend(activity_df, spend_df).select(*FACT_KEY, *FACT_MEASURES)
        RunningTotals(delta_df.sparkSession, table, FACT_KEY).add(delta_df, batch_name)

    stream_df = watch.rows(logs.sparkSession, purchases, PURCHASES)
    return watch.start(
        stream_df.select("customer_id", "quantity", "unit_price"), process_batch
    )
