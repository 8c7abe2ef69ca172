"""Streaming jobs that maintain running totals in tables.

Late data always counts, so no watermark could ever finalize a total. The table is therefore the
only state: each batch is aggregated separately and added to it. A streaming aggregation would
duplicate the table in its state store, and Spark would run it without adaptive query execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.text import KEYWORD
from starmart.plans.purchases import aggregate_daily_spend
from starmart.plans.reviews import aggregate_user_totals
from starmart.schemas import PURCHASES, RAW_REVIEWS
from starmart.sinks.totals import RunningTotals
from starmart.streaming.watch import Watch


def maintain_review_scores(
    spark: SparkSession, reviews: str, table: str, watch: Watch, keyword: str = KEYWORD
) -> StreamingQuery:
    """Classify reviews arriving in the ``reviews`` directory and maintain per-user totals."""

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        scores = RunningTotals(batch.sparkSession, table, ["user_id"])
        scores.add(aggregate_user_totals(batch, keyword), batch_name)

    return watch.start(
        watch.rows(spark, reviews, RAW_REVIEWS).drop("review_id"), process_batch
    )


def maintain_daily_revenue(
    spark: SparkSession, purchases: str, table: str, watch: Watch
) -> StreamingQuery:
    """Maintain revenue per UTC day and country from the ``purchases`` directory.

    A late-arriving invoice updates the total for its invoice date, however old that date is.
    """

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        revenue = RunningTotals(batch.sparkSession, table, ["invoice_day", "country"])
        revenue.add(aggregate_daily_spend(batch, "country"), batch_name)

    stream_df = watch.rows(spark, purchases, PURCHASES)
    return watch.start(
        stream_df.select("invoice_date", "country", "quantity", "unit_price"),
        process_batch,
    )
