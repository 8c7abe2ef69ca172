"""Join the review stream with the log stream.

Either side can arrive arbitrarily late. A stream-stream join would keep both streams in its state
store indefinitely, and send all rows of a skewed key to one task. Instead, incoming rows are stored
in Parquet, partitioned by ID range. IDs increase over time, so a batch touches few partitions, and
only those are joined to it, using the salted batch join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.text import KEYWORD
from starmart.operators.joins import prefilter_by_keys
from starmart.operators.partitions import (
    rebalance_for_write,
    checkpoint_with_partitions,
)
from starmart.plans.matching import join_reviews_with_logs
from starmart.plans.reviews import flag_reviews
from starmart.schemas import LOGS, RAW_REVIEWS
from starmart.sinks import tables
from starmart.streaming.watch import Watch

IDS_PER_RANGE = 1 << 24
# ID ranges wrap around this many buckets, so sparse IDs can't each create a partition.
_NUM_BUCKETS = 1024
_REVIEW_COLUMNS = ("review_id", "user_id", "positive_review")
_LOG_COLUMNS = ("review_id", "log_date", "device", "os", "location", "browser")


def _store_batch_and_load_history(
    batch: DataFrame, name: str, folder: str
) -> DataFrame:
    """Write ``batch`` and return it with a superset of the earlier rows that share its IDs."""
    id_range = F.pmod(
        F.call_function("div", F.col("review_id"), F.lit(IDS_PER_RANGE)), _NUM_BUCKETS
    )
    bucketed_df = batch.withColumns({"id_range": id_range, "batch": F.lit(name)})
    bucketed_df, buckets = checkpoint_with_partitions(bucketed_df, "id_range")
    if not buckets:
        return bucketed_df
    writer = rebalance_for_write(bucketed_df, "id_range").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(folder, "overwrite", partitionBy=["id_range", "batch"])
    reader = batch.sparkSession.read.schema(bucketed_df.schema).option(
        "basePath", folder
    )
    history_df = reader.parquet(*(f"{folder}/id_range={bucket}" for bucket in buckets))
    return prefilter_by_keys(history_df, bucketed_df.select("review_id"))


def _find_new_pairs(history_df: DataFrame, batch: str) -> DataFrame:
    """Return the review-log pairs with at least one side in ``batch``."""
    is_new = F.col("batch") == batch
    is_review = F.col("is_review")
    reviews_df = history_df.filter(is_review).select(
        *_REVIEW_COLUMNS, is_new.alias("is_new_review")
    )
    logs_df = history_df.filter(~is_review).select(
        *_LOG_COLUMNS, is_new.alias("is_new_log")
    )
    return (
        join_reviews_with_logs(reviews_df, logs_df)
        .filter(F.col("is_new_review") | F.col("is_new_log"))
        .drop("is_new_review", "is_new_log")
    )


def match_reviews_with_logs(
    spark: SparkSession,
    reviews: str,
    logs: str,
    table: str,
    watch: Watch,
    keyword: str = KEYWORD,
) -> StreamingQuery:
    """Append each review-log pair to ``table`` exactly once, regardless of arrival order."""
    reviews_df = flag_reviews(watch.rows(spark, reviews, RAW_REVIEWS), keyword)
    logs_df = watch.rows(spark, logs, LOGS).withColumnRenamed("log_id", "review_id")
    combined_df = reviews_df.withColumn("is_review", F.lit(True)).unionByName(
        logs_df.select(*_LOG_COLUMNS, F.lit(False).alias("is_review")),
        allowMissingColumns=True,
    )

    def process_batch(batch: DataFrame, name: str) -> None:
        arrivals_dir = tables.get_table_location(
            batch.sparkSession, f"{table}_arrivals"
        )
        pairs_df = _find_new_pairs(
            _store_batch_and_load_history(batch, name, arrivals_dir), name
        )
        tables.overwrite_partition(pairs_df, table, "batch", name)

    return watch.start(combined_df.filter(F.isnotnull("review_id")), process_batch)
