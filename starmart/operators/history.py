"""Attribute history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.validation import all_not_null
from starmart.storage import checkpoint

_SECONDS_PER_HOUR = 3_600


def build_attribute_history(
    df: DataFrame, key: str, timestamp_col: str, attribute_col: str
) -> DataFrame:
    """Build one row per key and interval during which ``attribute_col`` was unchanged.

    Returns the key, ``version_no`` (starting at 1), the attribute, ``valid_from`` and ``valid_to``,
    which is null for the current version. Timestamp ties resolve to the minimum value. Rows with a
    null in any of the three input columns are ignored.

    To avoid sorting a key's full history in one task, changes are first detected within each hour.
    A second window, over one summary row per key and hour, then merges runs across hours.
    """
    hour_window = Window.partitionBy(key, "_hour").orderBy("valid_from")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = checkpoint(
        df.filter(all_not_null(key, timestamp_col, attribute_col))
        .groupBy(key, F.col(timestamp_col).alias("valid_from"))
        .agg(F.min(attribute_col).alias(attribute_col))
        .withColumn("_hour", F.floor(F.unix_seconds("valid_from") / _SECONDS_PER_HOUR))
        .withColumn("_before", F.lag(attribute_col).over(hour_window))
        .filter(~F.col(attribute_col).eqNullSafe(F.col("_before")))
        .select(
            key,
            "_hour",
            attribute_col,
            "valid_from",
            F.row_number().over(hour_window).alias("_run"),
            F.lead("valid_from").over(hour_window).alias("_next_run_from"),
            F.count("*").over(full_hour_window).alias("_runs"),
            F.last(attribute_col).over(full_hour_window).alias("_closing_value"),
        )
    )

    # An hour's first run is not a new version if it matches the previous hour's closing value.
    key_window = Window.partitionBy(key).orderBy("_hour")
    later_hours_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col(attribute_col).eqNullSafe(
        F.lag("_closing_value").over(key_window)
    )
    first_change = F.when(F.col("_carried") == 1, F.col("_next_run_from")).otherwise(
        F.col("valid_from")
    )
    hourly_summary = (
        runs.filter(F.col("_run") == 1)
        .withColumn("_carried", is_continuation.cast("int"))
        .withColumn(
            "_versions_so_far",
            F.sum(F.col("_runs") - F.col("_carried")).over(key_window),
        )
        .withColumn("_next_hour_from", F.min(first_change).over(later_hours_window))
        .filter(F.col("_runs") > F.col("_carried"))
        .select(key, "_hour", "_carried", "_versions_so_far", "_next_hour_from")
    )
    return (
        runs.join(hourly_summary, [key, "_hour"])
        .filter(F.col("_run") > F.col("_carried"))
        .select(
            key,
            (F.col("_versions_so_far") - F.col("_runs") + F.col("_run")).alias(
                "version_no"
            ),
            attribute_col,
            "valid_from",
            F.coalesce("_next_run_from", "_next_hour_from").alias("valid_to"),
        )
    )
