"""Approximate frequent items (heavy hitters) using fixed-memory sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch tracking n items overestimates by at most _ERROR_FACTOR * total / n.
_ERROR_FACTOR = 2.625
_SKETCHES_PER_MERGE = 512


def approx_frequent_items(
    rows: DataFrame, column: str, share: float, error: float, per: str | None = None
) -> DataFrame:
    """Return each ``item`` making up at least ``share`` of ``column``, with an estimated ``count``.

    ``total`` is the exact number of non-null values. Counts are never underestimated, and are
    overestimated by at most ``error`` times the total; ``error`` should be less than half of
    ``share``. If ``per`` is given, results are grouped by that column. Each task sketches its own
    rows, and the sketches are merged in two stages so that no single task has to merge them all.
    """
    group_cols = [per] if per else []
    max_tracked = F.lit(math.ceil(_ERROR_FACTOR / error))
    top_k = F.lit(math.ceil(1 / (share - error)))
    sketch = F.call_function("approx_top_k_accumulate", F.col(column), max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        rows.filter(F.isnotnull(column))
        .withColumn(
            "_merge_group", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy(*group_cols, "_merge_group")
        .agg(F.count("*").alias("total"), sketch.alias("sketch"))
        # Grouping by a constant returns no rows for empty input; merging zero sketches would fail.
        .groupBy(per or F.lit(True))
        .agg(
            F.sum("total").alias("total"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "items"
            ),
        )
        .select(*group_cols, F.inline("items"), "total")
        .filter(F.col("count") >= share * F.col("total"))
    )
