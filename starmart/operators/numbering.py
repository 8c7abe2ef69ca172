"""Gapless sequential IDs in sort order, avoiding the single task of an unpartitioned window.

Rows are range-partitioned, sorted in parallel and checkpointed, because the range boundaries are
sampled and would change on recomputation. Only per-partition row counts are collected; their
cumulative sum gives each partition its starting offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starmart.session import get_shuffle_partitions
from starmart.storage import checkpoint

# monotonically_increasing_id() stores the row position within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1
_MIN_CHUNK_SIZE = 1_000


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_position", F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )


def _partition_offset(counts: Sequence[Row]) -> Column:
    sizes = Counter()
    for row in counts:
        sizes[row["_range"]] += row["count"]
    offsets = accumulate(
        (sizes[index] for index in range(max(sizes, default=0))), initial=0
    )
    return F.lit(list(offsets)).cast("array<bigint>")[F.col("_range")]


def _group_offset(counts: Sequence[Row], group: str) -> Column:
    sizes = Counter()
    for row in counts:
        sizes[row[group]] += row["count"]
    groups = sorted(sizes)
    offsets = list(accumulate((sizes[name] for name in groups[:-1]), initial=0))
    return F.map_from_arrays(F.lit(groups), F.lit(offsets))[F.col(group)]


def add_sequential_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_column: str,
    group: str | None = None,
) -> DataFrame:
    """Add ``id_column``, numbered from 1 by ``order_by``, which must uniquely identify each row.

    If ``group`` names a non-null, low-cardinality column, numbering restarts for each group.
    """
    group_cols = [group] if group else []
    sorted_df = _range_partition_and_sort(df, [*group_cols, *order_by])
    counts = sorted_df.groupBy("_range", *group_cols).count().collect()
    row_number = _partition_offset(counts) + F.col("_position") + 1
    if group and counts:
        row_number -= _group_offset(counts, group)
    return sorted_df.select(row_number.alias(id_column), *df.columns)


def generate_surrogate_keys(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Assign IDs from 1 to the distinct values of ``column``, ascending with null first."""
    return add_sequential_ids(df.select(column).distinct(), [column], id_column)


def number_occurrences(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Number every value in ``column`` from 1, nulls first, giving duplicates consecutive IDs.

    Only per-value counts are shuffled, so frequent values don't cause skew.
    """
    sorted_df = _range_partition_and_sort(
        df.groupBy(column).agg(F.count("*").alias("_copies")), [column]
    )
    counts = sorted_df.groupBy("_range").agg(F.sum("_copies").alias("count")).collect()
    running_total = F.sum("_copies").over(
        Window.partitionBy("_range").orderBy("_position")
    )
    offsets_df = sorted_df.withColumn(
        "_before", _partition_offset(counts) + running_total - F.col("_copies")
    )
    return repeat_rows(offsets_df, "_copies", "_copy").select(
        (F.col("_before") + F.col("_copy")).alias(id_column), column
    )


def repeat_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 1 in ``index_column``.

    A large count n is split into about sqrt(n) chunks, which are exploded in parallel.
    """
    count = F.col(count_column).cast("bigint")
    start = F.col("_chunk_start")
    chunk_size = F.greatest(F.ceil(F.sqrt(count)), F.lit(_MIN_CHUNK_SIZE))
    return (
        df.filter(count > 0)
        .withColumn("_chunk_start", F.explode(F.sequence(F.lit(1), count, chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, start)
        .withColumn(
            index_column,
            F.explode(F.sequence(start, F.least(start + chunk_size - 1, count))),
        )
        .drop("_chunk_start")
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so a group's task receives at most ``k`` rows
    from each input partition.
    """
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        F.col(rank_column) <= k
    )
