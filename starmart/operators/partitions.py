"""Helpers for repartitioning DataFrames and pruning table partitions."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import storage
from starmart.operators.joins import prefilter_by_keys

# Partition column values as strings, one per partition directory.
PartitionNames = set[str | None]
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Spark reads a few megabytes of Parquet in one task, however costly the rows are to process. A
    table with at least one file or split per core is returned unchanged, without a shuffle.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(files) >= cores:
        return df
    total_bytes = sum(storage.get_size_bytes(spark, unquote(file)) for file in files)
    return df.repartition(cores) if 0 < total_bytes < cores * _MIN_SPLIT_BYTES else df


def rebalance_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance by ``partition_column`` to write fewer files. AQE splits large partitions."""
    return df.hint("rebalance", partition_column)


def collect_partition_names(df: DataFrame, partition_column: str) -> PartitionNames:
    """Collect the distinct values of ``partition_column`` as strings."""
    return {
        name
        for (name,) in df.select(F.col(partition_column).cast("string"))
        .distinct()
        .collect()
    }


def checkpoint_with_partitions(
    df: DataFrame, partition_column: str
) -> tuple[DataFrame, PartitionNames]:
    """Checkpoint ``df`` and collect its partition names in the same pass."""
    # Wrap each name in an array so that collect_set doesn't drop nulls.
    names_metric = F.collect_set(F.array(F.col(partition_column).cast("string")))
    checkpointed_df, collected_names = storage.checkpoint_with_metric(df, names_metric)
    return checkpointed_df, {name for (name,) in collected_names}


def filter_partitions(
    df: DataFrame, partition_column: str, names: PartitionNames
) -> DataFrame:
    """Filter to the named partitions. Partition pruning skips all other files."""
    name = F.col(partition_column).cast("string")
    return df.filter(name.isin(*(names - {None})) | (name.isNull() & (None in names)))


def find_missing_rows(
    source_df: DataFrame, target_df: DataFrame, partition_column: str
) -> DataFrame:
    """Return distinct source rows absent from the target, comparing source columns null-safely."""
    incoming_df, names = checkpoint_with_partitions(source_df, partition_column)
    stored_df = prefilter_by_keys(
        filter_partitions(target_df, partition_column, names), incoming_df
    )
    return (
        stored_df.select(*source_df.columns, F.lit(True).alias("_is_stored"))
        .union(incoming_df.withColumn("_is_stored", F.lit(False)))
        .groupBy(*source_df.columns)
        .agg(F.bool_or("_is_stored").alias("_is_stored"))
        .filter(~F.col("_is_stored"))
        .drop("_is_stored")
    )
