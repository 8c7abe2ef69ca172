"""Read delivered text files as numbered lines.

Reading line by line keeps a malformed record from corrupting adjacent records, and lets Spark
divide a file of any size into input splits that are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import storage
from starmart.operators.joins import broadcast_if_small

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_BYTE_ORDER_MARK_BYTES = 3


def _decode_url(url: Column) -> Column:
    return F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))


def file_name_from_url(url: Column) -> Column:
    """Extract the decoded file name from a file URL."""
    return F.substring_index(_decode_url(url), "/", -1)


def _file_metadata_columns() -> dict[str, Column]:
    """Derive ``file_path``, ``file_name`` and ``delivery_id`` from ``_url`` and ``modified_at``.

    The delivery ID distinguishes a new file from an earlier one with the same name.
    """
    path = _decode_url(F.col("_url"))
    delivery_key = F.concat_ws("@", path, F.unix_millis("modified_at"))
    return {
        "file_path": path,
        "file_name": file_name_from_url(F.col("_url")),
        "delivery_id": F.concat(F.lit("file-"), F.md5(delivery_key)),
    }


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``line_text`` and source file metadata from a batch or streaming text source."""
    line = F.col("value")
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        F.col("_metadata.file_path").alias("_url"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("_split"),
        without_cr.alias("line_text"),
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or directory tree as input for ``add_line_numbers``."""
    storage.require_paths(spark, path)
    return with_source_metadata(spark.read.options(**TEXT_OPTIONS).text(path))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Checkpoint lines and add ``file_path``, ``file_name``, ``delivery_id`` and ``line_no``.

    Columns may be added between the scan and this call, so that parsing happens once, but rows
    must not be filtered or shuffled. Each task counts its own input split; only one row per split
    is shuffled to compute the split's line offset.
    """
    indexed_df = storage.checkpoint(
        lines_df.withColumn("_row", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("_url").orderBy("_split")
    )
    splits_df = (
        indexed_df.groupBy("_url", "modified_at", "_split")
        .agg(F.count("*").alias("_lines"), F.max("_row").alias("_last_row"))
        .withColumns(
            {
                "_shift": cumulative_lines - F.col("_last_row"),
                **_file_metadata_columns(),
            }
        )
        .drop("modified_at", "_lines", "_last_row")
    )
    return (
        indexed_df.join(broadcast_if_small(splits_df), ["_url", "_split"])
        .withColumn("line_no", F.col("_row") + F.col("_shift"))
        .drop("_url", "modified_at", "_split", "_row", "_shift")
    )


def list_files(spark: SparkSession, prefix: str) -> DataFrame:
    """List files under ``prefix`` with ``size_bytes`` and ``modified_at``, without opening them.

    Marker, checksum and empty files are excluded.
    """
    storage.require_paths(spark, prefix)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(prefix)
    )
    return (
        files_df.select(
            F.col("_metadata.file_path").alias("_url"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
        .withColumns(_file_metadata_columns())
        .drop("_url")
    )


def file_manifest(spark: SparkSession, prefix: str) -> DataFrame:
    """Build a manifest of the files under ``prefix`` with their sizes and newline counts.

    ``source_table`` is the name of the file's parent directory.
    """
    files_df = list_files(spark, prefix)
    counts_df = (
        spark.read.options(**TEXT_OPTIONS)
        .text(prefix)
        .groupBy(F.col("_metadata.file_path").alias("_url"))
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.octet_length("value")).alias("text_bytes"),
        )
        .withColumn("file_path", _decode_url(F.col("_url")))
    )
    # The reader strips newlines and any BOM; a file one byte short has no trailing newline.
    extra_bytes = F.col("size_bytes") - F.col("text_bytes") - F.col("lines")
    no_trailing_newline = extra_bytes.isin(-1, _BYTE_ORDER_MARK_BYTES - 1)
    return files_df.join(counts_df, "file_path", "left").select(
        F.element_at(F.split("file_path", "/"), -2).alias("source_table"),
        "file_name",
        "size_bytes",
        F.coalesce(F.col("lines") - no_trailing_newline.cast("int"), F.lit(0)).alias(
            "line_count"
        ),
        "modified_at",
    )
