"""Parquet and CSV directory sinks, where each task writes its own part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from starmart import storage
from starmart.functions.dates import format_utc_timestamp
from starmart.functions.parsing import Dialect
from starmart.operators.partitions import rebalance_for_write, find_missing_rows
from starmart.sources.csv import csv_options

# Prefixes of the files and directories left behind by an interrupted write.
_OUTPUT_PREFIXES = ("part-", "_temporary", "__magic", ".spark-staging")
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"
# Most readers cannot split multiline CSV files, so cap the number of rows per file.
ROWS_PER_CSV_FILE = 1_000_000


def _safe_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite writer, refusing to replace unrelated files in a mistyped ``folder``."""
    spark = rows.sparkSession
    if not storage.is_write_complete(spark, folder):
        for name in storage.list_child_names(spark, folder):
            if not name.startswith(_OUTPUT_PREFIXES):
                raise FileExistsError(
                    f"Will not replace {folder}: {name} is not earlier output"
                )
    return rows.write.mode("overwrite")


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as Parquet, overwriting previous output."""
    _safe_overwrite_writer(rows, folder).parquet(folder)


def write_csv(rows: DataFrame, folder: str, dialect: Dialect = Dialect()) -> None:
    """Write ``rows`` losslessly as UTF-8 CSV files, overwriting previous output.

    Nulls are written as unquoted empty fields and empty strings as quoted ones. Timestamps keep
    their microseconds and offset. A null in a single-column DataFrame fails the export, because
    Spark's writer would drop the resulting empty line.
    If ``dialect`` has no leading rows, the output is formatted for bulk loading: no header, and
    timestamps in UTC without an offset.
    """
    if len(rows.columns) == 1:
        error_message = (
            f"Cannot write a null as the only field of a CSV line in {folder}"
        )
        rows = rows.filter(F.assert_true(rows[0].isNotNull(), error_message).isNull())
    if not dialect.leading_rows:
        timestamp_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
        rows = rows.withColumns(
            {name: format_utc_timestamp(rows[name]) for name in timestamp_cols}
        )
    options = csv_options(dialect) | {"emptyValue": 2 * dialect.quote}
    writer = _safe_overwrite_writer(rows, folder).options(
        **options, maxRecordsPerFile=ROWS_PER_CSV_FILE
    )
    writer.csv(folder, lineSep="\n", timestampFormat=_TIMESTAMP_FORMAT)


def append_missing(rows: DataFrame, folder: str, partition_col: str) -> None:
    """Append the distinct ``rows`` not already present in a partitioned Parquet directory."""
    spark = rows.sparkSession
    storage.make_folder(spark, folder)
    storage.isolate_aborted_writes(spark)
    new_rows = find_missing_rows(
        rows, spark.read.schema(rows.schema).parquet(folder), partition_col
    )
    rebalance_for_write(new_rows, partition_col).write.mode("append").partitionBy(
        partition_col
    ).parquet(folder)
