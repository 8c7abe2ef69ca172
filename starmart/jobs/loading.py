"""Shared load helpers: per-target quarantine, strict mode and load reports."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from starmart.operators.validation import ValidationResult
from starmart.session import run_concurrently
from starmart.sinks import tables

log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Counts of the rows written and rejected by a load."""

    rows_loaded: int
    rows_rejected: int


def get_quarantine_target(target: str) -> str:
    """Return the quarantine table name or path for rows rejected from ``target``."""
    return f"{target.rstrip('/')}_quarantine"


def refill_table(rows: DataFrame, table: str, columns: StructType | None = None) -> int:
    """Overwrite ``table`` with ``rows``, creating it if needed, and return the row count.

    Existing rows remain readable until the write completes, so a failed write does not lose them.
    """
    spark = rows.sparkSession
    tables.create_table(spark, table, columns or rows.schema)
    has_data_files = bool(tables.read_table(spark, table).inputFiles())
    return (tables.replace_rows if has_data_files else tables.insert_rows)(rows, table)


def refresh_table(
    validation: ValidationResult, table: str, columns: StructType, strict: bool
) -> LoadReport:
    """Overwrite a typed table with the valid rows and its quarantine with the rejected rows.

    With ``strict``, any rejected row fails the load before anything is modified.
    """
    if strict:
        validation.require_clean(table)
    spark = validation.valid.sparkSession
    tables.create_table(spark, table, columns)
    loaded_count, rejected_count = run_concurrently(
        spark,
        lambda: refill_table(validation.valid, table),
        lambda: refill_table(validation.rejected, get_quarantine_target(table)),
    )
    log.info(
        "Refreshed %s with %s rows and set %s aside",
        table,
        loaded_count,
        rejected_count,
    )
    return LoadReport(loaded_count, rejected_count)


def write_load(
    validation: ValidationResult, table: str, columns: StructType, load_no: int
) -> LoadReport:
    """Write one load to a typed table and its quarantine, both partitioned by ``load_no``.

    Rerunning a load overwrites its partition, so retries cannot create duplicates.
    """
    valid_df, rejected_df = validation
    partitioned_schema = StructType([*columns, StructField("load_no", IntegerType())])
    tables.create_table(valid_df.sparkSession, table, partitioned_schema, "load_no")
    counts = run_concurrently(
        valid_df.sparkSession,
        lambda: tables.overwrite_partition(valid_df, table, "load_no", load_no),
        lambda: tables.overwrite_partition(
            rejected_df, get_quarantine_target(table), "load_no", load_no
        ),
    )
    return LoadReport(*counts)
