"""Maintain the month-partitioned log table from incoming XML files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.loading import get_quarantine_target
from starmart.jobs.staging import read_log_files
from starmart.plans.logs import get_latest_logs, log_month, validate_log_lines
from starmart.schemas import LOGS
from starmart.sinks import tables
from starmart.sinks.keyed import KeyedTable, Partitioning


def get_log_table(spark: SparkSession, table: str) -> KeyedTable:
    """Return the log table. Correcting a log's date may move it to another month's partition."""
    partitioning = Partitioning("log_month", log_month(), follows_key=False)
    return KeyedTable(spark, table, ["log_id"], partitioning)


def import_log_history(logs: DataFrame, table: str) -> int:
    """Initialize the log table with flat historical ``logs`` and return the row count."""
    spark = logs.sparkSession
    if (
        tables.table_exists(spark, table)
        and not tables.read_table(spark, table).isEmpty()
    ):
        raise ValueError(f"{table} already holds logs")
    return get_log_table(spark, table).append(logs.select(*LOGS.names), "history")


def _ingest_raw_logs(spark: SparkSession, raw: str, table: str) -> DataFrame:
    """Return logs under ``raw`` with an id and a date, and quarantine other lines idempotently."""
    line_keys = ["delivery_id", "line_no"]
    quarantine_table = get_quarantine_target(table)
    valid, rejected = validate_log_lines(
        read_log_files(spark, raw), "file_name", *line_keys
    )
    tables.create_table(spark, quarantine_table, rejected.schema)
    new_rejects = rejected.join(
        tables.read_table(spark, quarantine_table), line_keys, "anti"
    )
    tables.insert_rows(new_rejects, quarantine_table)
    return valid


def upsert_logs(spark: SparkSession, raw: str, table: str) -> DataFrame:
    """Upsert incoming logs by id, so that corrections replace earlier versions.

    Returns the table, with ``change_type`` indicating how this upsert affected each row.
    """
    incoming_logs = _ingest_raw_logs(spark, raw, table)
    log_table = get_log_table(spark, table)
    change_id = uuid.uuid4().hex
    log_table.upsert(get_latest_logs(incoming_logs), change_id)
    return log_table.read_after(change_id)


def backfill_logs(spark: SparkSession, raw: str, table: str) -> DataFrame:
    """Backfill missing logs into their month partitions and return row counts per month."""
    incoming_logs = _ingest_raw_logs(spark, raw, table)
    log_table = get_log_table(spark, table)
    change_id = uuid.uuid4().hex
    log_table.append_missing(incoming_logs.select(*LOGS.names), change_id)
    is_new = F.col("change_id") == change_id
    return (
        log_table.read()
        .groupBy("log_month")
        .agg(
            F.count_if(~is_new).alias("rows_before"),
            F.count_if(is_new).alias("rows_added"),
            F.count("*").alias("rows_after"),
        )
    )
