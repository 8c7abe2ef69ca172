"""Streaming ingestion of purchase and log files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart import storage
from starmart.functions.parsing import Dialect
from starmart.jobs.deliveries import Deliveries
from starmart.jobs.loading import get_quarantine_target
from starmart.jobs.purchases import append_purchase_files
from starmart.plans.logs import log_month, parse_log_lines, validate_log_lines
from starmart.sinks.files import append_missing, write_parquet
from starmart.sources.lines import add_line_numbers
from starmart.streaming.inbox import Inbox
from starmart.streaming.watch import Watch


def _start_stream(
    inbox: Inbox, watch: Watch, process_batch: Callable[[DataFrame, str], None]
) -> StreamingQuery:
    inbox.claim()
    query = watch.start(watch.lines(inbox.spark, inbox.claimed), process_batch)
    if watch.interval:
        inbox.keep_claiming(query)
    return query


def ingest_purchase_files(
    spark: SparkSession,
    raw: str,
    table: str,
    archive: str,
    watch: Watch,
    dialect: Dialect = Dialect(),
) -> StreamingQuery:
    """Append each CSV file under ``raw`` to ``table`` exactly once, then move it to ``archive``.

    Invalid lines go to the table's quarantine. A new delivery may reuse an earlier file name.
    Files stay in ``<raw>/claimed`` until their rows are written; the run fails if one goes missing.
    """
    storage.require_outside(spark, archive, raw)
    inbox = Inbox(spark, raw)
    deliveries = Deliveries(spark, inbox.claimed, table, archive, in_own_folders=True)
    inbox.require_intact()

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        inbox.require_intact()
        append_purchase_files(batch, deliveries, table, dialect)

    return _start_stream(inbox, watch, process_batch)


def flatten_log_files(
    spark: SparkSession, raw: str, stage: str, watch: Watch
) -> StreamingQuery:
    """Append log records from the XML files under ``raw`` to ``stage``, skipping redelivered ones.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store. Instead,
    ``stage`` is partitioned by month and each batch is deduplicated against the partitions it
    touches. Files stay in ``<raw>/claimed``, so new deliveries can reuse their names.
    """

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        valid_df, rejected_df = validate_log_lines(
            add_line_numbers(parse_log_lines(batch))
        )
        write_parquet(rejected_df, f"{get_quarantine_target(stage)}/batch={batch_name}")
        append_missing(
            valid_df.withColumn("log_month", log_month()), stage, "log_month"
        )

    return _start_stream(Inbox(spark, raw), watch, process_batch)
