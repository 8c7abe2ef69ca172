"""Load staged data into the star schema.

The staging directory has one subdirectory per input, named after its target table.
"""

from __future__ import annotations

import logging
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas, storage
from starmart.jobs.dimensions import (
    create_date_dimension,
    create_dimensions,
    read_members,
)
from starmart.jobs.loading import LoadReport, refill_table, refresh_table
from starmart.jobs.transfers import export_table
from starmart.operators.validation import split_by_required_columns
from starmart.plans.dimensions import DATE, filter_logs_by_known_dates
from starmart.plans.facts import build_customer_fact, detect_fact_drift
from starmart.plans.reviews import measure_staged
from starmart.session import run_concurrently, map_concurrently
from starmart.sinks import tables
from starmart.sources.lines import list_files
from starmart.sources.staged import read_staged

log = logging.getLogger(__name__)

PURCHASE_TABLE = "user_purchase"
REVIEW_TABLE = "movie_review"
LOG_TABLE = "log_reviews"
FACT_TABLE = "fact_movie_analytics"
INPUT_TABLES = {
    PURCHASE_TABLE: schemas.relax_schema(schemas.PURCHASES),
    REVIEW_TABLE: schemas.STAGED_REVIEWS,
    LOG_TABLE: schemas.LOGS,
}


def load_reviews_and_logs(
    spark: SparkSession,
    stage: str,
    schema: str,
    strict: bool = False,
    file_format: str = "parquet",
) -> dict[str, LoadReport]:
    """Overwrite the review and log tables with the staged rows that have all required values.

    With ``strict``, a missing required value fails the load before either table is modified.
    """
    validated = {}
    for name in (REVIEW_TABLE, LOG_TABLE):
        staged = read_staged(spark, f"{stage}/{name}", INPUT_TABLES[name], file_format)
        validated[name] = split_by_required_columns(staged, INPUT_TABLES[name])
        if strict:
            validated[name].require_clean(f"{schema}.{name}")

    def load_table(name: str) -> LoadReport:
        return refresh_table(
            validated[name], f"{schema}.{name}", INPUT_TABLES[name], strict=False
        )

    return dict(zip(validated, map_concurrently(spark, load_table, validated)))


def load_warehouse(
    spark: SparkSession,
    stage: str,
    purchases: DataFrame,
    schema: str,
    strict: bool = False,
    file_format: str = "parquet",
) -> DataFrame:
    """Reload the review and log tables from staging, append ``purchases`` and return row counts."""
    reports = load_reviews_and_logs(spark, stage, schema, strict, file_format)
    table = f"{schema}.{PURCHASE_TABLE}"
    tables.create_table(spark, table, INPUT_TABLES[PURCHASE_TABLE])
    reports[PURCHASE_TABLE] = LoadReport(
        tables.insert_rows(purchases, table), rows_rejected=0
    )
    counts = [
        {
            "table_name": name,
            "rows_offered": report.rows_loaded + report.rows_rejected,
            "rows_rejected": report.rows_rejected,
            "rows_loaded": report.rows_loaded,
        }
        for name, report in reports.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(counts))


def fact_from_tables(
    spark: SparkSession, schema: str, run_date: date | None = None
) -> DataFrame:
    """Build the customer fact from the three input tables and five dimensions in ``schema``."""
    purchases, reviews, logs, dates = (
        tables.read_table(spark, f"{schema}.{name}")
        for name in (*INPUT_TABLES, DATE.name)
    )
    return build_customer_fact(
        purchases,
        measure_staged(reviews),
        filter_logs_by_known_dates(logs, dates),
        read_members(spark, schema),
        run_date,
    )


def build_warehouse(
    spark: SparkSession,
    stage: str,
    schema: str,
    export: str,
    run_date: date | None = None,
    file_format: str = "csv",
) -> None:
    """Load staged files, create missing dimension and fact tables, and export the fact table.

    Existing dimension and fact tables are left unchanged, so a rerun resumes an interrupted build.
    """
    storage.require_paths(spark, *(f"{stage}/{name}" for name in INPUT_TABLES))
    num_files, total_bytes = (
        list_files(spark, stage).agg(F.count("*"), F.sum("size_bytes")).first()
    )
    log.info(
        "Loading %s staged files of %s bytes from %s", num_files, total_bytes, stage
    )

    def load_table(name: str) -> None:
        staged = read_staged(spark, f"{stage}/{name}", INPUT_TABLES[name], file_format)
        refill_table(staged, f"{schema}.{name}", INPUT_TABLES[name])

    map_concurrently(spark, load_table, INPUT_TABLES)
    logs = tables.read_table(spark, f"{schema}.{LOG_TABLE}")
    run_concurrently(
        spark,
        lambda: create_date_dimension(logs, schema),
        lambda: create_dimensions(logs, schema),
    )
    fact_table = f"{schema}.{FACT_TABLE}"
    tables.create_table_from(
        spark, fact_table, lambda: fact_from_tables(spark, schema, run_date)
    )
    export_table(spark, fact_table, export)


def audit_fact(spark: SparkSession, schema: str) -> DataFrame:
    """Return the rows that differ between the stored fact table and a rebuild from current data.

    A fact table that is only created if missing goes stale with later loads; this shows the drift.
    """
    stored_fact = tables.read_table(spark, f"{schema}.{FACT_TABLE}")
    return detect_fact_drift(stored_fact, fact_from_tables(spark, schema))
