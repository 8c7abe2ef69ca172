"""Jobs that each write one table from a directory of Parquet tables.

Each job returns its output table, which is written to ``schema`` (default: a new scratch schema).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import facts
from starmart.jobs.dimensions import create_date_dimension, create_dimensions
from starmart.jobs.loading import get_quarantine_target
from starmart.jobs.warehouse import FACT_TABLE, INPUT_TABLES, PURCHASE_TABLE
from starmart.operators.history import build_attribute_history
from starmart.operators.partitions import repartition_small_scan
from starmart.plans import dimensions
from starmart.plans.purchases import parse_purchase_lines, validate_purchase_lines
from starmart.sinks import tables
from starmart.sources.datasets import read_dataset, read_datasets

# Default run date for fact tables: the day after the last delivery in a data directory.
SNAPSHOT_DATE = date(2023, 5, 1)


def _qualify_table_name(spark: SparkSession, schema: str | None, name: str) -> str:
    return f"{schema or tables.create_scratch_schema(spark)}.{name}"


def _get_attribute_dimension(
    spark: SparkSession,
    data_dir: str,
    schema: str | None,
    dimension: dimensions.Dimension,
) -> DataFrame:
    schema = schema or tables.create_scratch_schema(spark)
    create_dimensions(read_dataset(spark, data_dir, "log_reviews"), schema, [dimension])
    return tables.read_table(spark, f"{schema}.{dimension.name}")


def dim_date(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Return the date dimension, creating it if missing."""
    logs = read_dataset(spark, data_dir, "log_reviews")
    return create_date_dimension(logs, schema or tables.create_scratch_schema(spark))


def dim_devices(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Return the device dimension, creating it if missing."""
    return _get_attribute_dimension(spark, data_dir, schema, dimensions.DEVICES)


def dim_location(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Return the location dimension, creating it if missing."""
    return _get_attribute_dimension(spark, data_dir, schema, dimensions.LOCATION)


def dim_os(spark: SparkSession, data_dir: str, schema: str | None = None) -> DataFrame:
    """Return the operating system dimension, creating it if missing."""
    return _get_attribute_dimension(spark, data_dir, schema, dimensions.OS)


def dim_browser(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Return the browser dimension, creating it if missing."""
    return _get_attribute_dimension(spark, data_dir, schema, dimensions.BROWSER)


def fact_movie_analytics(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Create the customer fact table if missing, with fan-out of purchases by keyword hits."""
    inputs = read_datasets(spark, data_dir, *INPUT_TABLES)
    return facts.create_customer_fact(
        *inputs, _qualify_table_name(spark, schema, FACT_TABLE), run_date
    )


def fact_movie_analytics_safe(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build the customer fact table, counting each purchase and each keyword hit once."""
    inputs = read_datasets(spark, data_dir, *INPUT_TABLES)
    table = _qualify_table_name(spark, schema, f"{FACT_TABLE}_safe")
    return facts.replace_fact_without_fanout(*inputs, table, run_date)


def fact_movie_analytics_all_reviews(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Build the customer fact table over all reviews, so score / count is the positive rate."""
    inputs = read_datasets(spark, data_dir, *INPUT_TABLES)
    table = _qualify_table_name(spark, schema, f"{FACT_TABLE}_all_reviews")
    return facts.replace_fact_without_fanout(
        *inputs, table, run_date, every_review=True
    )


def review_grain_fact(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Build the fact table with one row per logged review, which can be sliced by date."""
    inputs = read_datasets(spark, data_dir, "movie_review", "log_reviews")
    return facts.replace_review_fact(
        *inputs, _qualify_table_name(spark, schema, "fact_review")
    )


def customer_country_history(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with a new version for each country change."""
    purchases = read_dataset(spark, data_dir, "user_purchase")
    history = build_attribute_history(
        purchases, "customer_id", "invoice_date", "country"
    )
    return tables.replace_table(
        history, _qualify_table_name(spark, schema, "dim_customer")
    )


def purchase_load_rejects(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Build the quarantine table of invalid purchase lines and their rejection reasons."""
    lines = parse_purchase_lines(
        repartition_small_scan(read_dataset(spark, data_dir, "purchase_csv"))
    )
    table = _qualify_table_name(spark, schema, get_quarantine_target(PURCHASE_TABLE))
    return tables.replace_table(validate_purchase_lines(lines).rejected, table)
