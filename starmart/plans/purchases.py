"""Parse raw purchase lines into typed rows and aggregate customer spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.functions.dates import to_utc_date
from starmart.functions.parsing import Dialect, split_csv_fields, unquote
from starmart.operators.validation import (
    MALFORMED,
    ValidationResult,
    cast_to_schema,
    split_rejects,
)
from starmart.schemas import FILE_LINES, PURCHASES


def parse_purchase_lines(lines: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Add typed purchase columns, setting ``reason`` if ``line_text`` fails to parse.

    No rows are dropped. ``line_text`` is retained only for invalid lines.
    """
    fields = F.col("_fields")
    values = {
        name: unquote(fields[i], dialect.quote)
        for i, name in enumerate(PURCHASES.names)
    }
    untyped_df = (
        lines.withColumn(
            "_fields", split_csv_fields(F.col("line_text"), len(PURCHASES), dialect)
        )
        .withColumns({**values, "reason": F.when(F.isnull("_fields"), MALFORMED)})
        .drop("_fields")
    )
    rejected_text = F.when(F.isnotnull("reason"), F.col("line_text"))
    return cast_to_schema(untyped_df, PURCHASES).withColumn("line_text", rejected_text)


def is_data_line(dialect: Dialect = Dialect()) -> Column:
    """Return true for parsed, numbered lines that follow the header rows and aren't empty."""
    return (F.col("line_no") > dialect.leading_rows) & ~F.col("line_text").eqNullSafe(
        ""
    )


def validate_purchase_lines(
    parsed_df: DataFrame, *lineage_columns: str, dialect: Dialect = Dialect()
) -> ValidationResult:
    """Split parsed, numbered lines into purchases and rejects. Both keep ``lineage_columns``."""
    reject_columns = list(dict.fromkeys([*FILE_LINES.names, *lineage_columns]))
    return split_rejects(
        parsed_df.filter(is_data_line(dialect)),
        [*PURCHASES.names, *lineage_columns],
        reject_columns,
    )


def _spend_measures() -> list[Column]:
    return [
        F.count("*").alias("purchase_rows"),
        money.sum_spend().alias("amount_spent"),
    ]


def aggregate_customer_spend(purchases: DataFrame) -> DataFrame:
    """Compute ``purchase_rows`` and ``amount_spent`` for each non-null ``customer_id``."""
    customer_purchases = purchases.filter(F.isnotnull("customer_id"))
    return customer_purchases.groupBy("customer_id").agg(*_spend_measures())


def aggregate_daily_spend(purchases: DataFrame, group_by: str) -> DataFrame:
    """Compute ``purchase_rows`` and ``amount_spent`` per UTC ``invoice_day`` and ``group_by``."""
    return (
        purchases.filter(F.isnotnull("invoice_date"))
        .groupBy(to_utc_date(F.col("invoice_date")).alias("invoice_day"), group_by)
        .agg(*_spend_measures())
    )
