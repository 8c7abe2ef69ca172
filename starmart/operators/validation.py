"""Row-level validation against a declared schema.

Each check keeps every row and adds ``reason``, which is null for valid rows. ``split_rejects``
then separates valid from rejected rows, so together they always equal the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.parsing import parse_strictly
from starmart.schemas import max_length

MALFORMED = "malformed"


class RejectedRowsError(ValueError):
    """Raised when a strict load encounters an invalid row."""


class ValidationResult(NamedTuple):
    """Valid rows to load, and rejected rows to quarantine with their ``reason``."""

    valid: DataFrame
    rejected: DataFrame

    def require_clean(self, target: str) -> None:
        """Raise ``RejectedRowsError`` with the first rejected row and its reason, if any."""
        row = self.rejected.first()
        if row is not None:
            raise RejectedRowsError(
                f"Cannot load {target}, bad {row['reason']}: {row.asDict()}"
            )


def all_not_null(*columns: str) -> Column:
    """Return true where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down."""
    return reduce(and_, map(F.isnotnull, columns), F.lit(True))


def _with_reject_reason(df: DataFrame, reasons: Sequence[Column]) -> DataFrame:
    existing_reason = (
        F.col("reason") if "reason" in df.columns else F.lit(None).cast("string")
    )
    return df.withColumn("reason", F.coalesce(existing_reason, *reasons))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their declared types. ``reason`` names the first that fails."""
    typed_cols = {field.name: f"_typed_{field.name}" for field in schema}
    parsed_df = df.withColumns(
        {
            typed_cols[field.name]: parse_strictly(F.col(field.name), field.dataType)
            for field in schema
        }
    )
    cast_errors = [
        F.when(F.isnotnull(name) & F.isnull(typed_cols[name]), name)
        for name in typed_cols
    ]
    return (
        _with_reject_reason(parsed_df, cast_errors)
        # The generator blocks predicate pushdown on reason, which would repeat the parsing.
        .withColumn("reason", F.explode(F.array("reason")))
        .withColumns({name: F.col(typed_cols[name]) for name in typed_cols})
        .drop(*typed_cols.values())
    )


def check_lengths(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate lengths in typed rows. ``reason`` names the first column over its maximum length."""
    length_errors = [
        F.when(F.length(field.name) > max_length(field), field.name)
        for field in schema
        if max_length(field)
    ]
    return _with_reject_reason(df, length_errors)


def check_required(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate required columns in typed rows. ``reason`` lists the null ones, comma-separated."""
    missing = [
        F.when(F.isnull(field.name), field.name)
        for field in schema
        if not field.nullable
    ]
    return _with_reject_reason(df, [F.nullif(F.concat_ws(",", *missing), F.lit(""))])


def split_rejects(
    df: DataFrame, columns: Sequence[str], reject_columns: Sequence[str] | None = None
) -> ValidationResult:
    """Split by ``reason``, selecting ``columns``. Rejects use ``reject_columns`` if given."""
    return ValidationResult(
        df.filter(F.isnull("reason")).select(*columns),
        df.filter(F.isnotnull("reason")).select(*(reject_columns or columns), "reason"),
    )


def split_by_required_columns(df: DataFrame, schema: StructType) -> ValidationResult:
    """Split typed rows by whether all required columns are non-null.

    Both filters are pushed down, so the scan for rejects skips Parquet row groups without nulls.
    """
    is_complete = all_not_null(*(field.name for field in schema if not field.nullable))
    return ValidationResult(
        df.filter(is_complete), check_required(df.filter(~is_complete), schema)
    )
