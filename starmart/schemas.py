"""Schemas for all input and warehouse tables.

``VarcharType`` declares a maximum string length and ``nullable=False`` marks a required column.
Spark's file readers enforce neither constraint, so ``operators.validation`` does.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)


def string_schema(*names: str) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def relax_schema(schema: StructType) -> StructType:
    """Return ``schema`` without length or NOT NULL constraints, as Spark's readers require."""
    return StructType(
        [
            StructField(
                field.name, StringType() if max_length(field) else field.dataType
            )
            for field in schema
        ]
    )


def max_length(field: StructField) -> int | None:
    """Return a VARCHAR field's maximum length in characters, or None for other types."""
    return field.dataType.length if isinstance(field.dataType, VarcharType) else None


PURCHASES = StructType(
    [
        StructField("invoice_number", VarcharType(10)),
        StructField("stock_code", VarcharType(20)),
        StructField("detail", VarcharType(1000)),
        StructField("quantity", IntegerType()),
        StructField("invoice_date", TimestampType()),
        StructField("unit_price", DecimalType(8, 3)),
        StructField("customer_id", LongType()),
        StructField("country", VarcharType(20)),
    ]
)

RAW_REVIEWS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("user_id", LongType()),
        StructField("review_str", StringType()),
    ]
)

STAGED_REVIEWS = StructType(
    [
        StructField("user_id", LongType(), nullable=False),
        StructField("positive_review", IntegerType()),
        StructField("review_id", LongType(), nullable=False),
    ]
)

LOGS = StructType(
    [
        StructField("log_id", LongType(), nullable=False),
        StructField("log_date", DateType(), nullable=False),
        *string_schema("device", "os", "location", "browser", "ip", "phone_number"),
    ]
)

RAW_RATINGS = StructType(
    [StructField("log_id", LongType()), StructField("xml", StringType())]
)

CHART = StructType(
    [
        StructField("month", VarcharType(10)),
        StructField("position", IntegerType()),
        StructField("artist", VarcharType(100)),
        StructField("song", VarcharType(100)),
        StructField("indicative_revenue", DecimalType(38, 9)),
        *(
            StructField(market, IntegerType())
            for market in ("us", "uk", "de", "fr", "ca", "au")
        ),
    ]
)

FILE_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

LOADED_FILES = StructType(
    [*string_schema("delivery_id", "file_path"), StructField("load_no", IntegerType())]
)

DATABASE_LOADED_FILES = StructType(
    [StructField("delivery_id", VarcharType(40)), StructField("load_no", IntegerType())]
)

# Purchases appended file by file include lineage columns identifying each row's source.
APPENDED_PURCHASES = StructType(
    [*PURCHASES, *string_schema("file_name", "delivery_id")]
)

STOP_WORDS = string_schema("word")
