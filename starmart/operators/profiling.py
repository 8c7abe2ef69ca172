"""Column profiling and type inference over all rows, without sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from starmart.functions.parsing import parse_strictly

# Each type can hold every value of the ones before it.
_TYPE_WIDENING_ORDER = (LongType(), DoubleType(), StringType())


def _quoted_column(name: str) -> Column:
    """Reference a column by its quoted name, as external feeds may use dots or spaces in names."""
    return F.col("`{}`".format(name.replace("`", "``")))


def _null_if_empty(field: StructField) -> Column:
    value = _quoted_column(field.name)
    return F.nullif(value, F.lit("")) if field.dataType == StringType() else value


def infer_types(df: DataFrame) -> StructType:
    """Infer the narrowest type (bigint, double or string) that fits each string column's values.

    Null and empty values are ignored. A column with no other values defaults to string.
    """

    def infer_type_index(field: StructField) -> Column:
        candidates = [
            F.when(F.isnotnull(parse_strictly(_null_if_empty(field), data_type)), index)
            for index, data_type in enumerate(_TYPE_WIDENING_ORDER)
        ]
        return F.coalesce(
            F.max(F.coalesce(*candidates)), F.lit(len(_TYPE_WIDENING_ORDER) - 1)
        )

    type_indices = df.agg(*map(infer_type_index, df.schema)).first()
    return StructType(
        [
            StructField(name, _TYPE_WIDENING_ORDER[i])
            for name, i in zip(df.columns, type_indices)
        ]
    )


def cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to their inferred types without losing rows or values."""
    schema = infer_types(df)
    return df.select(
        [_quoted_column(f.name).try_cast(f.dataType).alias(f.name) for f in schema]
    )


def describe_types(df: DataFrame) -> DataFrame:
    """Return each column's type, row count and count of non-null, non-empty values."""
    summaries = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("inferred_type"),
            F.count("*").alias("row_count"),
            F.count(_null_if_empty(field)).alias("present_count"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and maximum string length.

    Each column is scanned and aggregated separately. On Parquet this reads no more than one full
    scan, whereas multiple distinct counts in one aggregation would copy every row once per count.
    """

    def profile_column(field: StructField) -> DataFrame:
        max_length = (
            F.max(F.length("value")) if field.dataType == StringType() else F.lit(None)
        )
        value_counts = df.groupBy(_quoted_column(field.name).alias("value")).count()
        return value_counts.agg(
            F.lit(field.name).alias("column_name"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            max_length.cast("int").alias("max_length"),
        )

    return reduce(DataFrame.union, map(profile_column, df.schema))
