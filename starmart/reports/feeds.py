"""Summaries of the public feeds. Unparseable values are ignored, but their rows are counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from starmart.functions.parsing import parse_bounded_decimal, parse_strictly

SALES_MEASURES = ("retail_sales", "retail_transfers", "warehouse_sales")


def _sum_as_decimal(column: str, scale: int) -> Column:
    return F.sum(
        parse_bounded_decimal(F.col(column), scale).cast(f"decimal(38,{scale})")
    )


def artist_summary(chart: DataFrame) -> DataFrame:
    """Summarize chart entries, songs, months charted, best position and revenue per artist."""
    return (
        chart.filter(F.isnotnull("artist"))
        .groupBy("artist")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("song").alias("songs"),
            F.count_distinct("month").alias("months_charted"),
            F.min(parse_strictly(F.col("position"), IntegerType())).alias(
                "best_position"
            ),
            _sum_as_decimal("indicative_revenue", 9).alias("revenue"),
        )
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Sum cases sold and transferred per month and item type, skipping invalid years and months."""
    year = F.col("report_year")
    month = F.col("report_month")
    totals = [_sum_as_decimal(name, 2).alias(name) for name in SALES_MEASURES]
    return (
        sales.filter(year.rlike(r"\A\d{4}\z") & month.rlike(r"\A(?:0?[1-9]|1[0-2])\z"))
        .withColumns(
            {"report_year": year.try_cast("int"), "report_month": month.try_cast("int")}
        )
        .groupBy("report_year", "report_month", "item_type")
        .agg(F.count("*").alias("item_rows"), *totals)
    )
