"""Jobs that load public feeds: the music chart and open data with no declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.loading import LoadReport, refresh_table
from starmart.operators.profiling import describe_types, cast_to_inferred_types
from starmart.schemas import CHART
from starmart.sinks import tables
from starmart.sources.csv import read_csv_checked, read_csv_text


def refresh_chart(
    spark: SparkSession, source: str, table: str, strict: bool = False
) -> LoadReport:
    """Overwrite the typed chart table with the valid rows from its CSV feed."""
    return refresh_table(read_csv_checked(spark, source, CHART), table, CHART, strict)


def land_feed(spark: SparkSession, feed: str, table: str) -> DataFrame:
    """Load a CSV feed into a table with types inferred from all rows, and describe its columns."""
    typed_df = cast_to_inferred_types(read_csv_text(spark, feed))
    return describe_types(tables.replace_table(typed_df, table))
