"""Jobs that create, extend and audit the dimension tables of a warehouse schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import storage
from starmart.operators.joins import null_safe_join
from starmart.plans import dimensions as plan
from starmart.plans.dimensions import ATTRIBUTE_DIMENSIONS, DATE, Dimension
from starmart.session import map_concurrently
from starmart.sinks import tables


def _read_dimension_members(
    spark: SparkSession, schema: str, dimension: Dimension
) -> DataFrame:
    return plan.to_members(
        tables.read_table(spark, f"{schema}.{dimension.name}"), dimension
    )


def _union_members(member_dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), member_dfs
    )


def _find_missing_dimensions(
    spark: SparkSession, schema: str, dimensions: Sequence[Dimension]
) -> list[Dimension]:
    return [
        d for d in dimensions if not tables.table_exists(spark, f"{schema}.{d.name}")
    ]


def read_members(spark: SparkSession, schema: str) -> DataFrame:
    """Read the four attribute dimension tables into a single DataFrame of members."""
    return _union_members(
        [_read_dimension_members(spark, schema, d) for d in ATTRIBUTE_DIMENSIONS]
    )


def get_members_for_fact(logs: DataFrame, table: str) -> DataFrame:
    """Return the dimension members in the fact ``table``'s schema, for surrogate key lookups.

    Members of a missing dimension get the keys they would have if it were created from ``logs``.
    """
    spark = logs.sparkSession
    schema = table.partition(".")[0]
    missing_dims = _find_missing_dimensions(spark, schema, ATTRIBUTE_DIMENSIONS)
    existing_dfs = [
        _read_dimension_members(spark, schema, d)
        for d in ATTRIBUTE_DIMENSIONS
        if d not in missing_dims
    ]
    return _union_members(
        [*existing_dfs, plan.build_members(logs, missing_dims)]
        if missing_dims
        else existing_dfs
    )


def create_date_dimension(logs: DataFrame, schema: str) -> DataFrame:
    """Create the date dimension from ``logs`` if it does not exist, and return the table."""
    table = f"{schema}.{DATE.name}"
    return tables.create_table_from(
        logs.sparkSession, table, lambda: plan.build_date_dimension(logs)
    )


def create_dimensions(
    logs: DataFrame, schema: str, dimensions: Sequence[Dimension] = ATTRIBUTE_DIMENSIONS
) -> None:
    """Create any missing attribute dimensions from ``logs``, leaving existing ones unchanged."""
    spark = logs.sparkSession
    missing_dims = _find_missing_dimensions(spark, schema, dimensions)
    if not missing_dims:
        return
    members_df = plan.build_members(logs, missing_dims)

    def write_dimension(dimension: Dimension) -> None:
        dimension_df = plan.to_dimension_table(members_df, dimension)
        tables.replace_table(dimension_df, f"{schema}.{dimension.name}")

    map_concurrently(spark, write_dimension, missing_dims)


def extend_date_dimension(logs: DataFrame, schema: str) -> None:
    """Append new dates from ``logs`` to the date dimension, creating it if needed."""
    spark = logs.sparkSession
    table = f"{schema}.{DATE.name}"
    dates_df = plan.build_date_dimension(logs)
    tables.create_table(spark, table, dates_df.schema)
    existing_df = tables.read_table(spark, table).select(DATE.attribute)
    tables.insert_rows(
        null_safe_join(dates_df, existing_df, [DATE.attribute], "anti"), table
    )


def extend_dimensions(logs: DataFrame, schema: str, load_no: int) -> None:
    """Append new values from ``logs`` to the attribute dimensions, creating them if needed.

    Existing rows are never rewritten, so surrogate keys are stable. New rows are tagged with
    ``load_no``. The load is idempotent: rerunning it adds no rows.
    """
    spark = logs.sparkSession
    for dimension in ATTRIBUTE_DIMENSIONS:
        columns = (
            f"{dimension.id_column} bigint, {dimension.attribute} string, load_no int"
        )
        tables.create_table(
            spark, f"{schema}.{dimension.name}", StructType.fromDDL(columns)
        )
    new_members_df, changed_dim_names = storage.checkpoint_with_metric(
        plan.build_new_members(logs, read_members(spark, schema)),
        F.collect_set("dim_name"),
    )

    def append_members(dimension: Dimension) -> None:
        new_rows_df = plan.to_dimension_table(new_members_df, dimension).withColumn(
            "load_no", F.lit(load_no)
        )
        tables.insert_rows(new_rows_df, f"{schema}.{dimension.name}")

    map_concurrently(
        spark,
        append_members,
        [d for d in ATTRIBUTE_DIMENSIONS if d.name in changed_dim_names],
    )


def audit_lookups(logs: DataFrame, schema: str) -> DataFrame:
    """List the failed dimension lookups in ``logs`` that cause fact rows to be dropped."""
    spark = logs.sparkSession
    dates_df = plan.unpivot_dimension_values(
        tables.read_table(spark, f"{schema}.{DATE.name}"), [DATE]
    )
    members_df = read_members(spark, schema).select(*dates_df.columns).union(dates_df)
    return plan.find_failed_lookups(logs, members_df)
