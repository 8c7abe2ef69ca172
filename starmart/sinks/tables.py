"""Parquet tables in the Spark catalog, named ``schema.table``.

A table's files lie in a folder of its name under the schema's location. A session whose catalog
doesn't know a finished table finds it there again, so jobs can resume without a metastore.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import storage

# Directory names don't encode a partition column's type, so partitioned tables store it here.
_DEFINITION_FILE = "_definition.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _split_table_name(table: str) -> list[str]:
    if not re.fullmatch(r"\w+\.\w+", table, re.ASCII):
        raise ValueError(f"Expected a table name like schema.table, got {table!r}")
    return table.lower().split(".")


def _get_schema_location(spark: SparkSession, schema: str) -> str:
    return unquote(spark.catalog.getDatabase(schema).locationUri)


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create ``schema`` if it doesn't exist, at ``location`` or in Spark's warehouse directory."""
    location = location and storage.qualify_path(spark, location)
    if not spark.catalog.databaseExists(schema):
        location_clause = "LOCATION :location" if location else ""
        statement = f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) {location_clause}"
        spark.sql(statement, {"schema": schema, "location": location})
    elif location and location != storage.qualify_path(
        spark, _get_schema_location(spark, schema)
    ):
        raise ValueError(
            f"Schema {schema} is at {_get_schema_location(spark, schema)}, not {location}"
        )


def create_scratch_schema(spark: SparkSession) -> str:
    """Create an empty schema in the shared scratch space and return its name."""
    schema = f"scratch_{uuid.uuid4().hex[:12]}"
    create_schema(spark, schema, storage.new_scratch_path(spark, "warehouse"))
    return schema


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the storage path for ``table``, creating its schema if needed."""
    schema, name = _split_table_name(table)
    create_schema(spark, schema)
    return f"{_get_schema_location(spark, schema)}/{name}"


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether ``table`` exists, restoring its catalog entry if it is complete on disk."""
    if spark.catalog.tableExists(table):
        return True
    location = get_table_location(spark, table)
    if storage.exists(spark, f"{location}/{_DEFINITION_FILE}"):
        definition = json.loads(
            storage.read_text_file(spark, f"{location}/{_DEFINITION_FILE}")
        )
        create_table(
            spark,
            table,
            StructType.fromJson(definition["columns"]),
            definition["partition_by"],
        )
    elif version := get_view_version(spark, table):
        _register_view(spark, table, version)
    elif storage.is_write_complete(spark, location):
        create_table(spark, table, spark.read.parquet(location).schema)
    else:
        return False
    return True


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read ``table`` so that writes from other sessions are visible."""
    if not table_exists(spark, table):
        raise FileNotFoundError(
            f"Table {table} does not exist at {get_table_location(spark, table)}"
        )
    spark.catalog.refreshTable(table)
    return spark.table(table)


def create_table(
    spark: SparkSession,
    table: str,
    table_schema: StructType,
    partition_by: str | None = None,
) -> None:
    """Create ``table`` and its schema if they don't exist. Writes enforce VARCHAR lengths."""
    if spark.catalog.tableExists(table):
        return
    location = get_table_location(spark, table)
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in table_schema
    )
    statement = f"CREATE TABLE {table} ({columns_ddl}) USING parquet LOCATION :folder"
    if partition_by:
        statement += f" PARTITIONED BY ({partition_by}) OPTIONS (partitionOverwriteMode 'DYNAMIC')"
    storage.make_folder(spark, location)
    spark.sql(statement, {"folder": location})
    if partition_by and storage.exists(spark, f"{location}/{_DEFINITION_FILE}"):
        spark.catalog.recoverPartitions(table)
    elif partition_by:
        definition = {"columns": table_schema.jsonValue(), "partition_by": partition_by}
        storage.write_note(
            spark, f"{location}/{_DEFINITION_FILE}", json.dumps(definition)
        )


def create_table_from(
    spark: SparkSession, table: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return ``table``, creating it from the result of ``build`` if it doesn't exist."""
    if not table_exists(spark, table):
        replace_table(build(), table)
    return read_table(spark, table)


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Create or replace ``table`` with the data and columns of ``rows``, and return it.

    New files are fully written before the swap, so a failed write leaves an existing table intact.
    """
    spark = rows.sparkSession
    location = get_table_location(spark, table)
    if table_exists(spark, table):
        with storage.replacement(spark, location) as staging_dir:
            rows.write.parquet(staging_dir)
            spark.sql(f"DROP TABLE {table}")
        create_table(spark, table, rows.schema)
    else:
        rows.write.saveAsTable(table, "parquet", "overwrite", path=location)
    return spark.table(table)


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    return {row[0]: row[1] for row in spark.sql(f"DESC EXTENDED {table}").collect()}


def _write_and_count(rows: DataFrame, write: Callable[[DataFrame], object]) -> int:
    observation = Observation()
    write(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def insert_rows(rows: DataFrame, table: str, overwrite: bool = False) -> int:
    """Insert ``rows`` into an existing table by column name and return the number written.

    With ``overwrite``, existing rows are replaced and the table definition is preserved.
    """
    storage.isolate_aborted_writes(rows.sparkSession)
    aligned = rows.select(*rows.sparkSession.table(table).columns)
    return _write_and_count(aligned, lambda df: df.write.insertInto(table, overwrite))


def replace_rows(rows: DataFrame, table: str) -> int:
    """Overwrite an existing unpartitioned table with ``rows`` and return the row count.

    The table definition is preserved. Rows are first written to a staging table whose files are
    then swapped in, so a failed write leaves the table intact.
    """
    spark = rows.sparkSession
    staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
    with storage.replacement(
        spark, _describe_table(spark, table)["Location"]
    ) as staging_dir:
        storage.make_folder(spark, staging_dir)
        spark.sql(
            f"CREATE TABLE {staging_table} LIKE {table} LOCATION :folder",
            {"folder": staging_dir},
        )
        try:
            row_count = insert_rows(rows, staging_table)
        finally:
            spark.sql(f"DROP TABLE {staging_table}")
    spark.catalog.refreshTable(table)
    return row_count


def replace_partitions(rows: DataFrame, table: str) -> int:
    """Dynamically overwrite only the partitions present in ``rows`` and return the row count."""
    details = _describe_table(rows.sparkSession, table)
    if (
        "partitionoverwritemode=dynamic"
        not in details.get("Storage Properties", "").lower()
    ):
        raise ValueError(
            f"{table} was not created for partition-wise writes and would be wiped"
        )
    return insert_rows(rows, table, overwrite=True)


def overwrite_partition(
    rows: DataFrame, table: str, column: str, value: str | int
) -> int:
    """Overwrite the ``column=value`` partition of ``table`` with ``rows``.

    The table is created if needed. The write is idempotent, so retries cannot duplicate rows.
    Returns the row count.
    """
    spark = rows.sparkSession
    create_table(spark, table, rows.withColumn(column, F.lit(value)).schema, column)
    aligned = rows.select(*spark.table(table).drop(column).columns)
    statement = (
        f"INSERT OVERWRITE {table} PARTITION ({column} = :value) SELECT * FROM {{rows}}"
    )
    return _write_and_count(
        aligned, lambda df: spark.sql(statement, {"value": value}, rows=df)
    )


def clear_partition(
    spark: SparkSession, table: str, column: str, value: str | None
) -> None:
    """Delete all rows from the ``column=value`` partition of ``table``."""
    fields = spark.table(table).drop(column).schema
    empty_df = spark.range(0).select(
        [F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )
    if value is None:
        # A SQL partition spec cannot reference the null partition of a numeric column.
        partition_dir = f"{get_table_location(spark, table)}/{column}={_NULL_PARTITION}"
        empty_df.write.mode("overwrite").parquet(partition_dir)
    else:
        overwrite_partition(empty_df, table, column, value)


def _read_view_metadata(spark: SparkSession, view: str, version: int) -> dict[str, str]:
    return json.loads(
        storage.read_text_file(
            spark, f"{get_table_location(spark, view)}/_view/{version}"
        )
    )


def _register_view(spark: SparkSession, view: str, version: int) -> None:
    metadata = _read_view_metadata(spark, view, version)
    read_table(spark, metadata["reads"])
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {metadata['query']}")


def get_view_version(spark: SparkSession, view: str) -> int:
    """Return the latest version number of ``view``, or 0 if it has never been published."""
    return storage.find_last_sequence_number(
        spark, f"{get_table_location(spark, view)}/_view/"
    )


def get_view_label(spark: SparkSession, view: str, version: int) -> str:
    """Return the label that the given version of ``view`` was published with."""
    return _read_view_metadata(spark, view, version)["label"]


def publish_view(
    spark: SparkSession, view: str, query: str, reads: str, label: str
) -> None:
    """Create or replace ``view`` and persist its definition for later sessions.

    ``reads`` names the single source table of ``query``.
    """
    path = (
        f"{get_table_location(spark, view)}/_view/{get_view_version(spark, view) + 1}"
    )
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    storage.write_note(
        spark, path, json.dumps({"query": query, "reads": reads, "label": label})
    )


def list_partition_values(spark: SparkSession, table: str) -> list[str]:
    """List the values of a table's only partition column from the catalog, without a file scan."""
    partitions = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [unquote(spec.partition("=")[2]) for (spec,) in partitions]
