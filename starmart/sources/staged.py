"""Reader for files that an upstream job staged for the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart import schemas, storage
from starmart.sources.csv import read_csv_typed


def read_staged(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read staged ``parquet`` or ``csv`` files with the given schema."""
    if file_format == "csv":
        return read_csv_typed(spark, path, schema)
    storage.require_paths(spark, path)
    reader = spark.read.schema(schemas.relax_schema(schema)).format(file_format)
    return reader.load(path).select(*schema.names)
