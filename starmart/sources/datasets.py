"""Readers for a directory of Parquet tables, each stored as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas, storage

_DECLARED_SCHEMAS = {
    "user_purchase": schemas.PURCHASES,
    "movie_review": schemas.RAW_REVIEWS,
    "log_reviews": schemas.LOGS,
    "rating_xml": schemas.RAW_RATINGS,
    "purchase_csv": schemas.FILE_LINES,
    "log_xml": schemas.FILE_LINES,
    "log_documents": schemas.FILE_LINES,
    "chart_raw": schemas.string_schema(*schemas.CHART.names),
    "stop_words": schemas.STOP_WORDS,
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, applying its declared schema if it has one."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.read
    storage.require_paths(spark, path)
    if name in _DECLARED_SCHEMAS:
        reader = reader.schema(schemas.relax_schema(_DECLARED_SCHEMAS[name]))
    return reader.parquet(path)


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir`` in the given order."""
    return [read_dataset(spark, data_dir, name) for name in names]
