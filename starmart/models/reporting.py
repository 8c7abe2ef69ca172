"""Evaluation metrics stored alongside a saved model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starmart.sinks.files import write_parquet

log = logging.getLogger(__name__)


def save_report(metrics: DataFrame, folder: str) -> None:
    """Write a single row of ``metrics`` to a model's folder and log it."""
    write_parquet(metrics, f"{folder}/report")
    log.info("Model in %s: %s", folder, read_report(metrics.sparkSession, folder))


def read_report(spark: SparkSession, folder: str) -> dict[str, float]:
    """Read the metrics stored in a model's folder, keyed by name."""
    return spark.read.parquet(f"{folder}/report").first().asDict()
