"""Stage raw reviews, logs and ratings as typed Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart import schemas, storage
from starmart.functions.text import KEYWORD
from starmart.jobs.loading import get_quarantine_target
from starmart.operators.validation import MALFORMED
from starmart.plans.logs import (
    LOG_ATTRIBUTES,
    parse_log_attributes,
    parse_log_lines,
    validate_log_lines,
)
from starmart.plans.ratings import extract_ratings
from starmart.plans.reviews import stage_keyword_occurrences
from starmart.session import run_concurrently
from starmart.sinks.files import write_parquet
from starmart.sources.csv import loses_a_value, read_csv_text, typed_by_name
from starmart.sources.lines import add_line_numbers, scan_lines
from starmart.sources.staged import read_staged
from starmart.sources.xml import read_xml_attributes


def _read_stop_words(spark: SparkSession, path: str | None) -> DataFrame:
    if path:
        return read_staged(spark, path, schemas.STOP_WORDS)
    default_words = " ".join(StopWordsRemover.loadDefaultStopWords("english"))
    return spark.tvf.explode(F.split(F.lit(default_words), " ")).toDF("word")


def _stage_csv(
    raw_df: DataFrame,
    schema: StructType,
    transform: Callable[[DataFrame], DataFrame],
    stage: str,
) -> None:
    """Cast rows to ``schema``, apply ``transform`` and stage the result. Invalid ids become null.

    Rows with a failed cast are also written unchanged to ``<stage>_unparsed``. They are counted
    during the main write, so the files are only rescanned if there are any or that path exists.
    """
    observation = Observation()
    is_unparsed = loses_a_value(schema)
    observed_df = raw_df.observe(observation, F.count_if(is_unparsed).alias("rows"))
    write_parquet(transform(typed_by_name(observed_df, schema)), stage)
    unparsed_path = f"{stage.rstrip('/')}_unparsed"
    if observation.get.get("rows") != 0 or storage.exists(
        raw_df.sparkSession, unparsed_path
    ):
        write_parquet(raw_df.filter(is_unparsed), unparsed_path)


def stage_reviews(
    spark: SparkSession,
    raw: str,
    stage: str,
    keyword: str = KEYWORD,
    stop_words: str | None = None,
) -> None:
    """Stage one positive row for each occurrence of the keyword in the review CSV files.

    ``stop_words`` is a Parquet table with a ``word`` column and defaults to Spark's English list.
    Non-numeric ids become null, and the original rows are written to ``<stage>_unparsed``.
    """

    def extract_occurrences(reviews: DataFrame) -> DataFrame:
        return stage_keyword_occurrences(
            reviews, keyword, _read_stop_words(spark, stop_words)
        )

    _stage_csv(
        read_csv_text(spark, raw), schemas.RAW_REVIEWS, extract_occurrences, stage
    )


def read_log_files(spark: SparkSession, raw: str) -> DataFrame:
    """Parse the lines of the XML files under ``raw`` and add line numbers."""
    return add_line_numbers(parse_log_lines(scan_lines(spark, raw)))


def stage_logs(spark: SparkSession, raw: str, stage: str) -> None:
    """Stage logs from XML files with one log per line, and quarantine malformed lines."""
    valid, rejected = validate_log_lines(read_log_files(spark, raw), require_keys=False)
    run_concurrently(
        spark,
        lambda: write_parquet(valid, stage),
        lambda: write_parquet(rejected, get_quarantine_target(stage)),
    )


def stage_log_documents(spark: SparkSession, raw: str, stage: str) -> DataFrame:
    """Stage logs from XML files in any layout, and return a per-file report.

    A file with any malformed XML is rejected entirely and quarantined by file name.
    """
    elements, files = read_xml_attributes(spark, raw, "log", LOG_ATTRIBUTES)
    columns = parse_log_attributes(
        [F.col("values")[index] for index in range(len(LOG_ATTRIBUTES))]
    )
    malformed_files = files.filter(F.isnotnull("fault")).withColumn(
        "reason", F.lit(MALFORMED)
    )
    run_concurrently(
        spark,
        lambda: write_parquet(elements.withColumns(columns).select(*columns), stage),
        lambda: write_parquet(malformed_files, get_quarantine_target(stage)),
    )
    return files.join(
        elements.groupBy("file_name").count(), "file_name", "left"
    ).select(
        "file_name",
        F.isnull("fault").alias("accepted"),
        F.zeroifnull("count").alias("logs_staged"),
        "fault",
    )


def stage_ratings(spark: SparkSession, raw: str, stage: str) -> None:
    """Stage the CSV log export, replacing its XML column with the extracted rating.

    Non-numeric ids become null, and the original rows are written to ``<stage>_unparsed``.
    """
    _stage_csv(read_csv_text(spark, raw), schemas.RAW_RATINGS, extract_ratings, stage)
