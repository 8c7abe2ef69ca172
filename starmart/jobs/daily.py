"""The whole day in one job: raw files, stage folder, tables, dimensions and the fact."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart import storage
from starmart.functions.parsing import Dialect
from starmart.functions.text import KEYWORD
from starmart.jobs.dimensions import extend_date_dimension, extend_dimensions
from starmart.jobs.loading import write_load
from starmart.jobs.purchases import read_purchase_files
from starmart.jobs.staging import stage_logs, stage_reviews
from starmart.jobs.warehouse import (
    FACT_TABLE,
    INPUT_TABLES,
    LOG_TABLE,
    PURCHASE_TABLE,
    REVIEW_TABLE,
    fact_from_tables,
)
from starmart.operators.validation import split_by_required_columns
from starmart.plans.purchases import validate_purchase_lines
from starmart.schemas import PURCHASES
from starmart.session import map_concurrently
from starmart.sinks import tables
from starmart.sources.staged import read_staged

log = logging.getLogger(__name__)


def run_day(
    spark: SparkSession,
    raw: str,
    stage: str,
    warehouse: str,
    run_date: date,
    schema: str = "shop",
    keyword: str = KEYWORD,
    stop_words: str | None = None,
) -> DataFrame:
    """Load the day's purchase, review and log files, rebuild the fact, and return it.

    ``raw`` holds the folders ``user_purchase``, ``movie_review`` and ``log_reviews``. Their files
    move to ``<raw>/days/<run_date>`` and become that day's partition of each table, so no file is
    parsed on a second day. Any session whose ``spark.sql.warehouse.dir`` is the folder
    ``warehouse`` finds the tables of ``schema``. Dimensions only ever grow, so their ids hold from
    day to day. Each finished step leaves a receipt, and running the same day again goes on after
    the last one. A day that stopped must be finished before another is begun.
    """
    storage.require_paths(spark, *(f"{raw}/{name}" for name in INPUT_TABLES))
    home = f"{warehouse}/{schema.lower()}.db"
    tables.create_schema(spark, schema, home)
    _register_run(spark, f"{home}/_runs", run_date)
    taken = f"{raw}/days/{run_date}"
    staged = f"{stage}/{run_date}"
    fact = f"{schema}.{FACT_TABLE}"
    load_no = int(f"{run_date:%Y%m%d}")

    def take_files() -> None:
        waiting = []
        for name in INPUT_TABLES:
            storage.make_folder(spark, f"{taken}/{name}")
            waiting += storage.list_visible_files(spark, f"{raw}/{name}")

        def take(file: str) -> None:
            storage.move(spark, file, taken + file.removeprefix(raw))

        map_concurrently(spark, take, waiting)

    def load_purchases() -> None:
        lines = read_purchase_files(spark, f"{taken}/{PURCHASE_TABLE}", Dialect())
        write_load(
            validate_purchase_lines(lines),
            f"{schema}.{PURCHASE_TABLE}",
            PURCHASES,
            load_no,
        )

    def stage_review_files() -> None:
        source = f"{taken}/{REVIEW_TABLE}"
        target = f"{staged}/{REVIEW_TABLE}"
        storage.make_folder(spark, target)
        if storage.get_size_bytes(spark, source):
            stage_reviews(spark, source, target, keyword, stop_words)

    def stage_log_files() -> None:
        stage_logs(spark, f"{taken}/{LOG_TABLE}", f"{staged}/{LOG_TABLE}")

    def load_staged_files() -> None:
        def load(name: str) -> None:
            columns = INPUT_TABLES[name]
            checked = split_by_required_columns(
                read_staged(spark, f"{staged}/{name}", columns), columns
            )
            write_load(checked, f"{schema}.{name}", columns, load_no)

        map_concurrently(spark, load, [REVIEW_TABLE, LOG_TABLE])

    def new_logs() -> DataFrame:
        logs = tables.read_table(spark, f"{schema}.{LOG_TABLE}")
        return logs.filter(logs["load_no"] == load_no)

    def store_date_dimension() -> None:
        extend_date_dimension(new_logs(), schema)

    def store_attribute_dimensions() -> None:
        extend_dimensions(new_logs(), schema, load_no)

    def store_fact() -> None:
        tables.replace_table(fact_from_tables(spark, schema, run_date), fact)

    def run_once(step: Callable[[], None]) -> None:
        receipt = f"{home}/_runs/{run_date}/{step.__name__}.done"
        if storage.exists(spark, receipt):
            log.info("%s is already done for %s", step.__name__, run_date)
        else:
            step()
            storage.write_note(spark, receipt)

    run_once(take_files)
    map_concurrently(
        spark, run_once, [load_purchases, stage_review_files, stage_log_files]
    )
    run_once(load_staged_files)
    map_concurrently(
        spark, run_once, [store_date_dimension, store_attribute_dimensions]
    )
    run_once(store_fact)
    return tables.read_table(spark, fact)


def _register_run(spark: SparkSession, runs: str, run_date: date) -> None:
    """Enter the day among the ``runs``, unless another was begun and not seen through."""
    for day in storage.list_child_names(spark, runs):
        if day != str(run_date) and not storage.exists(
            spark, f"{runs}/{day}/store_fact.done"
        ):
            raise FileNotFoundError(
                f"The run of {day} in {runs} is unfinished; run that day first"
            )
    storage.make_folder(spark, f"{runs}/{run_date}")
