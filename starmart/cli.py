"""Command-line interface with one subcommand per job, stream, report and model.

Each command is named after its function and exposes the function's parameters as options, so
``run_day(spark, raw, ..., run_date)`` becomes ``starmart run-day --raw ... --run-date 2023-05-01``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.parsing import Dialect
from starmart.jobs import (
    daily,
    dimensions,
    facts,
    feeds,
    increments,
    logs,
    purchases,
    staging,
    transfers,
    warehouse,
)
from starmart.jobs import queries as stored_tables
from starmart.models import queries as models
from starmart.models import segments, sentiment
from starmart.operators.validation import RejectedRowsError
from starmart.plans import queries as plans
from starmart.reports import queries as reports
from starmart.session import build_session
from starmart.sinks import tables
from starmart.sinks.files import write_parquet
from starmart.sources.jdbc import Database
from starmart.sources.lines import file_manifest
from starmart.streaming import ingest, pairs, star, totals
from starmart.streaming.watch import Watch

log = logging.getLogger(__name__)


def _get_public_functions(*modules: ModuleType) -> list[Callable]:
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


COMMANDS = (
    daily.run_day,
    file_manifest,
    purchases.refresh_purchases,
    purchases.import_purchase_history,
    purchases.load_and_export_purchases,
    purchases.load_clean_files,
    feeds.refresh_chart,
    feeds.land_feed,
    staging.stage_reviews,
    staging.stage_logs,
    staging.stage_log_documents,
    staging.stage_ratings,
    warehouse.load_warehouse,
    warehouse.build_warehouse,
    warehouse.audit_fact,
    dimensions.extend_dimensions,
    dimensions.audit_lookups,
    logs.import_log_history,
    logs.upsert_logs,
    logs.backfill_logs,
    increments.merge_fact_increment,
    *_get_public_functions(facts, transfers, ingest, totals, pairs),
    star.grow_dimensions,
    star.keep_fact_current,
    *_get_public_functions(stored_tables, plans, reports, models),
    sentiment.score_reviews,
    segments.assign_segments,
)

# Parameter names mean the same in every command. Command-specific details go in the docstrings.
OPTION_HELP = {
    "archive": "folder that loaded files are moved to",
    "data_dir": "folder of tables, each stored as NAME.parquet",
    "delimiter": "the character between fields",
    "export": "folder for the CSV files",
    "file_format": "of the staged files: csv or parquet",
    "header": "begin each file with the column names",
    "keyword": "the token that makes a review positive",
    "model_dir": "folder to save the model in; a scratch folder by default",
    "quarantine": "warehouse table for the rejected rows, as schema.table",
    "quote": "the character around fields that need it",
    "raw": "folder of delivered files",
    "run_date": "as yyyy-mm-dd; where it is optional, today in UTC",
    "schema": "the warehouse schema that holds the tables",
    "split_by": "number or time column whose ranges the connections share; an indexed one if none",
    "stage": "folder of staged files",
    "strict": "fail on the first bad row, before anything is changed",
    "table": "as schema.table",
}


def _get_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())


def _get_parameter_type(parameter: inspect.Parameter) -> type:
    """Return the parameter's annotated type, unwrapping ``T | None`` to ``T``."""
    return (get_args(parameter.annotation) or [parameter.annotation])[0]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = _get_parameter_type(parameter)
    help_text = OPTION_HELP.get(parameter.name, "")
    if param_type is Database:
        parser.add_argument(flag, required=True, metavar="JDBC_URL")
        parser.add_argument(
            "--properties", type=Path, help="JSON file of connection properties"
        )
        parser.add_argument("--connections", type=int, default=Database.connections)
    elif param_type is Watch:
        parser.add_argument(
            "--checkpoint", required=True, help="shared folder for the progress"
        )
        parser.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and end"
        )
        parser.add_argument("--files-per-batch", type=int)
    elif param_type is Dialect:
        parser.add_argument(
            "--delimiter", default=Dialect.delimiter, help=OPTION_HELP["delimiter"]
        )
        parser.add_argument("--quote", default=Dialect.quote, help=OPTION_HELP["quote"])
        parser.add_argument("--leading-rows", type=int, default=Dialect.leading_rows)
    elif param_type is DataFrame:
        parser.add_argument(
            flag, required=True, help="schema.table, or a path to Parquet"
        )
    elif param_type is bool:
        action = argparse.BooleanOptionalAction
        parser.add_argument(
            flag, action=action, default=parameter.default, help=help_text
        )
    elif param_type is not SparkSession:
        converter = date.fromisoformat if param_type is date else param_type
        required = parameter.default is parameter.empty
        default = (
            None if required or parameter.name == "run_date" else parameter.default
        )
        help_text += "" if default is None else " (default: %(default)s)"
        parser.add_argument(
            flag, type=converter, required=required, default=default, help=help_text
        )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: argparse.Namespace
):
    param_type = _get_parameter_type(parameter)
    value = getattr(options, parameter.name, None)
    if param_type is SparkSession:
        return spark
    if param_type is Database:
        properties = (
            json.loads(options.properties.read_text()) if options.properties else {}
        )
        return Database(value, properties, options.connections)
    if param_type is Watch:
        return Watch(options.checkpoint, options.interval, options.files_per_batch)
    if param_type is Dialect:
        return Dialect(options.delimiter, options.quote, options.leading_rows)
    if param_type is DataFrame:
        return (
            spark.read.parquet(value)
            if "/" in value
            else tables.read_table(spark, value)
        )
    return value


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def build_parser(jobs: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(
        "starmart", description="Run a job of the warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in _get_parameters(job):
            _add_option(subparser, parameter)
        if inspect.signature(job, eval_str=True).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write the result here as Parquet, replacing it"
            )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the parsed command to completion. Without ``--output``, preview a DataFrame result."""
    result = options.job(
        *(
            _resolve_argument(spark, param, options)
            for param in _get_parameters(options.job)
        )
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options.output:
        write_parquet(result, options.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = COMMANDS) -> int:
    """Run one command. Return exit code 1 for missing input, existing output or a rejected load."""
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = build_session(
        f"starmart {options.job.__name__}", settings=dict(options.conf or [])
    )
    try:
        run_command(spark, options)
    except (FileNotFoundError, FileExistsError, RejectedRowsError) as error:
        log.error("%s", error)
        return 1
    return 0
