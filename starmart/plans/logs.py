"""Parse raw XML lines into flat, typed review logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_strictly
from starmart.functions.xml import extract_attribute_values
from starmart.operators.validation import (
    MALFORMED,
    ValidationResult,
    check_required,
    split_rejects,
)
from starmart.schemas import FILE_LINES, LOGS

# The XML attributes of a log element, in the order of the log columns.
LOG_ATTRIBUTES = (
    "id",
    "date",
    "device",
    "os",
    "location",
    "browser",
    "ip",
    "phone_number",
)

# Matches non-data lines: blanks, the XML declaration and the <logs> wrapper tags.
_XML_WRAPPER_PATTERN = (
    r"\A\s*+(?:<\?xml\s[^<>]*\?>\s*+)?(?:</?logs(?:\s[^<>]*+|/)?>\s*+)*+\z"
)


def parse_log_attributes(attributes: Sequence[Column]) -> dict[str, Column]:
    """Parse the string values of ``LOG_ATTRIBUTES`` into typed log columns, keyed by name."""
    return {
        field.name: parse_strictly(text, field.dataType)
        for field, text in zip(LOGS, attributes)
    }


def log_month() -> Column:
    """Return the first day of a log's month, the partition key for stored logs."""
    return F.trunc("log_date", "month")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add typed log columns, setting ``reason`` if ``line_text`` isn't a single ``log`` element.

    No rows are dropped. An ID or date that fails to parse becomes null.
    """
    values = F.col("_values")
    columns = parse_log_attributes(
        [F.get(values, position) for position in range(len(LOG_ATTRIBUTES))]
    )
    return (
        lines.withColumn(
            "_values",
            extract_attribute_values(F.col("line_text"), "log", LOG_ATTRIBUTES),
        )
        .withColumns({**columns, "reason": F.when(F.size(values) == 0, MALFORMED)})
        .drop("_values")
    )


def validate_log_lines(
    parsed_df: DataFrame, *lineage_columns: str, require_keys: bool = True
) -> ValidationResult:
    """Split parsed, numbered lines into valid logs and rejects. Both keep ``lineage_columns``.

    With ``require_keys``, logs missing a valid ID or date are also rejected.
    """
    data_lines = parsed_df.filter(
        F.isnull("reason") | ~F.col("line_text").rlike(_XML_WRAPPER_PATTERN)
    )
    if require_keys:
        data_lines = check_required(data_lines, LOGS)
    reject_columns = list(dict.fromkeys([*FILE_LINES.names, *lineage_columns]))
    return split_rejects(data_lines, [*LOGS.names, *lineage_columns], reject_columns)


def get_latest_logs(logs: DataFrame) -> DataFrame:
    """Return the latest log for each ``log_id``, by ``file_name`` and then ``line_no``."""
    latest = F.max_by(F.struct(*LOGS.names), F.struct("file_name", "line_no"))
    return logs.groupBy("log_id").agg(latest.alias("log")).select("log.*")
