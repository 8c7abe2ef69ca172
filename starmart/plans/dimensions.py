"""The date dimension and the four attribute dimensions of the review logs.

The attribute dimensions are processed together as *members*, with one row of ``dim_name``,
``dim_value`` and ``dim_id`` per value, so that all four are built in a single pass over the logs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_labels, date_key
from starmart.operators.joins import broadcast_if_small, null_safe_join
from starmart.operators.numbering import add_sequential_ids
from starmart.operators.validation import all_not_null
from starmart.storage import checkpoint_with_metric


class Dimension(NamedTuple):
    """A dimension's table name and its source column in the logs."""

    name: str
    attribute: str

    @property
    def id_column(self) -> str:
        return f"id_{self.name}"


DATE = Dimension("dim_date", "log_date")
DEVICES = Dimension("dim_devices", "device")
LOCATION = Dimension("dim_location", "location")
OS = Dimension("dim_os", "os")
BROWSER = Dimension("dim_browser", "browser")
ATTRIBUTE_DIMENSIONS = (DEVICES, LOCATION, OS, BROWSER)
ALL_DIMENSIONS = (DATE, *ATTRIBUTE_DIMENSIONS)

ATTRIBUTES = tuple(dimension.attribute for dimension in ATTRIBUTE_DIMENSIONS)
ID_COLUMNS = tuple(dimension.id_column for dimension in ATTRIBUTE_DIMENSIONS)
MEMBER_KEY = ("dim_name", "dim_value")
# Up to this many members are numbered without an extra shuffle; larger sets use a parallel sort.
FEW_MEMBERS = 10_000


def build_date_dimension(logs: DataFrame) -> DataFrame:
    """Build one row per distinct log date, plus an unknown-date row if any date is null."""
    day = F.col(DATE.attribute)
    days = logs.select(day).distinct()
    return days.select(date_key(day).alias(DATE.id_column), day).withColumns(
        calendar_labels(day)
    )


def unpivot_dimension_values(
    logs: DataFrame,
    dimensions: Sequence[Dimension] = ATTRIBUTE_DIMENSIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot logs into one row of ``dim_name`` and ``dim_value`` per log and dimension."""
    entries = [
        F.struct(
            F.lit(name).alias("dim_name"),
            F.col(attribute).cast("string").alias("dim_value"),
        )
        for name, attribute in dimensions
    ]
    return logs.select(*keep, F.inline(F.array(*entries)))


def _assign_member_ids(values: DataFrame) -> DataFrame:
    values, count = checkpoint_with_metric(values, F.count("*"))
    if count > FEW_MEMBERS:
        return add_sequential_ids(values, ["dim_value"], "dim_id", group="dim_name")
    row_number = F.row_number().over(
        Window.partitionBy("dim_name").orderBy("dim_value")
    )
    return values.coalesce(1).select(
        row_number.cast("bigint").alias("dim_id"), *MEMBER_KEY
    )


def build_members(
    logs: DataFrame, dimensions: Sequence[Dimension] = ATTRIBUTE_DIMENSIONS
) -> DataFrame:
    """Assign IDs from 1 to each dimension's distinct values: null first, then by code point."""
    return _assign_member_ids(unpivot_dimension_values(logs, dimensions).distinct())


def build_new_members(logs: DataFrame, known: DataFrame) -> DataFrame:
    """Build members for values not in ``known``, continuing from each dimension's maximum ID."""
    new_values = null_safe_join(
        unpivot_dimension_values(logs).distinct(), known, MEMBER_KEY, "anti"
    )
    new_members = _assign_member_ids(new_values)
    # One row per dimension, so it is always small enough to broadcast.
    max_ids = known.groupBy("dim_name").agg(F.max("dim_id").alias("last_id"))
    return new_members.join(F.broadcast(max_ids), "dim_name", "left").select(
        (F.col("dim_id") + F.zeroifnull("last_id")).alias("dim_id"), *MEMBER_KEY
    )


def to_dimension_table(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's members and rename the columns to match its table."""
    return members.filter(F.col("dim_name") == dimension.name).select(
        F.col("dim_id").alias(dimension.id_column),
        F.col("dim_value").alias(dimension.attribute),
    )


def to_members(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert a dimension table to members, renaming only its ID and attribute columns."""
    renames = {dimension.id_column: "dim_id", dimension.attribute: "dim_value"}
    return table.select(
        F.lit(dimension.name).alias("dim_name"), "*"
    ).withColumnsRenamed(renames)


def is_complete_log() -> Column:
    """Return true for logs with a value for every dimension. Facts exclude all other logs."""
    return all_not_null(DATE.attribute, *ATTRIBUTES)


def filter_logs_by_known_dates(logs: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the logs whose date exists in the date dimension."""
    return logs.join(
        broadcast_if_small(dim_date.select(DATE.attribute)), DATE.attribute, "semi"
    )


def look_up_dimension_ids(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Replace the four attributes with their IDs, dropping rows with a null or unknown value."""
    members = broadcast_if_small(members)
    for dimension in ATTRIBUTE_DIMENSIONS:
        rows = rows.join(to_dimension_table(members, dimension), dimension.attribute)
    return rows.drop(*ATTRIBUTES)


def find_failed_lookups(logs: DataFrame, known_values: DataFrame) -> DataFrame:
    """Return ``log_id``, ``log_date`` and ``dim_name`` for each log value with no matching member.

    ``known_values`` contains the ``dim_name`` and ``dim_value`` of all five dimensions. Null values
    never match, even if the dimension has a null member.
    """
    member_keys = broadcast_if_small(known_values.select(*MEMBER_KEY).distinct())
    log_values = unpivot_dimension_values(
        logs, ALL_DIMENSIONS, keep=["log_id", "log_date"]
    )
    return log_values.join(member_keys, list(MEMBER_KEY), "anti").select(
        "log_id", "log_date", "dim_name"
    )
