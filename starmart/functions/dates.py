"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, including any fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")).cast(
        "string"
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``text`` as a timestamp, assuming UTC unless it ends with an offset."""
    text = F.trim(text)
    has_offset = text.rlike(r":\d\d(?:\.\d+)?[+-][\d:]+\z")
    return (
        F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z"))).cast("timestamp")
    )


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def season(date_col: Column) -> Column:
    """Return the Northern Hemisphere meteorological season. Null dates map to "Fall"."""
    month = F.month(date_col)
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .otherwise("Fall")
    )


def calendar_labels(date_col: Column) -> dict[str, Column]:
    """Return a date's English weekday, month, year and season labels, keyed by column name."""
    return {
        "day": F.date_format(date_col, "EEEE"),
        "month": F.date_format(date_col, "MMMM"),
        "year": F.date_format(date_col, "yyyy"),
        "season": season(date_col),
    }
