"""Strict parsing of raw text into typed values.

Spark's casts are lenient: they trim whitespace and accept ``1e3`` as a decimal and ``2023`` as a
date. To avoid silent coercion, a value must match its type's canonical format before it is cast.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
    VarcharType,
)

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: _DECIMAL_PATTERN,
    DoubleType: rf"{_DECIMAL_PATTERN}(?:[eE]{_INTEGER_PATTERN})?",
    DateType: _DATE_PATTERN,
    TimestampType: rf"{_DATE_PATTERN} \d\d:\d\d:\d\d",
}


@dataclass(frozen=True)
class Dialect:
    """CSV format options: delimiter, quote character and leading lines to skip in each file."""

    delimiter: str = ","
    quote: str = '"'
    leading_rows: int = 1

    def __post_init__(self) -> None:
        valid_chars = {
            char for char in (self.delimiter, self.quote) if len(char) == 1
        } - set("\r\n")
        if len(valid_chars) != 2:
            raise ValueError(
                "Delimiter and quote must be two different characters within a line"
            )


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or overflows the type.

    Extra decimal places are rounded half away from zero. Timestamps are interpreted as UTC.
    """
    if isinstance(data_type, VarcharType):
        return F.when(F.length(text) <= data_type.length, text)
    if isinstance(data_type, StringType):
        return text
    matches_format = text.rlike(rf"\A{_PATTERNS_BY_TYPE[type(data_type)]}\z")
    if isinstance(data_type, TimestampType):
        text = F.concat(text, F.lit("Z"))
    return F.when(matches_format, text.try_cast(data_type))


def parse_bounded_decimal(text: Column, scale: int) -> Column:
    """Parse a decimal, returning null unless its magnitude is below 10^18 and so safe to sum."""
    is_in_range = text.rlike(r"\A[+-]?0*+\d{0,18}+(?!\d)")
    return F.when(is_in_range, parse_strictly(text, DecimalType(19 + scale, scale)))


def split_csv_fields(
    line: Column, num_fields: int, dialect: Dialect = Dialect()
) -> Column:
    """Split a line into exactly ``num_fields`` RFC 4180 fields, keeping quotes, or return null."""
    delimiter = re.escape(dialect.delimiter)
    quote = re.escape(dialect.quote)
    # Possessive quantifiers never backtrack, so long fields cannot overflow the stack.
    field_pattern = (
        f"(?:{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}|[^{quote}{delimiter}]*+)"
    )
    is_well_formed = line.rlike(
        rf"\A{field_pattern}(?:{delimiter}{field_pattern}){{{num_fields - 1}}}\z"
    )
    terminated_line = F.concat(line, F.lit(dialect.delimiter))
    quoted_fields = F.regexp_extract_all(
        terminated_line, F.lit(f"({field_pattern}){delimiter}")
    )
    fields = F.when(line.contains(dialect.quote), quoted_fields).otherwise(
        F.split(line, delimiter)
    )
    return F.when(is_well_formed, fields)


def unquote(field: Column, quote: str = Dialect.quote) -> Column:
    """Unquote and unescape a CSV field. An empty field becomes null if unquoted, '' if quoted."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit(2 * quote), F.lit(quote)
    )
    return F.when(field.startswith(quote), unescaped).when(field != "", field)
