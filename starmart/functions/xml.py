"""Extract values from XML strings, returning null for malformed input.

Spark's built-ins are unsuitable: ``xpath_string`` fails the job on malformed XML, and ``from_xml``
accepts invalid content after the root and ignores namespaces. Simple documents take a regex fast
path in the JVM, and the rest fall back to a full parser in Arrow batches. The parsing functions
are closures, so this package does not need to be installed on executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_NAME_PATTERN = r"(?!xml)[A-Za-z_]\w*+"
# Java matches individual characters with a lookup table, five times faster than testing ranges.
_CONTROL_CHARS = "".join(
    rf"\x{code:02X}" for code in range(32) if chr(code) not in "\t\n"
)
# Text that a parser returns unchanged: no markup, escapes or characters that XML normalizes.
_PLAIN_TEXT_PATTERN = rf'[^<>&"{_CONTROL_CHARS}\uFFFD-\uFFFF]*+'
_PLAIN_VALUE_PATTERN = rf'[^<&"\t\n{_CONTROL_CHARS}\uFFFD-\uFFFF]++'
_OPTIONAL_ATTRIBUTE_PATTERN = rf'(?: {_NAME_PATTERN}="{_PLAIN_TEXT_PATTERN}")?'


def _make_parser(
    extract: Callable, malformed_value: object, spark_type: str, arrow_type: pa.DataType
):
    """Build an Arrow UDF returning ``extract(document)``, or ``malformed_value`` on parse errors."""

    def parse(document: bytes | None):
        if document is None:
            return None
        try:
            return extract(document.decode())
        except (ElementTree.ParseError, expat.ExpatError, ValueError):
            return malformed_value

    def parse_batch(documents: pa.Array) -> pa.Array:
        encoded = documents.cast(pa.large_binary()).to_pylist()
        return pa.array([parse(document) for document in encoded], arrow_type)

    return F.arrow_udf(parse_batch, spark_type)


def _build_child_patterns(child_tag: str) -> tuple[str, str]:
    """Build regexes to match flat, plain-text documents and to extract their ``child_tag`` text."""
    escaped_tag = re.escape(child_tag)
    flat_pattern = (
        rf'\A(?:<\?xml version="1\.0"\?>)?{_WHITESPACE_PATTERN}<(?!{escaped_tag}\b)({_NAME_PATTERN}){_OPTIONAL_ATTRIBUTE_PATTERN}>'
        rf"(?:{_WHITESPACE_PATTERN}<({_NAME_PATTERN}){_OPTIONAL_ATTRIBUTE_PATTERN}>{_PLAIN_TEXT_PATTERN}</\2>)*+{_WHITESPACE_PATTERN}</\1>{_WHITESPACE_PATTERN}\z"
    )
    return flat_pattern, rf"<{escaped_tag}{_OPTIONAL_ATTRIBUTE_PATTERN}>([^<]*+)"


def _make_child_parser(child_tag: str):
    def extract_text(document: str) -> str:
        return ElementTree.fromstring(document).findtext(child_tag, "")

    return _make_parser(extract_text, "", "string", pa.string())


def extract_child_text(document: Column, child_tag: str) -> Column:
    """Extract the decoded leading text of the root's first direct child named ``child_tag``.

    Returns null if the document is malformed, the child is missing, or its text is empty.
    """
    flat_pattern, text_pattern = _build_child_patterns(child_tag)
    parsed = _make_child_parser(child_tag)(
        F.when(~document.rlike(flat_pattern), document)
    )
    return F.nullif(
        F.coalesce(parsed, F.regexp_extract(document, text_pattern, 1)), F.lit("")
    )


def register_child_text(spark: SparkSession, sql_name: str, child_tag: str) -> None:
    """Register ``extract_child_text`` for one tag as the SQL function ``sql_name(document)``."""
    flat_pattern, text_pattern = _build_child_patterns(child_tag)
    spark.udf.register(f"{sql_name}_unusual", _make_child_parser(child_tag))
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {sql_name}(document STRING) RETURNS STRING
        RETURN nullif(coalesce(
            {sql_name}_unusual(CASE WHEN document NOT RLIKE r'{flat_pattern}' THEN document END),
            regexp_extract(document, r'{text_pattern}', 1)
        ), '')
        """)


def extract_attribute_values(line: Column, tag: str, names: Sequence[str]) -> Column:
    """Extract the decoded attributes ``names`` from a line holding one well-formed ``tag`` element.

    Missing attributes are null in the returned array. Any other line yields an empty array.
    Namespaces are not resolved, so ``xmlns`` and prefixed names are treated as regular attributes.
    """
    start_tag_pattern = rf"\A{_WHITESPACE_PATTERN}<{re.escape(tag)}"
    ordered_attrs_pattern = "".join(
        rf'(?: {re.escape(name)}="({_PLAIN_VALUE_PATTERN})")?+' for name in names
    )
    fast_path_pattern = rf"{start_tag_pattern}{ordered_attrs_pattern}{_WHITESPACE_PATTERN}/>{_WHITESPACE_PATTERN}\z"
    replacement = "<".join(f"${group}" for group in range(1, len(names) + 1))
    fast_path_values = F.transform(
        F.split(F.regexp_replace(line, fast_path_pattern, replacement), "<"),
        lambda value: F.when(value != "", value),
    )

    def extract_attributes(document: str) -> list[str | None]:
        elements, parser = [], expat.ParserCreate()
        parser.StartElementHandler = lambda *element: elements.append(element)
        parser.Parse(document, True)
        root_tag, attributes = elements[0]
        return [attributes.get(name) for name in names] if root_tag == tag else []

    fallback_udf = _make_parser(
        extract_attributes, [], "array<string>", pa.list_(pa.string())
    )
    is_standalone = line.rlike(start_tag_pattern) & ~line.rlike(
        rf"(?:--|\?)>{_WHITESPACE_PATTERN}\z"
    )
    fallback_input = F.when(
        ~line.rlike(fast_path_pattern), F.when(is_standalone, line).otherwise("")
    )
    return F.coalesce(fallback_udf(fallback_input), fast_path_values)
