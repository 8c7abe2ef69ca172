"""Read XML documents of any layout and size, accepting or rejecting each file as a whole.

Spark's XML source reads each file in a single task, and doesn't detect truncation or an unclosed
comment. This reader processes input splits in parallel, as fragments delimited by the target start
tag. A fragment that is a complete element is parsed in the task that reads it, and each run of
consecutive complete elements is collapsed to a placeholder. The remaining markup is the file's
outline. A streaming parse of the outline checks that the file is well-formed, and determines which
placeholders are actual elements rather than text in a comment.

Executor-side functions are closures, so this package need not be installed on the executors.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart import storage
from starmart.operators.joins import broadcast_if_small
from starmart.sources.lines import file_name_from_url

_ROWS_PER_BATCH = 10_000
# These could close a comment, CDATA section or processing instruction that encloses a fragment.
_CLOSING_DELIMITERS = re.compile(rb"--|]]>|\?>")


class ParsedDocuments(NamedTuple):
    """Element ``values`` from valid files and per-file errors (``fault``), by ``file_name``."""

    elements: DataFrame
    files: DataFrame


def read_xml_attributes(
    spark: SparkSession, path: str, tag: str, attr_names: Sequence[str]
) -> ParsedDocuments:
    """Read the given attributes of every ``tag`` element. Namespaces are not resolved."""
    storage.require_paths(spark, path)
    fragments_df = spark.read.text(
        path, lineSep=f"<{tag}", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("text"),
    )
    placeholder = f"run-{uuid.uuid4().hex}-"
    extracted_df = storage.checkpoint(
        _extract_elements_and_outline(fragments_df, tag, attr_names, placeholder)
    )
    outlines_df = extracted_df.where(F.isnotnull("markup")).repartition("file")
    outlines_df = outlines_df.sortWithinPartitions("file", "split", "place").select(
        "file", "markup"
    )
    parsed_df = storage.checkpoint(
        _parse_outlines(outlines_df, tag, attr_names, placeholder)
    )

    files_df = parsed_df.where(F.isnull("run") & F.isnull("values"))
    valid_runs_df = broadcast_if_small(
        parsed_df.where(F.isnotnull("run")).select("file", "run")
    )
    elements_df = (
        extracted_df.join(valid_runs_df, ["file", "run"])
        .unionByName(parsed_df.where(F.isnotnull("values")), allowMissingColumns=True)
        .join(
            broadcast_if_small(files_df.where(F.isnotnull("fault")).select("file")),
            "file",
            "anti",
        )
    )
    file_name = file_name_from_url(F.col("file")).alias("file_name")
    return ParsedDocuments(
        elements_df.select(file_name, "values"), files_df.select(file_name, "fault")
    )


def _map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[..., Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of consecutive rows with the same ``keys``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
        )
        output_rows = (row for key, group in groups for row in func(key, group))
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _extract_elements_and_outline(
    fragments_df: DataFrame, tag: str, attr_names: Sequence[str], placeholder: str
) -> DataFrame:
    """Extract each complete element's ``values`` and ``run`` ID, plus the outline ``markup``."""
    tag_prefix = f"<{tag}".encode()

    def parse_fragment(fragment: bytes) -> list[str | None] | None:
        elements, parser = [], expat.ParserCreate()
        parser.StartElementHandler = lambda *element: elements.append(element)
        try:
            parser.Parse(fragment, True)
        except (expat.ExpatError, LookupError, ValueError):
            return None
        name, attributes = elements[0]
        is_complete = (
            name == tag
            and fragment.startswith(tag_prefix)
            and not _CLOSING_DELIMITERS.search(fragment)
        )
        return list(map(attributes.get, attr_names)) if is_complete else None

    def process_split(key: tuple[str, int], rows: Iterator[dict]) -> Iterator[dict]:
        (file, split), run_length = key, 0
        for index, row in enumerate(rows):
            fragment = tag_prefix + row["text"] if split or index else row["text"]
            values = parse_fragment(fragment)
            outline = {"file": file, "split": split, "place": index}
            run_length = 0 if values is None else run_length + 1
            run_id = f"{split}-{index + 1 - run_length}"
            # Emit a placeholder for a run's second element too, so multiple roots are detected.
            if run_length <= 2:
                markup = f"<{placeholder}{run_id if run_length == 1 else ''}/>".encode()
                yield outline | {"markup": markup if run_length else fragment}
            if run_length:
                yield {"file": file, "run": run_id, "values": values}

    schema = "file string, split long, place long, markup binary, run string, values array<string>"
    return _map_groups(fragments_df, ["file", "split"], process_split, schema)


def _parse_outlines(
    outlines_df: DataFrame, tag: str, attr_names: Sequence[str], placeholder: str
) -> DataFrame:
    """Parse each file's outline into ``run`` IDs, element ``values`` and a final ``fault`` row."""

    def parse_file(file: str, rows: Iterator[dict]) -> Iterator[dict]:
        records = []
        error_message = None
        parser = expat.ParserCreate()

        def handle_start_element(name: str, attributes: dict[str, str]) -> None:
            if name == tag:
                records.append(
                    {"file": file, "values": list(map(attributes.get, attr_names))}
                )
            elif name.startswith(placeholder):
                records.append({"file": file, "run": name.removeprefix(placeholder)})

        parser.StartElementHandler = handle_start_element
        try:
            for row in rows:
                parser.Parse(row["markup"])
                yield from records
                records.clear()
            parser.Parse(b"", True)
        except (expat.ExpatError, LookupError, ValueError) as error:
            error_message = str(error).partition(": line ")[0]
        yield from [*records, {"file": file, "fault": error_message}]

    schema = "file string, run string, values array<string>, fault string"
    return _map_groups(outlines_df, ["file"], parse_file, schema)
