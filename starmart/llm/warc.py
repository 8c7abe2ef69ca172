"""Write pages to WARC web archives, and read WARC files into complete records.

Large records are split into segments, which may span files. The reader parses files in parallel
and shuffles only the segments, grouping them by the record id of the first segment.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import storage
from starmart.llm.frames import join_lookup, rank_of
from starmart.llm.rows import map_rows
from starmart.llm.warc_records import (
    encode_chunks,
    encode_header,
    encode_record,
    extract_http_payload,
    parse_records,
)
from starmart.session import map_concurrently

SEGMENT_BYTES = 16 * 1024
FILE_BYTES = 256 * 1024 * 1024
_CHUNK_BYTES = 4096
_MAX_SEGMENT_BYTES = 8 * 1024 * 1024
# The WARC standard's profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

_METADATA_SCHEMA = """
    file string, record_id string, record_type string, page_id string, url string, date string,
    payload_digest string, refers_to string
"""
_RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary, error string"
_PARSED_SCHEMA = (
    f"{_RECORD_SCHEMA}, is_http boolean, origin string, number string, total string"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``.warc.gz`` files in a new directory.

    Each page is stored as a chunked HTTP response with UTF-8 HTML, split into segments of
    ``segment_bytes`` so that files stay within ``file_bytes`` regardless of page size. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored, and the others become revisit records that refer to it.

    Null HTML is treated as empty, and a null URL or id is omitted from the record. Spaces and
    control characters in URLs are percent-encoded. Every row produces a record; rows tied for the
    smallest id are all written as responses, and null ids sort last. Other columns are ignored,
    and empty input produces an archive with no records.
    """
    if not 0 < segment_bytes <= min(_MAX_SEGMENT_BYTES, file_bytes):
        raise ValueError(
            f"segment_bytes must fit a file, and be at most {_MAX_SEGMENT_BYTES}"
        )
    spark = pages.sparkSession
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        rank_of(F.col("page_id")).alias("rank"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(F.struct("rank", "url")).alias("original"),
            F.count("*").alias("n_rows"),
        )
        .filter(F.col("n_rows") > 1)
    )
    captures = join_lookup(captures, originals, ["content"], "rank", "left")

    def encode_gzip_members(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for fields, block in _segments(*_build_record(row, date), segment_bytes):
                member = encode_record(fields, block)
                if member[-1]:
                    raise ValueError(
                        f"The URL of page {row['page_id']} is too long for a record"
                    )
                yield {"member": member[:-1]}

    # A gzip member under 16 MiB ends in a zero byte. Using that as the line separator lets Spark's
    # text writer emit the exact bytes, with retry-safe file commits on any storage backend.
    (
        map_rows(captures, encode_gzip_members, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("maxRecordsPerFile", file_bytes // segment_bytes)
        .text(output_dir, compression="none", lineSep="\0")
    )

    def rename_to_warc(name: str) -> None:
        storage.move(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )

    part_files = [
        name
        for name in storage.list_child_names(spark, output_dir)
        if name.endswith(".txt")
    ]
    map_concurrently(spark, rename_to_warc, part_files)


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record id that is stable across task retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_uri(url: str | None) -> str | None:
    return url and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)


def _build_record(capture: dict, date: str) -> tuple[dict, bytes]:
    payload = capture["payload"]
    original = capture["original"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(
            capture["rank"], capture["url"], capture["content"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Transfer-Encoding": "chunked",
    }
    http_header = encode_header("HTTP/1.1 200 OK", http_fields)
    if original is None or original["rank"] == capture["rank"]:
        return fields, http_header + encode_chunks(payload, _CHUNK_BYTES)
    return (
        fields
        | {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["rank"], original["url"], capture["content"]
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        },
        http_header,
    )


def _segments(
    fields: dict, block: bytes, segment_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    if len(block) <= segment_bytes:
        yield fields, block
        return
    yield fields | {"WARC-Segment-Number": 1}, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield continuation, block[start : start + segment_bytes]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read complete records from the plain or gzipped WARC files (each under 2 GB) at ``path``.

    Returns ``file``, ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``,
    ``payload_digest``, ``refers_to`` (a record id), ``payload`` and ``error``. Segments are
    reassembled and validated, chunked transfer encoding is decoded, and SHA-1 digests are
    verified. Revisit records have no payload; use ``resolve_revisits`` to look it up.

    A record that fails validation has an ``error`` and no payload. A corrupt file yields the
    records before the corruption, plus one row with only the file name and the error. Duplicate
    records are preserved, and an empty file yields no rows.
    """
    storage.require_paths(spark, path)
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def read_records(segmented: bool) -> DataFrame:
        return map_rows(
            files, lambda rows: _parse_files(rows, segmented), _PARSED_SCHEMA
        )

    reassembled = map_rows(
        _reassemble_segments(read_records(True)),
        lambda rows: map(_unwrap_payload, rows),
        _RECORD_SCHEMA,
    )
    return (
        reassembled.union(read_records(False).select(*reassembled.columns))
        .withColumn("page_id", F.col("page_id").try_cast("bigint"))
        .withColumn("date", F.col("date").try_cast("timestamp"))
    )


def _parse_files(files: Iterator[dict], segmented: bool) -> Iterator[dict]:
    """Yield segments (raw blocks as ``payload``) if ``segmented``, else unsegmented records."""
    for file in files:
        try:
            for fields, block in parse_records(file["content"]):
                if ("warc-segment-number" in fields) == segmented:
                    record = _extract_metadata(fields) | {
                        "file": file["path"],
                        "payload": block,
                    }
                    yield record if segmented else _unwrap_payload(record)
        except ValueError as error:
            if not segmented:
                yield {"file": file["path"], "error": str(error)}


def _extract_metadata(fields: dict[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": fields.get("warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": fields.get("warc-payload-digest"),
        "refers_to": fields.get("warc-refers-to"),
        "is_http": fields.get("content-type", "")
        .lower()
        .startswith("application/http"),
        "origin": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
        "number": fields.get("warc-segment-number"),
        "total": fields.get("warc-segment-total-length"),
    }


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segment blocks in order, returning one row per first segment.

    Segments are deduplicated and grouped by origin id. A group of continuations with no first
    segment still produces one row.
    """
    segment_number = F.col("number").try_cast("int")
    parts = F.col("parts")
    metadata_columns = [
        name for name in segments.columns if name not in ("payload", "error")
    ]
    concatenated = F.array_join(parts["payload"].cast("array<string>"), "")
    groups = (
        segments.groupBy("origin", segment_number.alias("place"), "payload")
        .agg(
            F.min(F.struct(*metadata_columns)).alias("head"),
            F.count("*").alias("copies"),
        )
        .groupBy("origin")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "payload", "head", "copies")))
        )
        .toDF("origin", "parts")
        .withColumn("block", concatenated.cast("binary"))
    )
    expected_length = F.element_at(parts, -1)["head"]["total"].try_cast("bigint")
    in_sequence = parts["place"].eqNullSafe(F.sequence(F.lit(1), F.size(parts)))
    error = (
        F.when(~in_sequence, "segments are missing or conflict")
        .when(expected_length.isNull(), "the last segment is missing")
        .when(
            expected_length != F.length("block"),
            "segments don't add up to their total length",
        )
    )
    metadata_copies = F.array_repeat(parts[0]["head"], parts[0]["copies"].cast("int"))
    return groups.select(
        F.inline(metadata_copies), F.col("block").alias("payload"), error.alias("error")
    )


def _unwrap_payload(record: dict) -> dict:
    """Replace a complete record's content block with its decoded payload."""
    if record.get("error") or record["record_type"] == "revisit":
        return record | {"payload": None}
    try:
        payload = (
            extract_http_payload(record["payload"])
            if record["is_http"]
            else record["payload"]
        )
        algorithm, _, expected_digest = (
            (record["payload_digest"] or "").upper().partition(":")
        )
        if algorithm == "SHA1":
            digest = hashlib.sha1(payload).digest()
            if expected_digest.encode() not in (
                base64.b32encode(digest),
                base64.b16encode(digest),
            ):
                raise ValueError("the payload doesn't match its digest")
    except ValueError as error:
        return record | {"payload": None, "error": str(error)}
    return record | {"payload": payload}


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record each revisit refers to.

    The struct is null for other record types and when the referenced record is missing. This
    checkpoints ``records``, so select only the required columns first.
    """
    records = storage.checkpoint(records)
    is_revisit = (
        F.col("record_type").eqNullSafe("revisit") & F.col("refers_to").isNotNull()
    )
    revisits = records.filter(is_revisit)
    originals = (
        records.select(
            F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
        )
        .join(
            revisits.groupBy("refers_to").agg(F.count("*").alias("n_rows")), "refers_to"
        )
        .dropDuplicates(["refers_to"])
    )
    resolved = join_lookup(revisits, originals, ["refers_to"], "record_id", "left")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)
