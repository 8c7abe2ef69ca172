import base64
import gzip
import hashlib
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.warc import read_warc, resolve_revisits, write_warc
from starmart.llm.warc_records import (
    decode_chunks,
    encode_chunks,
    encode_record,
    parse_records,
)
from tests.llm.made_up import with_clashing_columns
from tests.support import (
    query_duckdb,
    assert_rows_equal,
    create_df,
    collect_tuples,
    parse_utc,
)

# All pages and records in this module are synthetic, and some are intentionally corrupt.
CHUNKED_HTTP_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
    b"4;x=y\r\nWiki\r\n0\r\nA: b\r\n\r\n"
)


def make_pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def segments(name, total=len(CHUNKED_HTTP_RESPONSE)):
    """Encode ``CHUNKED_HTTP_RESPONSE`` as three WARC segments, split mid-header and mid-chunk."""
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": name,
        "WARC-Segment-Origin-ID": name,
    }
    segment_headers = [
        response_headers,
        continuation_headers,
        continuation_headers | {"WARC-Segment-Total-Length": total},
    ]
    blocks = [
        CHUNKED_HTTP_RESPONSE[:20],
        CHUNKED_HTTP_RESPONSE[20:-15],
        CHUNKED_HTTP_RESPONSE[-15:],
    ]
    return [
        encode_record(headers | {"WARC-Segment-Number": segment_number}, block)
        for segment_number, (headers, block) in enumerate(
            zip(segment_headers, blocks), 1
        )
    ]


@settings(deadline=None)
@given(st.binary(max_size=80), st.integers(1, 40))
def test_chunked_encoding_round_trips_and_rejects_truncated_input(payload, chunk_size):
    encoded = encode_chunks(payload, chunk_size)
    assert decode_chunks(encoded) == payload
    with pytest.raises(ValueError):
        decode_chunks(encoded[:-5])


def test_edge_case_pages_round_trip_across_segments_and_files(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\r\n0\r\n\0"
    long_html = "é😀" * 20_000
    rows = [
        *[
            (1, "http://a.example/", warc_like_html),
            (2, None, long_html),
            (2, None, long_html),
            (7, "x", long_html),
        ],
        *[(4, "a b\r\nWARC-Type: x", None), (5, "", ""), (None, "é", warc_like_html)],
    ]
    output_dir = f"{tmp_path}/warc"
    date = parse_utc("2024-02-29 12:00:00")
    write_warc(
        make_pages(spark, rows), output_dir, date, segment_bytes=1000, file_bytes=50_000
    )
    records_df = resolve_revisits(read_warc(spark, output_dir), "page_id", "payload")
    result_df = records_df.selectExpr(
        "page_id",
        "url",
        "string(coalesce(payload, original.payload))",
        "original.page_id AS of",
    )
    assert_rows_equal(
        result_df,
        [
            *[
                (1, "http://a.example/", warc_like_html, None),
                (None, "é", warc_like_html, 1),
            ],
            *[
                (2, None, long_html, None),
                (2, None, long_html, None),
                (7, "x", long_html, 2),
            ],
            *[(4, "a%20b%0D%0AWARC-Type:%20x", "", None), (5, "", "", 4)],
        ],
    )
    assert_rows_equal(records_df.select("date", "error").distinct(), [(date, None)])
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("warc/*.warc.gz")
    ]
    assert len(archives) > 4 and all(
        archive.startswith(b"WARC/1.1\r\n") for archive in archives if archive
    )


def test_reports_corrupt_segments_without_affecting_other_records(spark, tmp_path):
    valid, gap, unterminated, orphan = map(segments, ["good", "gap", "open", "orphan"])
    bad_digest_headers = {
        "WARC-Record-ID": "digest",
        "WARC-Payload-Digest": "sha1:AAAA",
    }
    (tmp_path / "1.warc.gz").write_bytes(
        b"".join([valid[2], gap[0], gap[2], *unterminated[:2]])
    )
    uncompressed = gzip.decompress(
        b"".join([valid[1], *segments("sum", total=5), valid[0], orphan[2]])
    )
    (tmp_path / "2.warc").write_bytes(uncompressed)
    (tmp_path / "3.warc.gz").write_bytes(
        encode_record(bad_digest_headers, b"x") + valid[0][:30]
    )
    records_df = read_warc(spark, str(tmp_path))
    assert_rows_equal(
        records_df.selectExpr("record_id", "payload", "substring_index(error, ':', 1)"),
        [
            ("good", b"Wiki", None),
            ("gap", None, "segments are missing or conflict"),
            ("orphan", None, "segments are missing or conflict"),
            ("open", None, "the last segment is missing"),
            ("sum", None, "segments don't add up to their total length"),
            ("digest", None, "the payload doesn't match its digest"),
            (None, None, "bad compression"),
        ],
    )


@pytest.mark.parametrize(
    "archive",
    [
        b"<html>",
        b"WARC/1.0\r\nA: b",
        b"WARC/1.0\r\nContent-Length: 1\r\n\r\nab\r\n\r\n",
    ],
)
def test_malformed_record_raises_value_error(archive):
    with pytest.raises(ValueError):
        list(parse_records(archive))


def test_deduplicates_frequent_payloads_unless_below_min_revisit_bytes(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", "same page" if n % 3 else "tiny")
        for n in range(900)
    ]
    with mock.patch("starmart.llm.frames.BROADCAST_BYTES", -1):
        write_warc(make_pages(spark, rows), f"{tmp_path}/warc", min_revisit_bytes=5)
        records_df = resolve_revisits(read_warc(spark, f"{tmp_path}/warc"), "page_id")
    expected = [(n, 1 if n % 3 and n > 1 else None) for n in range(900)]
    assert_rows_equal(
        records_df.selectExpr("page_id", "original.page_id AS of"), expected
    )


def test_handles_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    write_warc(make_pages(spark, []), f"{tmp_path}/warc")
    assert_rows_equal(
        resolve_revisits(read_warc(spark, f"{tmp_path}/warc"), "page_id"), []
    )
    with pytest.raises(Exception, match="already exists"):
        write_warc(make_pages(spark, []), f"{tmp_path}/warc")


def test_round_trip_metadata_matches_sample_pages(spark, sample_dir):
    original_id_expr = "nullif(min(page_id) OVER (PARTITION BY html), page_id)"
    source_rows = collect_tuples(
        query_duckdb(
            sample_dir, f"SELECT page_id, encode(html), {original_id_expr} FROM pages"
        )
    )
    expected = [
        (
            page_id,
            len(html),
            base64.b32encode(hashlib.sha1(html).digest()).decode(),
            original_id,
            None,
        )
        for page_id, html, original_id in source_rows
    ]
    assert_rows_equal(
        queries.warc_round_trip(spark, sample_dir).drop("record_type"), expected
    )
