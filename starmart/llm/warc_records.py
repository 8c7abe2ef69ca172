"""Encode and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_LINE_BYTES = 1 << 24
_MAX_BLOCK_BYTES = 1 << 30
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode the start line, the fields that aren't ``None``, and the terminating blank line."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def parse_header(header: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and the fields keyed by lowercase name, unfolding multiline values."""
    start_line, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip(" \t") for name, _, value in pairs}


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as its own gzip member, so that it can be read independently."""
    header = encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + 2 * CRLF, level=1, wbits=31)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped file.

    Raises ``ValueError`` on corrupt data, after yielding the preceding records.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line == CRLF:
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("not a WARC record")
            lines = [line]
            while (line := stream.readline(_MAX_LINE_BYTES)) not in (CRLF, b""):
                lines.append(line)
            fields = parse_header(b"".join(lines).removesuffix(CRLF))[1]
            length = fields.get("content-length", "")
            if not length.isdecimal() or int(length) > _MAX_BLOCK_BYTES:
                raise ValueError("a record has no usable length")
            block = stream.read(int(length))
            if stream.read(4) != 2 * CRLF:
                raise ValueError("a record doesn't end where its length says")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"bad compression: {error}") from error


def encode_chunks(payload: bytes, chunk_size: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_size]
        for start in range(0, len(payload), chunk_size)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunks(body: bytes) -> bytes:
    """Decode a chunked HTTP body, discarding chunk extensions and trailers."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, position):
        chunk_size = int(header[1], 16)
        if not chunk_size:
            return b"".join(chunks)
        position = header.end() + chunk_size + 2
        if body[position - 2 : position] != CRLF:
            break
        chunks.append(body[header.end() : position - 2])
    raise ValueError("broken chunked framing")


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of the HTTP message in ``block``, decoding it if it is chunked."""
    header, _, body = block.partition(2 * CRLF)
    transfer_encoding = parse_header(header)[1].get("transfer-encoding", "")
    return (
        decode_chunks(body) if transfer_encoding.lower().endswith("chunked") else body
    )
