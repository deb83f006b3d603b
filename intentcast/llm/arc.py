"""Reader for ARC files, the predecessor of WARC. Supports versions 1 and 2, plain or gzipped.

A file starts with a `filedesc://` record whose body begins with the version. Each record has a
header line of space-delimited fields, the last of which declares the length of the following body.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from intentcast.llm.tasks import map_rows

# Header line patterns for each version. Old crawls have spaces in URLs and content types.
_HEADER_PREFIX = rb"(?P<url>\S+(?: \S+){0,50}?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<type>\S*(?: \S+){0,5}?)"
_HEADER_SUFFIX = rb" (?P<length>\d{1,15})\r?\n"
_HEADER_PATTERNS = {
    b"1": re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
    b"2": re.compile(
        _HEADER_PREFIX
        + rb" (?P<status>\d+|-) (?P<checksum>\S+) \S+ \d+ \S+"
        + _HEADER_SUFFIX
    ),
}
_FILE_HEADER_PATTERN = re.compile(rb"filedesc://.*" + _HEADER_SUFFIX)
_HTTP_HEADERS_END_PATTERN = re.compile(rb"\n\r?\n")
_ARC_RECORD_SCHEMA = (
    "path string, offset long, problem string, version int, url string, ip string, date string, "
    "content_type string, http_headers binary, payload binary"
)
GZIP_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)


def read_arc(files: DataFrame) -> DataFrame:
    """Parse ARC records from rows of `path` and `content`, as read by Spark's `binaryFile` source.

    Each record has its `path`, its `offset` in the decompressed file, the header's `version`,
    `url`, `ip`, `date` (14 digits) and `content_type`, and its body split into `http_headers`
    (empty if it is not an HTTP response) and `payload`. Corrupt data is never dropped silently:
    `problem` is "truncated" for a body shorter than declared, and an unparseable section produces
    a row with a null `url`, after which parsing resumes at the next valid header. Null or empty
    content produces no records.
    """
    return map_rows(files.select("path", "content"), _read_files, _ARC_RECORD_SCHEMA)


def open_decompressed(content: bytes | None) -> BinaryIO:
    """Open file content as a binary stream, decompressing any gzip members."""
    stream = io.BytesIO(content or b"")
    return (
        gzip.GzipFile(fileobj=stream)
        if content and content[:2] == b"\x1f\x8b"
        else stream
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(body: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (including the trailing blank line) and payload."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    separator = _HTTP_HEADERS_END_PATTERN.search(body)
    return (
        (body[: separator.end()], body[separator.end() :]) if separator else (body, b"")
    )


def _read_files(files: Iterator[tuple]) -> Iterator[tuple]:
    for path, content in files:
        for record in _parse_records(open_decompressed(content)):
            yield path, *record, *[None] * (9 - len(record))


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    version, offset, is_resyncing = None, 0, False
    try:
        while line := stream.readline():
            body = b""
            if header := _FILE_HEADER_PATTERN.fullmatch(line):
                body, is_resyncing = read_up_to(stream, int(header["length"])), False
                version = body.partition(b" ")[0]
            elif version in _HEADER_PATTERNS and (
                header := _HEADER_PATTERNS[version].fullmatch(line)
            ):
                body, is_resyncing = read_up_to(stream, int(header["length"])), False
                problem = "truncated" if len(body) < int(header["length"]) else None
                date = header["date"].ljust(14, b"0")[:14]
                fields = (header["url"], header["ip"], date, header["type"])
                decoded_fields = (field.decode(errors="replace") for field in fields)
                yield offset, problem, int(
                    version
                ), *decoded_fields, *split_http_response(body)
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield offset, (
                    "bad header" if version in _HEADER_PATTERNS else "unknown version"
                )
            offset += len(line) + len(body)
    except GZIP_ERRORS:
        yield offset, "bad compression"
