"""Convert ARC files to WARC 1.1, deduplicating payloads as revisit records, and read WARC files."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    min_by,
    octet_length,
    overlay,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from intentcast.llm.arc import (
    GZIP_ERRORS,
    read_arc,
    read_up_to,
    split_http_response,
    open_decompressed,
)
from intentcast.llm.frames import with_lookup_columns
from intentcast.llm.tasks import CHUNK_SIZE, iter_chunks, map_rows
from intentcast.session import materialize
from intentcast.sources.folders import escape_glob

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_RECORD = b"\r\n\r\n"
_WARC_RECORD_SCHEMA = (
    "path string, offset long, problem string, headers map<string, string>, "
    "http_headers binary, payload binary"
)


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as `path` and `content`. A task holds one compressed file at a time."""
    return (
        spark.read.format("binaryFile")
        .load(escape_glob(folder))
        .select("path", "content")
    )


def convert_to_warc(
    arc_files: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
    file_bytes: int = 64 << 20,
) -> DataFrame:
    """Write the records of ARC files (`path`, `content`) to a new folder of `.warc.gz` files.

    Each record is a separate gzip member, in files of up to about `file_bytes`. It gets an ISO
    date, SHA-256 digests and a name-based UUID derived from its file and offset, so ids are stable
    across reruns. An HTTP capture becomes a `response` and anything else a `resource`. Among HTTP
    captures with identical payloads of at least `min_revisit_bytes`, the first remains a response
    and the duplicates become `revisit` records with no payload. Captures are ordered by
    `precedence`, an expression over the columns of `read_arc` (default: the date), with nulls last
    and ties broken by file and offset.

    Returns the `path`, `offset` and `problem` of everything that could not be fully read. A
    truncated record is converted with its available data and marked as truncated. Empty and very
    long payloads are preserved. A file passed twice is converted twice, a null path is treated as
    empty, other columns are ignored, and empty input produces a folder with no records.
    """
    captures = read_arc(arc_files).fillna("", ["path"])
    rank = col("date") if precedence is None else precedence
    iso_date_args = r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z"
    record = struct(
        _record_id(concat_ws("#", "path", "offset")).alias("id"),
        replace("url", lit(" "), lit("%20")).alias("uri"),
        regexp_replace("date", *iso_date_args).alias("date"),
    )
    captures = captures.withColumns({"record": record, "digest": sha2("payload", 256)})

    can_dedupe = _is_http() & (octet_length("payload") >= min_revisit_bytes)
    index = materialize(
        captures.select(
            *("path", "offset", "problem", "record"),
            when(can_dedupe & col("problem").isNull(), unhex("digest")).alias("digest"),
            struct(rank.isNull().alias("is_last"), rank.alias("rank")).alias("rank"),
        )
    )
    weight = 2 + octet_length("original.uri") / 64
    record_id = col("record.id")
    candidates = index.filter("digest IS NOT NULL")
    first_record = min_by("record", struct("rank", "path", "offset")).alias("original")
    originals = candidates.groupBy("digest").agg(
        first_record, count("*").alias("count")
    )
    originals = materialize(originals.filter("count > 1").drop("count"))
    revisits = with_lookup_columns(
        candidates, col("digest"), originals, record_id, weight
    )
    revisits = (
        revisits.filter("record.id != original.id")
        .select(record_id, "original")
        .distinct()
    )

    readable = captures.filter("url IS NOT NULL")
    records = with_lookup_columns(
        readable, record_id, materialize(revisits), record_id, weight
    )
    chunks = map_rows(
        records.select(_serialize_record()), _compress_records, "members binary"
    )
    write_gzip_members(
        chunks, folder, ".warc.gz", rows_per_file=max(1, file_bytes // CHUNK_SIZE)
    )
    return index.filter("problem IS NOT NULL").select("path", "offset", "problem")


def _is_http() -> Column:
    return octet_length("http_headers") > 0


def _record_id(name: Column) -> Column:
    """Return the version 5 UUID of `name` in the URL namespace."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = r"(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(digest, variant, 17), pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _serialize_record() -> Column:
    """Serialize a capture as a binary WARC record."""
    is_revisit = col("original").isNotNull()
    full_block = concat("http_headers", "payload")
    block = when(is_revisit, col("http_headers")).otherwise(full_block)
    media_type = (
        when(_is_http(), "application/http;msgtype=response")
        .when(col("content_type").contains("/"), col("content_type"))
        .otherwise("application/octet-stream")
    )
    record_type = (
        when(is_revisit, "revisit").when(_is_http(), "response").otherwise("resource")
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": col("record.id"),
        "WARC-Date": col("record.date"),
        "WARC-Target-URI": col("record.uri"),
        "WARC-IP-Address": when(~col("ip").isin("-", "0.0.0.0"), col("ip")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.id"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": col("original.date"),
        "WARC-Truncated": when(col("problem").isNotNull(), "unspecified"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2(block, 256)),
        "Content-Type": media_type,
        "Content-Length": octet_length(block).cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n"))
    return concat(header.cast("binary"), block, lit(_END_OF_RECORD))


def gzip_member(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    A gzip member ends with the high byte of its uncompressed size, so a record of 16 MiB or more
    needs an empty member appended.
    """
    compressed = gzip.compress(record, compresslevel=1, mtime=0)
    return compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed


def write_gzip_members(
    chunks: DataFrame, folder: str, extension: str, rows_per_file: int
) -> None:
    """Write a binary column of `gzip_member` output to a new folder.

    Uses Spark's text writer because it supports any file system and tolerates task failures. The
    writer appends a separator to each row, so the row's trailing zero byte is stripped and written
    back as the separator.
    """
    members = col(chunks.columns[0])
    lines = chunks.select(
        members.substr(lit(1), octet_length(members) - 1).cast("string")
    )
    writer = lines.write.option("maxRecordsPerFile", rows_per_file)
    writer.text(folder, compression="none", lineSep="\0")

    spark = chunks.sparkSession
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    file_system = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in file_system.globStatus(
        hadoop_path(f"{escape_glob(folder)}/part-*.txt")
    ):
        name = status.getPath().getName().removesuffix(".txt") + extension
        if not file_system.rename(status.getPath(), hadoop_path(folder, name)):
            raise OSError(f"could not name {folder}/{name}")


def _compress_records(rows: Iterator[tuple]) -> Iterator[tuple]:
    for members in iter_chunks(gzip_member(record) for (record,) in rows):
        yield (b"".join(members),)


def read_warc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files (`path`, `content`) into one row per record.

    Each row has `path`, `offset`, `headers` (keyed by lowercase name), `http_headers` and
    `payload`, plus `record_type`, `record_id`, `url`, `refers_to` and `payload_digest` from the
    headers. As in `read_arc`, `problem` is set for anything that cannot be fully read.
    """
    headers = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "url": "warc-target-uri",
        "refers_to": "warc-refers-to",
        "payload_digest": "warc-payload-digest",
    }
    records = map_rows(
        files.select("path", "content"), _read_files, _WARC_RECORD_SCHEMA
    )
    return records.withColumns(
        {name: col("headers")[key] for name, key in headers.items()}
    )


def _read_files(files: Iterator[tuple]) -> Iterator[tuple]:
    for path, content in files:
        yield from (
            (path, *record) for record in _parse_records(open_decompressed(content))
        )


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    offset, is_resyncing = 0, False
    try:
        while line := stream.readline():
            headers = _parse_headers(stream) if line.startswith(b"WARC/") else {}
            if headers.get("content-length", "").isdecimal():
                length, is_resyncing = int(headers["content-length"]), False
                block = read_up_to(stream, length)
                is_http = headers.get("content-type", "").startswith("application/http")
                parts = split_http_response(block) if is_http else (b"", block)
                yield offset, (
                    "truncated" if len(block) < length else None
                ), headers, *parts
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield offset, "bad header", None, None, None
            offset = stream.tell()
    except GZIP_ERRORS:
        yield offset, "bad compression", None, None, None


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers
