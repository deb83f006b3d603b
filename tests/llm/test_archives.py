"""Tests for ARC parsing and WARC conversion on synthetic archives, some deliberately corrupted."""

from __future__ import annotations

import gzip
import uuid
import zlib
from hashlib import sha256
from pathlib import Path

import pytest

from intentcast.llm.arc import read_arc
from intentcast.llm.warc import read_archive_files, convert_to_warc, read_warc
from intentcast.session import session_settings
from tests.compare import assert_rows
from tests.llm import corpora
from tests.llm.corpora import LARGE_DATA_CONF, make_df

FILES_SCHEMA = "path string, content binary"
HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# A payload that mimics ARC and WARC headers and record separators.
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://x/ 0.0.0.0 19960101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n\0\xff" * 3
)


def record(version: int, url: str, body: bytes, date: str = "19961104142103") -> bytes:
    v2_fields = " 200 0123abcd - 209 a.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(body)}\n".encode()
        + body
        + b"\n"
    )


def start(version: int) -> bytes:
    return record(
        version, "filedesc://a.arc", f"{version} 0 Somebody\nURL and so on\n".encode()
    )


def read_archive_members(path: Path) -> list[bytes]:
    remaining, members = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return members


def test_reads_arc_v1_and_v2_using_declared_lengths(spark):
    v1_archive = (
        start(1)
        + record(1, "http://a/with space", HTTP_HEADERS + HEADER_LIKE_PAYLOAD)
        + record(1, "dns:a", b"")
    )
    v2_records = [start(2), record(2, "http://b/", HTTP_HEADERS, date="200101020304")]
    files = [
        ("one", v1_archive),
        ("two", b"".join(map(gzip.compress, v2_records))),
        ("none", None),
        ("nil", b""),
    ]
    records = read_arc(make_df(spark, files, FILES_SCHEMA))
    assert_rows(
        records.drop("problem", "ip", "content_type"),
        [
            (
                "one",
                len(start(1)),
                1,
                "http://a/with space",
                "19961104142103",
                HTTP_HEADERS,
                HEADER_LIKE_PAYLOAD,
            ),
            ("one", v1_archive.index(b"dns:"), 1, "dns:a", "19961104142103", b"", b""),
            ("two", len(start(2)), 2, "http://b/", "20010102030400", HTTP_HEADERS, b""),
        ],
    )
    common_fields = records.select("problem", "ip", "content_type")
    assert_rows(common_fields, [(None, "192.0.2.1", "text/html")] * 3)


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "salted"])
def test_duplicate_payloads_become_revisits_of_earliest_record(
    spark, tmp_path, settings
):
    late_records = [
        record(
            1, f"http://late/{k}", HTTP_HEADERS + HEADER_LIKE_PAYLOAD, "20000101000000"
        )
        for k in range(9)
    ]
    boundary_records = [
        record(2, f"http://{n}/{k}", HTTP_HEADERS + b"x" * n)
        for n in (99, 100)
        for k in (1, 2)
    ]
    early_record = record(2, "http://early/a b", HTTP_HEADERS + HEADER_LIKE_PAYLOAD)
    files = [
        (
            "a",
            start(1)
            + b"".join(late_records)
            + record(1, "ftp://file", HEADER_LIKE_PAYLOAD),
        ),
        ("b", start(2) + early_record + b"".join(boundary_records)),
    ]
    with session_settings(spark, settings):
        input_df = corpora.with_conflicting_columns(
            make_df(spark, files, FILES_SCHEMA), "url", "original"
        )
        assert not convert_to_warc(input_df, str(tmp_path / "warc [1]")).count()
    rows_by_url = {
        r.url: r
        for r in read_warc(
            read_archive_files(spark, str(tmp_path / "warc [1]"))
        ).collect()
    }

    original = rows_by_url["http://early/a%20b"]
    assert (
        original.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'b#{len(start(2))}').urn}>"
    )
    assert (original.record_type, original.http_headers, original.payload) == (
        "response",
        HTTP_HEADERS,
        HEADER_LIKE_PAYLOAD,
    )
    assert original.headers["warc-date"] == "1996-11-04T14:21:03Z"
    assert (
        original.headers["warc-block-digest"]
        == f"sha256:{sha256(HTTP_HEADERS + HEADER_LIKE_PAYLOAD).hexdigest()}"
    )
    for row in (rows_by_url[f"http://late/{k}"] for k in range(9)):
        assert (row.record_type, row.refers_to, row.payload) == (
            "revisit",
            original.record_id,
            b"",
        )
        assert row.payload_digest == f"sha256:{sha256(HEADER_LIKE_PAYLOAD).hexdigest()}"
    record_types = [
        rows_by_url[f"http://{n}/{k}"].record_type for n in (99, 100) for k in (1, 2)
    ]
    assert record_types == ["response", "response", "response", "revisit"]
    assert (
        rows_by_url["ftp://file"].record_type,
        rows_by_url["ftp://file"].payload,
    ) == ("resource", HEADER_LIKE_PAYLOAD)

    members = [
        m
        for path in (tmp_path / "warc [1]").glob("*.warc.gz")
        for m in read_archive_members(path)
    ]
    assert len(members) == len(rows_by_url) == 15
    for member in members:
        header, _, body = member.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and body.endswith(b"\r\n\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))


def test_reports_corruption_and_converts_remaining_records(spark, tmp_path):
    valid_record = record(1, "http://good/", HTTP_HEADERS)
    large_payload = b"ab" * (9 << 20)
    files = [
        ("noise", start(1) + b"not a header\nnor this\n" + valid_record),
        (
            "cut",
            (start(1) + record(1, "http://cut/", HTTP_HEADERS + HEADER_LIKE_PAYLOAD))[
                :-30
            ],
        ),
        ("future", start(3) + valid_record),
        (
            "packed",
            gzip.compress(start(1) + valid_record) + gzip.compress(valid_record)[:20],
        ),
        (
            None,
            gzip.compress(
                start(1) + record(1, "http://huge/", HTTP_HEADERS + large_payload), 1
            ),
        ),
        *[("twice", start(1) + valid_record)] * 2,
    ]
    errors = convert_to_warc(
        make_df(spark, files, FILES_SCHEMA), str(tmp_path / "warc")
    )
    assert {row.path: row.problem for row in errors.collect()} == {
        "noise": "bad header",
        "cut": "truncated",
        "future": "unknown version",
        "packed": "bad compression",
    }
    records = read_warc(read_archive_files(spark, str(tmp_path / "warc")))
    assert_rows(
        records.selectExpr(
            "url", "problem", "headers['warc-truncated']", "length(payload)"
        ),
        [
            *[("http://good/", None, None, 0)] * 4,
            ("http://cut/", None, "unspecified", len(HEADER_LIKE_PAYLOAD) - 29),
            ("http://huge/", None, None, len(large_payload)),
        ],
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert not convert_to_warc(
        make_df(spark, [], FILES_SCHEMA), str(tmp_path / "warc")
    ).count()
    assert not read_warc(read_archive_files(spark, str(tmp_path / "warc"))).count()
