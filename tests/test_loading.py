"""Test CSV ingestion: parsing, validation and storage. All input lines are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from intentcast.functions.parsing import parse_field
from intentcast.plans import activity, loading, profiles
from intentcast.session import session_settings
from intentcast.sources import deliveries, schemas
from intentcast.sources.outputs import AppendTable
from intentcast.sources.shop import LoadedTables, read_table
from tests.compare import assert_matches_definition, assert_rows
from tests.shops import edge_case_shop, make_line_rows, write_shop

USER_HEADER = b"user_id,age,sex,user_lv_cd,user_reg_tm"


def parse_cell(text: str, type_name: str):
    """Parse one field in plain Python. Raise ValueError if it is invalid for the given type."""
    if text in ("", "NULL"):
        return None
    if type_name == "string":
        return text
    if type_name in ("int", "bigint") and re.fullmatch(r"-?[0-9]+(\.0)?", text):
        limit = 2**31 if type_name == "int" else 2**63
        if -limit <= (number := int(text.removesuffix(".0"))) < limit:
            return number
    if type_name == "double" and re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        return float(text)
    if type_name == "date" and str(day := date.fromisoformat(text)) == text:
        return day
    if (
        type_name == "timestamp_ntz"
        and str(timestamp := datetime.fromisoformat(text))[:19] == text
    ):
        return timestamp
    raise ValueError(text)


def parse_user_line(raw: bytes, header: list[str]) -> tuple:
    """Parse one user export line in plain Python and return `(status, *values)`."""
    null_values = [None] * len(header)
    try:
        cells = raw.decode("gbk").split(",")
        if len(cells) != len(header):
            return ("field_count", *null_values)
        values = [
            parse_cell(cells[header.index(field.name)], field.dataType.simpleString())
            for field in schemas.USERS
        ]
    except UnicodeDecodeError:
        return ("bad_encoding", *null_values)
    except ValueError:
        return ("bad_value", *null_values)
    return ("missing_value", *null_values) if values[0] is None else ("ok", *values)


@pytest.mark.parametrize(
    ("data_type", "examples"),
    [
        (IntegerType(), ["17.0", "-2147483648", "2147483647", "0" * 30 + "7"]),
        (LongType(), ["-9223372036854775808", "9223372036854775807.0", "0"]),
        (DoubleType(), ["0.0313", "12", "1.5"]),
        (DateType(), ["2016-02-29", "2015-12-31", "0001-01-01"]),
        (TimestampNTZType(), ["2016-02-29 23:59:50", "2016-03-27 00:00:00"]),
    ],
)
def test_malformed_field_parsing_matches_python_reference(spark, data_type, examples):
    mutations = ["", *"0123456789.-+: eEdfTZ/\t\r\n\x00\x85７٣"]
    mutated_texts = {
        text[:position] + mutation + text[position + n_replaced :]
        for text in examples
        for position in range(len(text) + 1)
        for mutation in mutations
        for n_replaced in (0, 1, 2)
    }

    def parse_or_none(text: str):
        try:
            return parse_cell(text, data_type.simpleString())
        except ValueError:
            return None

    cells_df = spark.createDataFrame([(text,) for text in mutated_texts], "text string")
    parsed_df = cells_df.selectExpr("text", parse_field("text", data_type))
    assert_rows(parsed_df, [(text, parse_or_none(text)) for text in mutated_texts])


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir"])
def test_user_load_matches_python_reference(spark, request, shop, work_dir):
    data_dir = request.getfixturevalue(shop)
    lines = [
        (row["file_name"], row["line_no"], row["raw_line"])
        for row in pq.read_table(f"{data_dir}/user_lines.parquet").to_pylist()
    ]
    headers = {
        name: raw.decode().strip().split(",")
        for name, line_no, raw in lines
        if line_no == 1
    }
    expected = {
        (name, line_no, raw): parse_user_line(raw.removesuffix(b"\r"), headers[name])
        for name, line_no, raw in lines
        if line_no > 1 and raw.removesuffix(b"\r")
    }
    loaded_df = loading.load_user_file(spark, data_dir, work_dir=work_dir)
    assert_rows(loaded_df, [(*line[:2], *values) for line, values in expected.items()])
    assert_rows(
        AppendTable(spark, f"{work_dir}/quarantine/users").read(),
        [
            (*line[:2], values[0], line[2])
            for line, values in expected.items()
            if values[0] != "ok"
        ],
    )


def test_two_byte_sequence_decoding_matches_strict_gbk_codec(spark):
    ages = [
        bytes([lead, trail])
        for lead in range(0x80, 0x100)
        for trail in range(0x2C, 0x100)
    ]
    data_lines = [b"1," + age + b",,," for age in ages]
    lines_pdf = pd.DataFrame(make_line_rows("users.csv", USER_HEADER, *data_lines))
    parsed_df = deliveries.parse_lines(
        spark.createDataFrame(lines_pdf, schemas.BYTE_LINES), deliveries.USER_FILE
    )
    expected = (parse_user_line(raw, schemas.USERS.names) for raw in data_lines)
    assert_rows(
        parsed_df.selectExpr("line_no", "status", "IF(status = 'ok', age, NULL)"),
        [
            (line_no, status, age)
            for line_no, (status, _, age, *_) in enumerate(expected, start=2)
        ],
    )
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_missing_header_column_quarantines_entire_file(spark, tmp_path):
    lines = make_line_rows(
        "users.csv", b"user_id,age,sex,level,user_reg_tm", b"1,-1,0,1,2016-01-01"
    )
    loaded_df = loading.load_user_file(spark, write_shop(tmp_path, user_lines=lines))
    assert_rows(
        loaded_df.select("line_no", "status", "user_id"), [(2, "bad_header", None)]
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {"a.csv": [f"a{n}\r" for n in range(3000)], "b.csv": ["b", "", "b"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        lines_df = deliveries.read_lines(
            spark, [f"{tmp_path}/*.csv"], deliveries.ACTION_FILE
        )
    lines_df = lines_df.selectExpr(
        "substring_index(file_name, '/', -1)", "line_no", "raw_line"
    )
    assert_rows(
        lines_df,
        [row for name, lines in files.items() for row in make_line_rows(name, *lines)],
    )


def test_retrying_interrupted_event_load_ingests_each_line_exactly_once(
    spark, awkward_dir, work_dir, stopping
):
    with stopping("data"):
        loading.load_action_files(spark, awkward_dir, work_dir=work_dir)
    for _ in range(2):
        loaded_df = loading.load_action_files(spark, awkward_dir, work_dir=work_dir)
        assert_matches_definition(loaded_df, awkward_dir, "load_action_files")
    assert list(Path(work_dir, "actions").glob("version=*/event_date=2016-03-27"))


def test_product_upsert_is_idempotent(spark, awkward_dir, work_dir):
    first_run_rows = loading.load_product_file(
        spark, awkward_dir, work_dir=work_dir
    ).collect()
    second_run_df = loading.load_product_file(spark, awkward_dir, work_dir=work_dir)
    assert {row.outcome for row in first_run_rows} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_rows(second_run_df, [(*row[:-1], "unchanged") for row in first_run_rows])
    assert AppendTable(spark, f"{work_dir}/quarantine/products").read().count() == 2


def test_repeated_review_merge_rewrites_only_affected_date_partitions(
    spark, awkward_dir, tmp_path, work_dir
):
    comments_table = LoadedTables(spark, work_dir).sku_comments
    loading.load_comment_file(spark, awkward_dir, work_dir=work_dir)
    initial_paths = comments_table.folders()
    loading.load_comment_file(spark, awkward_dir, work_dir=work_dir)
    assert comments_table.folders() == initial_paths

    resent_lines = [
        (f"resent-{name}", *rest) for name, *rest in edge_case_shop()["comment_lines"]
    ]
    resent_dir = write_shop(tmp_path / "resent", comment_lines=resent_lines)
    merged_df = loading.load_comment_file(spark, resent_dir, work_dir=work_dir)
    assert_matches_definition(merged_df, awkward_dir, "load_comment_file")
    rewritten_dates = {
        day
        for day, path in comments_table.folders().items()
        if path != initial_paths[day]
    }
    assert rewritten_dates == {date(1582, 10, 10), date(2016, 4, 1), date(2016, 5, 2)}


def test_ingested_csv_data_is_readable_by_downstream_jobs(spark, tmp_path, work_dir):
    def ingest_csv(job, name: str, text: str) -> None:
        (tmp_path / name).write_text(text, encoding="gbk")
        job(spark, work_dir, files=str(tmp_path / name), work_dir=work_dir)

    header = "user_id,sku_id,time,model_id,type,cate,brand\n"
    ingest_csv(
        loading.load_action_files,
        "03.csv",
        header + "7.0,5,2016-03-31 10:00:00,,1,8,2\n",
    )
    ingest_csv(
        loading.load_action_files,
        "04.csv",
        header + "7.0,5,2016-04-10 10:00:00,,2,8,2\n",
    )
    ingest_csv(
        loading.load_user_file,
        "u.csv",
        f"{USER_HEADER.decode()}\n7,-1,0,1,\n7,26-35岁,0,1,\n",
    )
    ingest_csv(
        loading.load_product_file, "p.csv", "sku_id,a1,a2,a3,cate,brand\n5,1,2,-1,8,2\n"
    )

    expected_times = [(datetime(2016, 3, 31, 10),), (datetime(2016, 4, 10, 10),)]
    assert_rows(
        read_table(spark, work_dir, "actions").select("action_time"), expected_times
    )
    assert_rows(
        activity.pair_action_counts(spark, work_dir), [(7, 5, 0, 1, 0, 0, 0, 0)]
    )
    assert_rows(
        profiles.user_profile(spark, work_dir).select("user_id", "age_3"), [(7, 1)]
    )
    assert_rows(read_table(spark, work_dir, "products"), [(5, 1, 2, -1, 8, 2)])
