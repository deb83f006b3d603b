"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from intentcast.operators.skew import BROADCAST_ROWS, HOT_KEY_ROWS

# Disable broadcast joins and force salting for keys with only a few rows.
LARGE_DATA_CONF = {
    BROADCAST_ROWS[0]: "0",
    HOT_KEY_ROWS[0]: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ÉCOLE İstanbul ẞ ΟΔΟΣ 漢字 😀 no break line\x85next",
    "nul\0byte and\x1fseparator",
    "x" * 70_000,
    " ".join(f"w{number % 9_973}" for number in range(60_000)),
]

_ASCII_LOWER_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def letter_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate a random mix of synthetic words and English stop words."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the of and to in is that for with".split())
        return "".join(
            rng.choices("ba de ki lo mu na pe ri so tu vé".split(), k=rng.randint(2, 4))
        )

    return " ".join(generate_word() for _ in range(n_words))


def _make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(rows, schema)).coalesce(3)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its `doc_id`."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus ones that collide with operator internals or need escaping."""
    internal_names = (
        "_result _key _salt _found _identity count node digest row a.b".split()
    )
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*names, *internal_names])
    )


def assert_conflicting_columns_preserved(row) -> None:
    assert {
        row[name] for name in ("_result", "_key", "_salt", "count", "row", "a.b")
    } == {"mine"}


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the tables to a new data directory and return its path. Omitted tables are empty."""
    schemas = {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
        "pages": "page_id long, url string, html string",
    }
    data_dir.mkdir(parents=True)
    for name, schema in schemas.items():
        pq.write_table(
            _make_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
