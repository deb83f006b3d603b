"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from intentcast.definitions import get_sql_definitions
from intentcast.sources.schemas import TABLES


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the tables in a data directory."""
    connection = duckdb.connect()
    for name in TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.register(name, pq.read_table(path))
    return connection.execute(sql)


def get_labelled_pairs(data_dir: str, cutoff: str) -> pd.DataFrame:
    """Label every pair with an event in the week before the cutoff or the five days starting at it."""
    return run_sql(
        data_dir,
        f"""
        SELECT
            user_id, sku_id,
            bool_or(action_time < c) AS active,
            bool_or(action_time < c AND cate = 8 AND brand IS NOT NULL) IS TRUE AS candidate,
            bool_or(action_time >= c AND action_type = 4) AS ordered
        FROM (SELECT *, DATE '{cutoff}' AS c FROM actions)
        WHERE user_id IS NOT NULL AND action_time >= c - 7 AND action_time < c + 5
        GROUP BY ALL
        """,
    ).df()


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and floating-point error."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        cells = zip(df.columns, actual_row, expected_row, strict=True)
        mismatches = {
            name: (value, other)
            for name, value, other in cells
            if not _values_match(value, other)
        }
        assert not mismatches, f"{mismatches} in the row that starts {actual_row[:4]}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows(df, expected.fetchall())


def assert_matches_definition(df: DataFrame, data_dir: str, job: str) -> None:
    assert_matches_sql(df, data_dir, get_sql_definitions()[job])


def auc(scores: pd.Series, is_positive: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties as 0.5."""
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(scores) - n_pos)
    )


def list_file_mtimes(root_dir: str | Path) -> dict[str, int]:
    """Map the relative path of every file under `root_dir` to its modification time."""
    files = (path for path in Path(root_dir).rglob("*") if path.is_file())
    return {str(path.relative_to(root_dir)): path.stat().st_mtime_ns for path in files}


def corrupt_file(path: Path) -> None:
    """Overwrite a file with null bytes, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _row_sort_key(row: tuple) -> list:
    """Return a null-safe sort key. Key columns always come first, so doubles never affect the order."""
    return [(value is not None, value) for value in row]
