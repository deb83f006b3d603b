"""Model scores stored as CSV with a header, one file or directory per training cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from intentcast.functions.sql import literal
from intentcast.sources.folders import escape_glob, list_file_stamps
from intentcast.sources.outputs import FORMAT_OPTIONS, DatePartitionedTable
from intentcast.sources.schemas import SCORES
from intentcast.sources.shop import read_table

_DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def open_score_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open a score directory as a table. Reads by cutoff skip stale and uncommitted files."""
    return DatePartitionedTable(
        spark, path, split_by="train_cutoff", schema=SCORES, file_format="csv"
    )


def read_scores(
    spark: SparkSession, data_dir: str, scores_dir: str | None = None
) -> DataFrame:
    """Read scores from `scores_dir` if given, otherwise from `model_scores` in `data_dir`.

    `scores_dir` holds either the ensemble job's output or CSV files from an external tool,
    named like `anything_2016-04-11.csv` with the header `user_id,sku_id,prob`.
    """
    if scores_dir is None:
        return read_table(spark, data_dir, "model_scores")
    score_table = open_score_table(spark, scores_dir)
    return (
        score_table.read()
        if score_table.exists()
        else _read_plain_files(spark, score_table.path)
    )


def _read_plain_files(spark: SparkSession, scores_dir: str) -> DataFrame:
    # External tools may write IDs like 17.0, so parse them as decimals to avoid losing precision.
    schema_ddl = "user_id DECIMAL(20, 1), sku_id DECIMAL(20, 1), prob DOUBLE"
    reader = spark.read.schema(schema_ddl).options(**FORMAT_OPTIONS["csv"])
    cutoff_pattern = literal(f"({_DATE_GLOB})[.]csv$")
    files = list_file_stamps(spark, f"{escape_glob(scores_dir)}/*{_DATE_GLOB}.csv")
    return reader.csv(list(files)).selectExpr(
        f"CAST(regexp_extract(_metadata.file_name, {cutoff_pattern}) AS DATE) AS train_cutoff",
        "CAST(user_id AS BIGINT)",
        "CAST(sku_id AS BIGINT)",
        "prob",
    )
