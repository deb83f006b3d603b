"""Read and parse delivered CSV files as numbered lines: `file_name`, `line_no`, `raw_line`.

Spark's CSV reader maps fields by position and does not report which line was malformed or why.
Column order varies between deliveries and every rejected line must be traceable, so lines are
parsed with column expressions instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from intentcast.functions.parsing import null_if_blank, parse_field
from intentcast.functions.sql import aggregate, literal, to_select_exprs
from intentcast.operators.skew import broadcast_if_small, ensure_parallelism
from intentcast.session import materialize, session_settings
from intentcast.sources import schemas

LINE_KEY = ("file_name", "line_no")

# Let `decode` use Java's GBK decoder and replace malformed bytes instead of failing.
_LENIENT_DECODING = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
# Java decodes GBK code A892 to a look-alike of the standard character, so correct it here.
_GBK_TEXT = "replace(decode(raw_line, 'GBK'), '\N{EARTH}', '\N{CIRCLED PLUS}')"
# Decoder output that indicates invalid GBK bytes: the replacement character,
# private-use code points, and the vendor-specific euro sign.
_INVALID_GBK_PATTERN = r"[\x{FFFD}\x{E000}-\x{F8FF}\x{20AC}]"


@dataclass(frozen=True)
class FileSpec:
    """Expected format of a CSV file. `headers` maps column names to header names that differ."""

    schema: StructType
    required: Sequence[str]
    headers: Mapping[str, str] = field(default_factory=dict)
    gbk: bool = False


ACTION_FILE = FileSpec(
    schemas.EVENT,
    required=("sku_id", "action_time", "action_type"),
    headers={"action_time": "time", "action_type": "type"},
)
USER_FILE = FileSpec(schemas.USERS, required=("user_id",), gbk=True)
PRODUCT_FILE = FileSpec(schemas.PRODUCTS, required=("sku_id",))
COMMENT_FILE = FileSpec(schemas.COMMENTS, required=("dt", "sku_id"))


def read_lines(spark: SparkSession, paths: Sequence[str], kind: FileSpec) -> DataFrame:
    """Read files as numbered lines, with the full path in `file_name`.

    Large files are split into blocks that are read in parallel. A line's number is its position
    within its block plus the line count of the file's preceding blocks.
    """
    lines = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
        f"CAST(value AS {'BINARY' if kind.gbk else 'STRING'}) AS raw_line",
    )
    lines = materialize(lines)
    blocks = aggregate(
        lines, ["file_name", "block"], {"first": "min(serial)", "size": "count(1)"}
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = blocks.select(
        "file_name",
        "block",
        (cumulative_lines - expr("size + first - 1")).alias("shift"),
    )
    joined = lines.join(
        broadcast_if_small(materialize(offsets)), ["file_name", "block"]
    )
    return joined.selectExpr("file_name", "serial + shift AS line_no", "raw_line")


def summarise_files(lines: DataFrame, dated: bool) -> list[Row]:
    """Return each file's `file_name`, content `fingerprint` and, if `dated`, the date of its
    latest timestamp (`last_day`), without parsing the CSV fields."""
    date_expr = r"regexp_extract(raw_line, '(\\d{4}-\\d\\d-\\d\\d) \\d\\d:')"
    checksum = "sum(CAST(xxhash64(line_no, raw_line) AS DECIMAL(28)))"
    aggs = {
        "fingerprint": f"concat(count(1), ' ', {checksum})",
        "last_day": f"max(try_cast({date_expr} AS DATE))" if dated else "NULL",
    }
    return aggregate(lines, ["file_name"], aggs).collect()


def parse_lines(lines: DataFrame, kind: FileSpec) -> DataFrame:
    """Parse and validate non-empty data lines, returning `status`, typed values and `raw_line`.

    The status is the first match among `bad_header`, `bad_encoding`, `field_count`, `bad_value`,
    `missing_value` and `ok`. Parsed values are valid only when the status is `ok`.
    """
    columns = kind.schema.names
    positions = {
        f"{name}_place": f"array_position(cells, {literal(kind.headers.get(name, name))})"
        for name in columns
    }
    headers = (
        _with_decoded_text(lines.filter("line_no = 1"), kind.gbk)
        .selectExpr("file_name", "split(text, ',') AS cells")
        .selectExpr("file_name", "size(cells) AS width", *to_select_exprs(positions))
        .filter(" AND ".join(f"{position} > 0" for position in positions))
    )

    cell_exprs = {
        f"{c}_cell": f"get(cells, CAST({c}_place AS INT) - 1)" for c in columns
    }
    text_exprs = {f"{c}_text": null_if_blank(f"{c}_cell") for c in columns}
    value_exprs = {
        f.name: parse_field(f"{f.name}_text", f.dataType) for f in kind.schema
    }
    checks = {
        "bad_header": "width IS NULL",
        "bad_encoding": (
            f"text RLIKE {literal(_INVALID_GBK_PATTERN)}" if kind.gbk else "false"
        ),
        "field_count": "size(cells) != width",
        "bad_value": " OR ".join(
            f"({c} IS NULL AND {c}_text IS NOT NULL)" for c in columns
        ),
        "missing_value": " OR ".join(f"{name} IS NULL" for name in kind.required),
    }
    cases = " ".join(
        f"WHEN {check} THEN {literal(status)}" for status, check in checks.items()
    )
    return (
        _with_decoded_text(
            ensure_parallelism(lines.filter("line_no > 1"), LINE_KEY), kind.gbk
        )
        .filter("text != ''")
        .join(broadcast_if_small(headers), "file_name", "left")
        .selectExpr("*", "split(text, ',', width + 1) AS cells")
        .selectExpr("*", *to_select_exprs(cell_exprs))
        .selectExpr("*", *to_select_exprs(text_exprs))
        .selectExpr("*", *to_select_exprs(value_exprs))
        # `explode` blocks predicate pushdown on `status`, which would duplicate the parsing.
        .selectExpr(
            *LINE_KEY,
            f"explode(array(CASE {cases} ELSE 'ok' END)) status",
            *columns,
            "raw_line",
        )
    )


def _with_decoded_text(lines: DataFrame, gbk: bool) -> DataFrame:
    """Add a `text` column with the decoded line, stripping one trailing carriage return."""
    if gbk:
        # Spark reads these settings at analysis time, not at execution time.
        with session_settings(lines.sparkSession, _LENIENT_DECODING):
            decoded = lines.selectExpr("*", f"{_GBK_TEXT} AS text")
    else:
        decoded = lines.selectExpr("*", "raw_line AS text")
    return decoded.withColumn(
        "text", expr(r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)")
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` of each key's latest record by file name and line number, keeping nulls."""
    latest_expr = f"max_by(struct({', '.join(columns)}), struct({', '.join(LINE_KEY)}))"
    return aggregate(rows, keys, {"last": latest_expr}).select("last.*")
