"""Helpers for building column expressions as SQL strings.

The feature tables have hundreds of generated columns. A SQL string takes one JVM call per column,
whereas chained `Column` operators take several calls each, which adds seconds per query plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# Output column name -> SQL expression, in output order.
Columns = dict[str, str]
Value = date | bool | int | float | str


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return str(value)


def array(expressions: Iterable[str]) -> str:
    """Return a SQL array of the given expressions."""
    return f"array({', '.join(expressions)})"


def is_in(column: str, values: Iterable[Value]) -> str:
    """Return an IN predicate for the column, or `false` if `values` is empty."""
    literals = ", ".join(map(literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def count_where(condition: str) -> str:
    """Return an aggregate that counts the rows matching `condition`.

    Avoids a FILTER clause, whose generated code re-evaluates its inputs for every aggregate.
    """
    return f"count(IF({condition}, 1, NULL))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator`, or 0 if the denominator is 0 or either input is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def correlation(x: str, y: str) -> str:
    """Return an aggregate for the Pearson correlation, which is null if either input is constant."""
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
    return (
        f"IF({has_variance}, try_divide(covar_pop({x}, {y}), {stddev_product}), NULL)"
    )


def to_select_exprs(columns: Mapping[str, str]) -> list[str]:
    """Convert a column mapping to aliased expressions for `selectExpr`."""
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode each input row into the given rows, which must all have the same columns."""
    return f"inline({array('struct(' + ', '.join(to_select_exprs(row)) + ')' for row in rows)})"


def aggregate(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute `columns`. With no keys, the result always has exactly one row."""
    return df.groupBy(*keys).agg(*map(expr, to_select_exprs(columns)))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Value]]
) -> DataFrame:
    """Create a small DataFrame from one or more literal rows, such as a report's static rows."""
    rows = list(rows)
    values = ", ".join(f"({', '.join(map(literal, row.values()))})" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS listed({', '.join(rows[0])})")
