"""Strict parsing of CSV fields.

A plain cast accepts padding, exponents, `inf` and partial dates. Here each field is validated
against a regex first, and the cast then rejects out-of-range values and invalid dates.
"""

from __future__ import annotations

from pyspark.sql.types import DataType

from intentcast.functions.sql import literal

_INTEGER_PATTERN = r"-?[0-9]+(\.0)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The accepted format for each column type. Exports write some integers like 17.0.
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[0-9]+(\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def null_if_blank(column: str) -> str:
    """Convert empty strings and the string 'NULL' to null."""
    return f"IF({column} IN ('', 'NULL'), NULL, {column})"


def parse_field(column: str, data_type: DataType) -> str:
    """Parse a string column as `data_type`, returning null for invalid values."""
    type_name = data_type.simpleString()
    if type_name == "string":
        return column
    anchored_pattern = literal(rf"\A{TYPE_PATTERNS[type_name]}\z")
    value = (
        f"substring_index({column}, '.', 1)"
        if TYPE_PATTERNS[type_name] == _INTEGER_PATTERN
        else column
    )
    return (
        f"IF({column} RLIKE {anchored_pattern}, try_cast({value} AS {type_name}), NULL)"
    )
