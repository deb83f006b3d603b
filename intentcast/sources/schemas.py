"""Schemas for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT, _DATE = StringType(), DateType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# These seven columns form the deduplication key: rows that match on all of them are duplicates.
EVENT = _build_schema(
    user_id=_LONG,
    sku_id=_LONG,
    action_time=TimestampNTZType(),
    model_id=_LONG,
    action_type=_INT,
    cate=_INT,
    brand=_LONG,
)
ACTIONS = StructType([*EVENT, *_build_schema(log_date=_DATE)])
USERS = _build_schema(
    user_id=_LONG, age=_TEXT, sex=_INT, user_lv_cd=_INT, user_reg_tm=_DATE
)
PRODUCTS = _build_schema(
    sku_id=_LONG, a1=_INT, a2=_INT, a3=_INT, cate=_INT, brand=_LONG
)
COMMENTS = _build_schema(
    dt=_DATE, sku_id=_LONG, comment_num=_INT, has_bad=_INT, bad_rate=_DOUBLE
)
SCORES = _build_schema(train_cutoff=_DATE, user_id=_LONG, sku_id=_LONG, prob=_DOUBLE)
TEXT_LINES = _build_schema(file_name=_TEXT, line_no=_LONG, raw_line=_TEXT)
BYTE_LINES = _build_schema(file_name=_TEXT, line_no=_LONG, raw_line=BinaryType())

TABLES = {
    "actions": ACTIONS,
    "users": USERS,
    "products": PRODUCTS,
    "sku_comments": COMMENTS,
    "model_scores": SCORES,
    "action_lines": TEXT_LINES,
    "user_lines": BYTE_LINES,
    "product_lines": TEXT_LINES,
    "comment_lines": TEXT_LINES,
}


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise ValueError if any declared column is missing or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in TABLES[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"{table_name} does not match its schema: {'; '.join(mismatches)}"
        )
