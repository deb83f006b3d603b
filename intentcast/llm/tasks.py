"""Running Python inside Spark tasks, over Arrow batches cut into chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_SIZE = 1 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8(text: Column | str) -> Column:
    """A text as UTF-8 bytes; null is empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def iter_chunks(items: Iterable, size: Callable[..., int] = len) -> Iterator[list]:
    """Consecutive items in lists of about `CHUNK_SIZE`. No item is ever cut."""
    chunk, filled = [], 0
    for item in items:
        chunk.append(item)
        filled += size(item) + 16
        if filled >= CHUNK_SIZE:
            yield chunk
            chunk, filled = [], 0
    if chunk:
        yield chunk


def make_text_udf(
    function: Callable[[list[bytes]], Iterable[tuple]], schema: str
) -> Callable[[Column | str], Column]:
    """A column function from a text to a struct. `function` maps a chunk of texts to tuples."""
    _limit_arrow_batch_size(SparkSession.active())
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    @arrow_udf(struct)
    def per_text(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(text.as_py() for text in texts)
        parts = [
            _to_record_batch(function(chunk), fields).to_struct_array()
            for chunk in chunks
        ]
        return pa.chunked_array(parts, pa.struct(fields)).combine_chunks()

    return lambda text: per_text(to_utf8(text))


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through a generator of tuples."""
    _limit_arrow_batch_size(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        rows = (row for values in columns for row in zip(*values))
        for chunk in iter_chunks(function(rows), _row_size):
            yield _to_record_batch(chunk, fields)

    per_partition.__name__ = getattr(function, "func", function).__name__
    plainly_named = df.toDF(*(f"field_{number}" for number in range(len(df.columns))))
    return plainly_named.mapInArrow(per_partition, struct)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Spark's usual batch of 10,000 texts is copied several times outside the heap. So unless the
    session has chosen a size in bytes, it is given one here, and keeps it."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * CHUNK_SIZE)


def _row_size(row: tuple) -> int:
    return sum(len(value) for value in row if isinstance(value, Sized))


def _to_record_batch(rows: Iterable[tuple], fields: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), fields)
    ]
    return pa.record_batch(columns, schema=fields)
