"""Persisted vocabularies for one-hot encoding the categorical fields of feature tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from intentcast.functions.encoding import Vocabulary
from intentcast.functions.sql import is_in
from intentcast.sources.outputs import SnapshotTable

_MAX_ONE_HOT_COLUMNS = 1000


def get_vocabulary_table(spark: SparkSession, work_dir: str) -> SnapshotTable:
    """Return the vocabulary table in the work directory."""
    return SnapshotTable(spark, f"{work_dir}/vocabularies")


def load_vocabulary(
    spark: SparkSession, work_dir: str, fields: Iterable[str]
) -> Vocabulary:
    """Load the codes for `fields`. Raises if no vocabulary is saved or cardinality is too high."""
    vocab_df = get_vocabulary_table(spark, work_dir).read()
    rows = (
        vocab_df.filter(is_in("field", fields))
        .orderBy("slot")
        .take(_MAX_ONE_HOT_COLUMNS + 1)
    )
    if len(rows) > _MAX_ONE_HOT_COLUMNS:
        raise ValueError(
            f"{', '.join(fields)} take too many values for a 0/1 column each"
        )
    return {field: [row.code for row in rows if row.field == field] for field in fields}
