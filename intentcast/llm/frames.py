"""DataFrame helpers for collision-safe result columns, skew-aware joins and checkpointing."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from intentcast.operators.skew import broadcast_limit, salted_join, unique_column_name
from intentcast.session import materialize, resolve_work_folder
from intentcast.sources.folders import escape_glob

_MIN_ROWS_PER_TASK = 100_000


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing input columns with the same names."""
    struct_name = unique_column_name("_result", df)
    return _flatten_struct(df.select("*", struct_col.alias(struct_name)), struct_name)


def with_lookup_columns(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    salt_by: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Add the columns of a lookup table whose first column is a unique join key.

    Name collisions are handled as in `with_struct_fields`; see `join_lookup` for the join strategy.
    """
    key_name = unique_column_name("_key", df)
    struct_name = unique_column_name("_result", df)
    lookup_key, *value_cols = lookup_df.columns
    packed = lookup_df.select(
        col(lookup_key).alias(key_name), struct(*value_cols).alias(struct_name)
    )
    keyed = df.select("*", key.alias(key_name))
    if _can_broadcast(lookup_df, weight):
        joined = keyed.join(broadcast(packed), key_name, "left")
    else:
        joined = salted_join(keyed, packed, key_name, salt_by, "left")
    return _flatten_struct(joined.drop(key_name), struct_name)


def _flatten_struct(df: DataFrame, name: str) -> DataFrame:
    return df.drop(*df.schema[name].dataType.names).select("*", f"{name}.*").drop(name)


def _can_broadcast(df: DataFrame, weight: Column | None = None) -> bool:
    """Return whether `df` fits the broadcast limit; `weight` is each row's size in narrow rows."""
    size = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return size <= broadcast_limit(df)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join a narrow, materialized lookup table: broadcast if its row count allows, else salted."""
    if _can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, salt_by, how)


def checkpoint_compact(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and coalesce it so each task can read several small files."""
    checkpointed = materialize(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return checkpointed.coalesce(
        max(
            parallelism,
            checkpointed.coalesce(parallelism).count() // _MIN_ROWS_PER_TASK,
        )
    )


class CheckpointWorkspace:
    """Large tables in a new folder under `spark.checkpoint.dir`, where they outlive any executor.

    Leaving the `with` block removes that folder, so a result must be checkpointed before.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = resolve_work_folder(spark, None)
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet so that downstream reads benefit from column pruning."""
        path = f"{self._folder}/table-{next(self._numbers)}"
        # Small row groups keep the writer's memory low and let readers split the files.
        df.write.option("parquet.block.size", 16 << 20).parquet(path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def __enter__(self) -> CheckpointWorkspace:
        return self

    def __exit__(self, *_) -> None:
        folder = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )
