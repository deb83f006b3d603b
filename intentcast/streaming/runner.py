"""Helpers for reading tables as streams and writing streams to tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from intentcast.session import session_settings, shuffle_partitions
from intentcast.sources import schemas
from intentcast.sources.folders import Folder, VersionedFolder, escape_glob
from intentcast.sources.outputs import AppendTable, UpsertTable
from intentcast.sources.shop import LoadedTables, has_table

log = logging.getLogger(__name__)

# State grows with the number of users or pairs, so keep it on disk in RocksDB, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval. If `poll_seconds` is 0, the stream stops once caught up."""

    files_per_batch: int = 10_000
    poll_seconds: int = 0


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, data_dir: str, name: str, pace: TriggerConfig, table_path: str
) -> DataFrame:
    """Stream a table's plain Parquet files, plus any loads committed before the stream started.

    A stream cannot retract rows, so this raises ValueError if loaded rows already ingested into
    the table at `table_path` have since been replaced.
    """
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    folder = Folder(spark, data_dir)
    schema = schemas.TABLES[name]

    def read_parquet_stream(pattern: str, schema_ddl: str, **options: str) -> DataFrame:
        # By default, Spark skips files more than a week older than the newest file.
        options |= {"maxFilesPerTrigger": pace.files_per_batch, "maxFileAge": "36500d"}
        reader = spark.readStream.schema(schema_ddl).options(**options)
        return reader.parquet(f"{escape_glob(folder.path)}/{pattern}")

    # The file source requires a directory or a glob, so use a glob for anything but a directory.
    is_dir = folder.has(f"{name}.parquet") and not folder.has_file(f"{name}.parquet")
    plain_df = read_parquet_stream(
        f"{name}.parquet" if is_dir else f"{{{name}.parquet}}", schema.toDDL()
    )
    if name not in ("actions", "sku_comments"):
        return plain_df

    table = getattr(LoadedTables(spark, data_dir), name)
    if name == "actions":
        inputs = {
            f"version={version} {file}" for file, version in table.files().items()
        }
        extra_ddl = "file_name string, version int, event_date date"
        is_current = table.is_current()
    else:
        inputs, extra_ddl, is_current = (
            set(table.folders().values()),
            "version int",
            "true",
        )
    _require_append_only(VersionedFolder(spark, f"{table_path}/_loaded_input"), inputs)
    if inputs and pace.poll_seconds:
        log.warning(
            "Later loads of %s are taken in when the stream is started again.", name
        )

    # Include this source even with no loads, because a restarted query must have the same sources.
    input_dirs = ",".join(sorted({entry.split(" ")[0] for entry in inputs})) or "none"
    reader_options = {"basePath": table.path} if inputs else {}
    loaded_df = read_parquet_stream(
        f"{name}/{{{input_dirs}}}", f"{schema.toDDL()}, {extra_ddl}", **reader_options
    )
    return plain_df.select(schema.names).union(
        loaded_df.filter(is_current).select(schema.names)
    )


def _require_append_only(manifest: VersionedFolder, inputs: set[str]) -> None:
    previous_inputs = (
        set(json.loads(manifest.newest()[1])) if manifest.finished() else set()
    )
    if replaced := sorted(previous_inputs - inputs):
        raise ValueError(
            f"Input that this stream has taken in was replaced ({replaced[0]}); "
            "start it anew in another work folder."
        )
    if inputs != previous_inputs:
        manifest.finish(manifest.begin(), "pieces", json.dumps(sorted(inputs)))


def run(
    spark: SparkSession, writer: DataStreamWriter, table_path: str, pace: TriggerConfig
) -> None:
    """Run a streaming query. The checkpoint is stored under the table path to keep the two in sync."""
    if pace.poll_seconds:
        writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    defaults = _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(shuffle_partitions(spark))
    }
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, missing_conf):
        query = writer.option("checkpointLocation", f"{table_path}/_progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregated_df: DataFrame,
    path: str,
    keys: Sequence[str],
    pace: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    split_by: str | None = None,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table and return the table.

    `transform` maps the updated aggregate rows to table rows. Upserts are idempotent, so it is
    safe to replay a micro-batch after a restart.
    """
    spark = aggregated_df.sparkSession
    table = UpsertTable(
        spark, path, keys, schema=transform(aggregated_df).schema, split_by=split_by
    )
    table.take_over()

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform(batch_df), f"batch-{batch_id}")

    run(
        spark,
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.path,
        pace,
    )
    return table.read()


def process_batches_once(
    stream_df: DataFrame,
    table: AppendTable | UpsertTable,
    write_batch: Callable[[DataFrame, str], None],
    pace: TriggerConfig,
) -> None:
    """Call `write_batch` with each micro-batch and its commit tag, skipping committed batches."""
    table.take_over()
    committed_tags = table.tags()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag not in committed_tags:
            write_batch(batch_df, tag)

    run(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        table.path,
        pace,
    )
