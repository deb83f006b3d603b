"""Incremental change detection for the event log, without rescanning its history.

The log consists of immutable parts: Parquet files of a given size and modification time, and
ingested CSV files. Each part's tallies (row count and checksum) are computed once, by arrival month
and event date. A job can compare them with the tallies from its last run to find stale dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from intentcast.functions.sql import aggregate, is_in
from intentcast.sources.folders import Folder, escape_glob
from intentcast.sources.outputs import AppendTable
from intentcast.sources.schemas import ACTIONS
from intentcast.sources.shop import LoadedTables, read_plain, with_event_date

LOG_MONTH = "trunc(log_date, 'month')"

# (arrival month, event date) -> row count and checksum, as a single string.
Tallies = dict[tuple[date, date], str]

_PLAIN_PART_ID = (
    "concat_ws(' ', _metadata.file_path, _metadata.file_size, "
    "unix_micros(_metadata.file_modification_time))"
)
_LOADED_PART_ID = "concat_ws(' ', version, file_name)"


def list_log_parts(spark: SparkSession, data_dir: str) -> tuple[set[str], set[str]]:
    """Return the IDs of the log's plain Parquet and ingested CSV parts, using only metadata."""
    folder, plain_ids = Folder(spark, data_dir), set()
    if folder.has("actions.parquet"):
        files = spark.read.format("binaryFile").load(
            escape_glob(f"{folder.path}/actions.parquet")
        )
        plain_ids = {
            part_id for (part_id,) in files.selectExpr(_PLAIN_PART_ID).collect()
        }
    file_versions = LoadedTables(spark, data_dir).actions.files()
    return plain_ids, {f"{version} {name}" for name, version in file_versions.items()}


def refresh_log_tallies(spark: SparkSession, data_dir: str, work_dir: str) -> Tallies:
    """Update and return the log's tallies, scanning only parts not yet recorded in `work_dir`."""
    plain_ids, loaded_ids = list_log_parts(spark, data_dir)
    table = AppendTable(spark, f"{work_dir}/log_tallies")
    processed_ids = set()
    if table.exists():
        processed_ids = {
            part_id for (part_id,) in table.read().select("part").distinct().collect()
        }

    if new_ids := plain_ids - processed_ids:
        _write_part_tallies(
            read_plain(spark, data_dir, "actions", ACTIONS),
            _PLAIN_PART_ID,
            new_ids,
            table,
        )
    if new_ids := loaded_ids - processed_ids:
        versions = {int(part_id.split()[0]) for part_id in new_ids}
        events = LoadedTables(spark, data_dir).actions.read_versions(versions)
        _write_part_tallies(events, _LOADED_PART_ID, new_ids, table)
    if not table.exists():
        return {}
    current = table.read().filter(is_in("part", plain_ids | loaded_ids)).filter("n > 0")
    totals = aggregate(
        current, ["month", "day"], {"tally": "concat(sum(n), ' ', sum(checksum))"}
    )
    return {(month, day): tally for month, day, tally in totals.collect()}


def _write_part_tallies(
    df: DataFrame, id_expr: str, part_ids: set[str], table: AppendTable
) -> None:
    events = with_event_date(
        df.withColumn("part", expr(id_expr)).filter(is_in("part", part_ids))
    )
    events = events.selectExpr("*", f"{LOG_MONTH} AS month", "event_date AS day")
    aggs = {
        "n": "count(1)",
        "checksum": f"sum(DECIMAL(hash({', '.join(ACTIONS.names)})))",
    }
    # Add a marker row per part so that empty parts are also recorded as processed.
    markers = df.sparkSession.range(1).select(
        explode(lit(sorted(part_ids))).alias("part")
    )
    tallies = aggregate(events, ["part", "month", "day"], aggs)
    table.write(tallies.unionByName(markers, allowMissingColumns=True))
