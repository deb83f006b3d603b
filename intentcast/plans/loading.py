"""Ingest source CSV files into typed tables.

Each job reads the CSV files matching `files`, defaulting to the raw lines table in the data
directory. Invalid lines are written to `quarantine/<table>` with their raw text and rejection reason.

Files are identified by base name and content fingerprint. Previously loaded files are not parsed
again, regardless of directory. A changed file overwrites the events, users and rejected lines from
its previous load; products and reviews are upserted like any other batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, greatest, lit

from intentcast.functions.periods import EVENT_DATE
from intentcast.functions.sql import is_in, literal
from intentcast.session import run_concurrently, materialize, resolve_work_folder
from intentcast.sources import deliveries, schemas
from intentcast.sources.deliveries import LINE_KEY, FileSpec, get_latest_records
from intentcast.sources.folders import list_file_stamps
from intentcast.sources.ledger import LoadLedger
from intentcast.sources.outputs import (
    FileTable,
    cluster_by_date,
    collect_distinct_dates,
)
from intentcast.sources.shop import LoadedTables, has_table, read_table

log = logging.getLogger(__name__)


def load_action_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    delivered_on: date | str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the monthly click logs into one event table, partitioned by event date.

    `log_date` is the delivery date: `delivered_on` if set, otherwise the latest date in the file,
    which is the earliest it could have arrived. Returns every line loaded so far with its status
    and, for `ok` lines, its parsed values. Events are not deduplicated.
    """
    work_path = resolve_work_folder(spark, work_dir)
    table = LoadedTables(spark, work_path).actions
    delivery_date = delivered_on and date.fromisoformat(str(delivered_on))

    def write_events(valid_df: DataFrame, new_files: dict[str, Row]) -> None:
        log_dates = {
            name: delivery_date or file.last_day for name, file in new_files.items()
        }
        events = valid_df.selectExpr("*", f"{EVENT_DATE} AS event_date")
        events = events.withColumn(
            "log_date",
            greatest("event_date", _lookup_by_file_name(log_dates).cast("date")),
        )
        table.write_files(cluster_by_date(events, "event_date"), new_files)

    loader = _FileLoader(
        spark, work_path, "actions", "action_lines", deliveries.ACTION_FILE
    )
    loader.run(data_dir, files, write_events)
    return loader.report(table.read().drop("event_date", "log_date"))


def load_user_file(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Load the GBK-encoded user export into a typed table, leaving age labels unchanged.

    Returns every line loaded so far with its status and, for `ok` lines, its parsed values.
    """
    work_path = resolve_work_folder(spark, work_dir)
    table = LoadedTables(spark, work_path).users
    loader = _FileLoader(spark, work_path, "users", "user_lines", deliveries.USER_FILE)
    loader.run(data_dir, files, table.write_files)
    return loader.report(table.read())


def load_product_file(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert a catalogue export into a stored copy of the products table.

    The last valid record for a product overwrites its entire row. Returns all products, each with
    the `outcome` of this load: `inserted`, `updated` or `unchanged`.
    """
    work_path = resolve_work_folder(spark, work_dir)
    table = LoadedTables(spark, work_path).products
    columns = schemas.PRODUCTS.names
    row_struct = f"struct({', '.join(columns)})"

    def upsert_products(valid_df: DataFrame, _) -> None:
        updates_df = get_latest_records(valid_df, ["sku_id"], columns)
        existing_df = (
            table.read()
            if table.exists()
            else _read_baseline_table(spark, data_dir, "products", updates_df)
        )
        joined_df = existing_df.selectExpr("sku_id", f"{row_struct} AS old").join(
            updates_df.selectExpr("sku_id", f"{row_struct} AS new"), "sku_id", "full"
        )
        merged_df = joined_df.selectExpr(
            "coalesce(new, old) AS product",
            "CASE WHEN old IS NULL THEN 'inserted' "
            "WHEN new IS NULL OR new <=> old THEN 'unchanged' ELSE 'updated' END AS outcome",
        )
        table.write(merged_df.select("product.*", "outcome"))

    loader = _FileLoader(
        spark, work_path, "products", "product_lines", deliveries.PRODUCT_FILE
    )
    if loader.run(data_dir, files, upsert_products):
        return table.read()
    return table.read().withColumn("outcome", lit("unchanged"))


def load_comment_file(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert review snapshots, including corrections, into a stored copy of the review history.

    Only date partitions present in the batch are rewritten. Returns all snapshots, each with its
    `origin`: `history` or `delivery`.
    """
    work_path = resolve_work_folder(spark, work_dir)
    table = LoadedTables(spark, work_path).sku_comments
    merge_keys = ["dt", "sku_id"]
    columns = schemas.COMMENTS.names

    def upsert_reviews(valid_df: DataFrame, _) -> None:
        updates_df = materialize(get_latest_records(valid_df, merge_keys, columns))
        if table.exists():
            existing_df = table.read(collect_distinct_dates(updates_df, "dt"))
        else:
            history_df = _read_baseline_table(
                spark, data_dir, "sku_comments", updates_df
            )
            existing_df = history_df.distinct().selectExpr("*", "'history' AS origin")
        unchanged_df = existing_df.join(updates_df, merge_keys, "left_anti")
        merged_df = unchanged_df.unionByName(
            updates_df.selectExpr("*", "'delivery' AS origin")
        )
        table.write(cluster_by_date(merged_df, "dt"))

    loader = _FileLoader(
        spark, work_path, "sku_comments", "comment_lines", deliveries.COMMENT_FILE
    )
    loader.run(data_dir, files, upsert_reviews)
    return table.read()


@dataclass(frozen=True)
class _FileLoader:
    """Incrementally loads one type of source file into `table` in the work directory."""

    spark: SparkSession
    work: str
    table: str
    lines_table: str
    kind: FileSpec

    def run(
        self,
        data_dir: str,
        files: str | None,
        write_valid: Callable[[DataFrame, dict[str, Row]], None],
    ) -> bool:
        """Pass valid records from new or changed files to `write_valid` and quarantine the rest.

        Returns whether anything was written. The initial load always writes, to create the tables.
        """
        ledger, file_stamps = LoadLedger(self.spark, self.work, self.table), {}
        is_initial_load = not ledger.fingerprints or not self._quarantine().exists()
        if files:
            file_stamps = list_file_stamps(self.spark, files)
            pending_paths = [
                path
                for path, stamp in file_stamps.items()
                if stamp not in ledger.stamps
            ]
            if not pending_paths and not is_initial_load:
                return False
            lines = deliveries.read_lines(self.spark, pending_paths, self.kind)
        else:
            lines = read_table(self.spark, data_dir, self.lines_table)

        file_summaries = deliveries.summarise_files(
            lines, dated=self.kind is deliveries.ACTION_FILE
        )
        files_by_name = (
            _index_by_base_name(file_summaries)
            if files
            else {file.file_name: file for file in file_summaries}
        )
        new_files = {
            n: f
            for n, f in files_by_name.items()
            if ledger.fingerprints.get(n) != f.fingerprint
        }
        for name in sorted(new_files.keys() & ledger.fingerprints.keys()):
            log.warning(
                "%s has changed since it was loaded, and is loaded again.", name
            )
        if new_files or is_initial_load:
            names_by_path = {file.file_name: name for name, file in new_files.items()}
            lines = lines.filter(is_in("file_name", names_by_path))
            parsed_df = deliveries.parse_lines(lines, self.kind)
            parsed_df = parsed_df.withColumn(
                "file_name", _lookup_by_file_name(names_by_path).cast("string")
            )
            valid_df = parsed_df.filter("status = 'ok'").drop("status", "raw_line")
            rejected_df = parsed_df.filter("status != 'ok'").select(
                *LINE_KEY, "status", "raw_line"
            )
            write_rejected = partial(
                self._quarantine().write_files, rejected_df, new_files
            )
            run_concurrently(
                self.spark, [partial(write_valid, valid_df, new_files), write_rejected]
            )
        ledger.record(
            {name: file.fingerprint for name, file in new_files.items()},
            file_stamps.values(),
        )
        return bool(new_files) or is_initial_load

    def report(self, loaded_df: DataFrame) -> DataFrame:
        """Return the union of loaded rows and quarantined lines, each with its status."""
        valid_df = loaded_df.selectExpr(
            *LINE_KEY, "'ok' AS status", f"* EXCEPT ({', '.join(LINE_KEY)})"
        )
        rejected_df = self._quarantine().read().drop("raw_line")
        return valid_df.unionByName(rejected_df, allowMissingColumns=True)

    def _quarantine(self) -> FileTable:
        return FileTable(self.spark, f"{self.work}/quarantine/{self.table}")


def _index_by_base_name(files: list[Row]) -> dict[str, Row]:
    files_by_name: dict[str, Row] = {}
    for file in sorted(files):
        first_file = files_by_name.setdefault(
            unquote(file.file_name.rpartition("/")[2]), file
        )
        if first_file.fingerprint != file.fingerprint:
            raise ValueError(
                f"{first_file.file_name} and {file.file_name} differ but share a name"
            )
    return files_by_name


def _lookup_by_file_name(values_by_file: dict[str, str | date | None]) -> Column:
    """Build a column that looks up each row's `file_name` in `values_by_file`."""
    map_args = [
        literal(part)
        for entry in values_by_file.items()
        if entry[1] is not None
        for part in entry
    ]
    return expr(f"map({', '.join(map_args)})[file_name]" if map_args else "NULL")


def _read_baseline_table(
    spark: SparkSession, data_dir: str, name: str, like: DataFrame
) -> DataFrame:
    """Read the seed table from `data_dir`, or an empty DataFrame with `like`'s schema if absent."""
    return (
        read_table(spark, data_dir, name)
        if has_table(spark, data_dir, name)
        else like.limit(0)
    )
