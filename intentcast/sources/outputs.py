"""Crash-safe output tables with atomic, versioned writes.

Each write creates a new version in a `VersionedFolder`, so readers never see partial writes, a
failed rebuild leaves the old data intact, and a job can write to the table that it is reading.
The table types differ only in how they merge versions into the current state.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from intentcast.functions.sql import is_in, literal
from intentcast.operators.skew import broadcast_if_small
from intentcast.session import materialize
from intentcast.sources.folders import VersionedFolder, escape_glob

FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"},
}


def save(
    df: DataFrame, path: str, file_format: str, split_by: str | None = None
) -> None:
    """Write `df` to a path that must not exist yet, optionally partitioned by `split_by`."""
    if file_format == "csv":
        # CSV does not support arrays, and its default timestamp format truncates microseconds.
        cast_cols = [
            name
            for name, dtype in df.dtypes
            if dtype.startswith(("array", "timestamp"))
        ]
        df = df.withColumns({name: col(name).cast("string") for name in cast_cols})
    df.write.options(**FORMAT_OPTIONS[file_format]).save(
        path, file_format, partitionBy=split_by
    )


class _VersionedTable:
    """Base class for versioned tables, optionally partitioned by the date column `split_by`.

    If `schema` is not given, reads use the schema of the latest committed write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        split_by: str | None = None,
        schema: StructType | None = None,
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._split_by = split_by
        self._schema = schema and schema.toNullable()
        self._format = file_format
        self._folder = VersionedFolder(spark, path)
        self._by_date: dict[date, list[str]] | None = None
        self.path = self._folder.path

    def take_over(self) -> None:
        """Cache the table's listing to avoid relisting. This instance must be the only writer."""
        self._folder.remember()

    def tags(self) -> set[str]:
        """Return the tags of all committed versions."""
        return set(self._folder.finished().values())

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._folder.finished())

    def write(
        self,
        df: DataFrame,
        tag: str = "data",
        dates: Sequence[date] = (),
        about: object = None,
    ) -> None:
        """Write and commit `df` as a new version.

        `dates`, if given, must cover every partition in `df`. Each counts as written even if empty.
        `about` is JSON-serializable metadata that is committed atomically with the data.
        """
        if self._schema:
            df = df.to(self._schema)
        version_dir = self._folder.begin()
        partition_dirs = [f"{version_dir}/{self._split_by}={day}" for day in dates]
        if len(partition_dirs) == 1:
            # Write directly, since `partitionBy` would sort the rows even for a single partition.
            save(
                df.drop(self._split_by),
                f"{self.path}/{partition_dirs[0]}",
                self._format,
            )
        else:
            save(df, f"{self.path}/{version_dir}", self._format, self._split_by)
            for partition_dir in partition_dirs:
                self._folder.make(partition_dir)
        self._folder.finish(
            version_dir, tag, json.dumps(df.schema.jsonValue() | {"about": about})
        )
        if self._by_date is not None:
            for path in self._folder.find(f"{version_dir}/{self._split_by}=*"):
                self._by_date.setdefault(_parse_partition_date(path), []).append(path)

    def _about(self, versions: Iterable[int]) -> dict[int, object]:
        committed = self._folder.finished()
        return {
            v: json.loads(self._folder.note(v, committed[v])).get("about")
            for v in versions
        }

    def _date_folders(self, dates: Iterable[date] | None) -> list[tuple[date, str]]:
        """List committed partition directories for `dates` (all if None), oldest version first."""
        if self._by_date is not None and dates is not None:
            return [
                (day, path) for day in set(dates) for path in self._by_date.get(day, ())
            ]
        date_glob = "*" if dates is None else f"{{{','.join(map(str, set(dates)))}}}"
        committed = self._folder.finished()
        version_of = self._folder.number_of
        paths = sorted(
            self._folder.find(f"version=*/{self._split_by}={date_glob}"), key=version_of
        )
        return [
            (_parse_partition_date(path), path)
            for path in paths
            if version_of(path) in committed
        ]

    def _load(self, subdirs: Iterable[str], *extra_cols: str) -> DataFrame:
        schema = self._schema or StructType.fromJson(
            json.loads(self._folder.newest()[1])
        )
        paths = [escape_glob(f"{self.path}/{subdir}") for subdir in subdirs]
        reader = self._spark.read.format(self._format).options(
            **FORMAT_OPTIONS[self._format]
        )
        if paths:
            reader = reader.option("basePath", self.path)
        read_schema = StructType(list(schema)).add("version", "integer")
        return (
            reader.schema(read_schema)
            .load(paths)
            .selectExpr(*schema.names, *extra_cols)
        )

    def _load_versions(self, versions: Iterable[int], *extra_cols: str) -> DataFrame:
        return self._load([f"version={version}" for version in versions], *extra_cols)


class SnapshotTable(_VersionedTable):
    """A table where each version is a full snapshot that replaces the previous one."""

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._load_versions(list(self._folder.finished())[-1:])

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new snapshot and read it back."""
        self.write(df)
        return self.read()


class AppendTable(_VersionedTable):
    """An append-only table where each version adds rows."""

    def take_over(self) -> None:
        super().take_over()
        if self._split_by:
            partitions, self._by_date = self._date_folders(None), {}
            for day, path in partitions:
                self._by_date.setdefault(day, []).append(path)

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only the partitions for `dates`."""
        if dates is None:
            return self._load_versions(self._folder.finished())
        return self._load(path for _, path in self._date_folders(dates))


class FileTable(_VersionedTable):
    """A table where each version holds complete delivered files, keyed by `file_name`. Writing a
    file supersedes its rows in earlier versions, so writes are idempotent."""

    def write_files(self, df: DataFrame, file_names: Iterable[str]) -> None:
        """Replace all rows of the given files. A file with no rows in `df` becomes empty."""
        self.write(df, about=sorted(file_names))

    def files(self) -> dict[str, int]:
        """Map each file name to the latest version that contains it."""
        return {
            name: version
            for version, names in self._contents().items()
            for name in names
        }

    def is_current(self) -> str:
        """Return a SQL predicate on `version` and `file_name` that excludes superseded rows."""
        newer_files, conditions = set(), []
        for version, names in reversed(self._contents().items()):
            if superseded := sorted(newer_files.intersection(names)):
                conditions.append(
                    f"NOT (version = {version} AND {is_in('file_name', superseded)})"
                )
            newer_files.update(names)
        return " AND ".join(conditions) or "true"

    def read(self) -> DataFrame:
        """Read the current rows of every file."""
        return self.read_versions(set(self.files().values())).drop("version")

    def read_versions(self, versions: Iterable[int]) -> DataFrame:
        """Read the current rows of the given versions, including the `version` column."""
        return self._load_versions(versions, "version").filter(self.is_current())

    def _contents(self) -> dict[int, list[str]]:
        return self._about(self._folder.finished())


class DatePartitionedTable(_VersionedTable):
    """A table where each version overwrites only the date partitions that it contains."""

    def folders(self, dates: Iterable[date] | None = None) -> dict[date, str]:
        """Map each committed date to its current partition directory."""
        return dict(self._date_folders(dates))

    def write_from(
        self, df: DataFrame, lineage: Mapping[date, object], tag: str = "data"
    ) -> None:
        """Overwrite date partitions and record JSON-serializable lineage metadata for each."""
        self.write(
            df,
            tag,
            sorted(lineage),
            {str(day): source for day, source in lineage.items()},
        )

    def sources(self, dates: Iterable[date] | None = None) -> dict[date, object]:
        """Return the lineage metadata of each committed partition, or None if not recorded."""
        versions = {
            day: self._folder.number_of(path)
            for day, path in self.folders(dates).items()
        }
        metadata = self._about(set(versions.values()))
        return {
            day: (metadata[version] or {}).get(str(day))
            for day, version in versions.items()
        }

    def missing(self, dates: Sequence[date]) -> list[date]:
        """Return the given dates that have no committed partition."""
        return sorted(set(dates) - self.folders(dates).keys())

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for `dates` without listing the others' files."""
        return self._load(self.folders(dates).values())


class UpsertTable(_VersionedTable):
    """A merge-on-read table of inserted and updated rows. Reads return the latest row per key.

    An upsert writes only the changed rows. To keep reads cheap, the table is compacted into a full
    snapshot after every `compact_after` upserts, and reads start from the latest snapshot.
    Compaction deletes the versions that this instance wrote before the previous snapshot, which
    gives in-flight reads one full compaction interval to finish.

    `dated_by` may name a date column that is non-decreasing across the updates of each key. Reads
    can then skip old data using file statistics.
    """

    _FULL = "full"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        dated_by: str | None = None,
        compact_after: int = 24,
        split_by: str | None = None,
        schema: StructType | None = None,
    ) -> None:
        super().__init__(spark, path, split_by=split_by, schema=schema)
        self._keys = list(keys)
        self._dated_by = dated_by
        self._compact_after = compact_after

    def upsert(self, updates_df: DataFrame, tag: str = "data") -> None:
        """Insert or update rows from `updates_df`, which must have at most one row per key."""
        self.write(updates_df, tag)
        live_versions = self._live_versions()
        if len(live_versions) > self._compact_after:
            self.write(
                self.read().sortWithinPartitions(self._dated_by or self._keys),
                self._FULL,
            )
            self._folder.expire(before=live_versions[0])

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        versions = self._live_versions()
        if len(versions) <= 1:
            return self._load_versions(versions)
        return self._newest(self._load_versions(versions, "version"))

    def rows_for(self, df: DataFrame, since: date) -> DataFrame:
        """Return the latest row for each key in `df`, if it is dated on or after `since`."""
        versioned_df = self._load_versions(self._live_versions(), "version")
        keys_df = broadcast_if_small(materialize(df.select(self._keys).distinct()))
        recent_df = versioned_df.filter(f"{self._dated_by} >= {literal(since)}")
        return self._newest(recent_df.join(keys_df, self._keys, "left_semi"))

    def _live_versions(self) -> list[int]:
        committed = self._folder.finished()
        snapshot_version = max(
            (v for v, tag in committed.items() if tag == self._FULL), default=0
        )
        return [v for v in committed if v >= snapshot_version]

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(self._keys).orderBy(desc("version"))
        )
        latest_df = df.withColumn("_recency", row_number).filter("_recency = 1")
        return latest_df.drop("version", "_recency")


def _parse_partition_date(partition_dir: str) -> date:
    return date.fromisoformat(partition_dir.rpartition("=")[2])


def cluster_by_date(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by date before writing, so small partitions get one file and large ones several."""
    return df.hint("rebalance", column)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's sorted distinct dates. Low cardinality makes this safe for the driver."""
    return sorted(day for (day,) in df.select(column).distinct().collect())
