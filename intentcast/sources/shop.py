"""Readers for the input tables in a data directory.

Each table is stored as plain Parquet (`<name>.parquet`), as a table maintained by the CSV load
jobs (`<name>`), or both. Loaded events are appended to the plain data and loaded users are merged
into it. Loaded products and reviews are seeded from the plain data and supersede it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from intentcast.functions.periods import EVENT_DATE
from intentcast.sources import schemas
from intentcast.sources.deliveries import get_latest_records
from intentcast.sources.folders import Folder, escape_glob
from intentcast.sources.outputs import DatePartitionedTable, FileTable, SnapshotTable


class LoadedTables:
    """The tables maintained by the CSV load jobs in a data directory."""

    NAMES = ("actions", "users", "products", "sku_comments")

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.actions = FileTable(spark, f"{data_dir}/actions", split_by="event_date")
        self.users = FileTable(spark, f"{data_dir}/users")
        self.products = SnapshotTable(spark, f"{data_dir}/products")
        self.sku_comments = DatePartitionedTable(
            spark, f"{data_dir}/sku_comments", split_by="dt"
        )

    def has(self, name: str) -> bool:
        """Return whether any data has been loaded into the named table."""
        return name in self.NAMES and getattr(self, name).exists()


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists as plain Parquet or as a loaded table."""
    return Folder(spark, data_dir).has(f"{name}.parquet") or LoadedTables(
        spark, data_dir
    ).has(name)


def read_plain(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame | None:
    """Read `<name>.parquet`, or return None if it does not exist."""
    folder = Folder(spark, data_dir)
    if not folder.has(f"{name}.parquet"):
        return None
    return spark.read.load(
        escape_glob(f"{folder.path}/{name}.parquet"), "parquet", schema
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with the given schema, defaulting to its declared schema."""
    schema = schema or schemas.TABLES[name]
    plain_df = read_plain(spark, data_dir, name, schema)
    loaded_df = _read_loaded(spark, data_dir, name)
    if loaded_df is None:
        if plain_df is None:
            raise FileNotFoundError(f"{data_dir} has no table {name}")
        return plain_df
    if name == "actions":
        action_dfs = (
            with_event_date(df) for df in (plain_df, loaded_df) if df is not None
        )
        return reduce(
            DataFrame.union,
            (df.select(*schema.names, "event_date") for df in action_dfs),
        )
    if name == "users":
        users = get_latest_records(loaded_df, ["user_id"], schema.names)
        return (
            users
            if plain_df is None
            else plain_df.join(loaded_df, "user_id", "left_anti").union(users)
        )
    return loaded_df.select(schema.names)


def with_event_date(actions: DataFrame) -> DataFrame:
    """Add `event_date` if it is missing. Logs partitioned by event date already have it."""
    if "event_date" in actions.columns:
        return actions
    return actions.selectExpr("*", f"{EVENT_DATE} AS event_date")


def read_stored_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Return the actual schema of a table's files."""
    source_dfs = [
        _read_loaded(spark, data_dir, name),
        read_plain(spark, data_dir, name),
    ]
    for df in (
        source_dfs if name in ("products", "sku_comments") else reversed(source_dfs)
    ):
        if df is not None:
            return df.schema
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def _read_loaded(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    if not Folder(spark, data_dir).has(name):
        return None
    loaded_tables = LoadedTables(spark, data_dir)
    return getattr(loaded_tables, name).read() if loaded_tables.has(name) else None


@dataclass(frozen=True)
class ShopTables:
    """The four source tables for the user-product pair features."""

    actions: DataFrame
    users: DataFrame
    products: DataFrame
    comments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ShopTables:
        """Read all four tables from a data directory."""
        return cls(*(read_table(spark, data_dir, name) for name in LoadedTables.NAMES))


def read_all_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review snapshots, including any numeric columns beyond the declared schema."""
    extra_fields = [
        field
        for field in read_stored_schema(spark, data_dir, "sku_comments")
        if field.name not in schemas.COMMENTS.names
        and isinstance(field.dataType, NumericType)
    ]
    return read_table(
        spark, data_dir, "sku_comments", StructType([*schemas.COMMENTS, *extra_fields])
    )
