"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from intentcast.functions.sql import Columns, aggregate, is_in, literal, explode_rows
from intentcast.session import materialize, shuffle_partitions

# Session config keys and their default values.
HOT_KEY_ROWS = ("spark.intentcast.hotKeyRows", "100000")
BROADCAST_ROWS = ("spark.intentcast.broadcastRows", "200000")
TASK_ROWS = ("spark.intentcast.taskRows", "200000")

# Salt only the largest keys; any key past this limit holds less than 1/100,000 of the rows.
_MAX_SALTED_KEYS = 100_000


def count_rows_per_id(
    df: DataFrame, id_cols: Sequence[str], measures: Columns | None = None
) -> DataFrame:
    """Compute the row `count` and any extra `measures` per id column (`name`) and value (`id`)."""
    unpivoted = df.selectExpr(
        "*", explode_rows({"_name": literal(c), "_id": c} for c in id_cols)
    )
    sizes = aggregate(
        unpivoted, ["_id", "_name"], {"count": "count(1)"} | (measures or {})
    )
    return sizes.withColumnsRenamed({"_id": "id", "_name": "name"})


def find_hot_keys(
    df: DataFrame,
    id_cols: Sequence[str],
    min_rows: int | None = None,
    tasks: int | None = None,
    total: int | None = None,
    sizes: DataFrame | None = None,
) -> dict[str, list[int]]:
    """Return, for each id column, the ids with more rows than an average shuffle partition.

    There are always fewer hot keys than partitions (`tasks`, or the session's setting by default).
    Ids with at most `min_rows` rows are excluded, as they are faster to process in a single task.
    Pass `total` (the row count) and `sizes` (from `count_rows_per_id`) if already computed.
    """
    spark = df.sparkSession
    if min_rows is None:
        min_rows = int(spark.conf.get(*HOT_KEY_ROWS))
    hot_keys: dict[str, list[int]] = {column: [] for column in id_cols}
    if total is None:
        total = df.count()
    if total > min_rows:
        if sizes is None:
            sizes = count_rows_per_id(df, id_cols)
        threshold = max(min_rows, total // (tasks or shuffle_partitions(spark)))
        hot_key_sizes = sizes.filter(f"id IS NOT NULL AND count > {threshold}")
        for row in hot_key_sizes.collect():
            hot_keys[row.name].append(row.id)
    return hot_keys


def count_rows_and_find_hot_keys(
    df: DataFrame, key: str, threshold: int, sizes: DataFrame | None = None
) -> tuple[int, list[int]]:
    """Return the total row count and the ids with more than `threshold` rows, in a single pass.

    `sizes` optionally provides a precomputed row `count` per id.
    """
    if sizes is None:
        sizes = df.groupBy(key).count()
    hot_keys_expr = f"collect_list(IF(count > {threshold}, {key}, NULL))"
    total, hot_keys = sizes.selectExpr("sum(count)", hot_keys_expr).first()
    return total or 0, sorted(hot_keys)


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    hot: Sequence[int],
    spread: str,
) -> DataFrame:
    """Left-join a lookup table unique on `join_keys`, salting the `hot` values of `join_keys[0]`.

    Rows with a hot key are salted across all shuffle partitions by hashing `spread`, and the
    matching lookup row is replicated for each salt. Other keys are joined as usual.
    """
    if not hot:
        return df.join(lookup, list(join_keys), "left")
    n_salts = (
        f"IF({is_in(join_keys[0], hot)}, {shuffle_partitions(df.sparkSession)}, 1)"
    )
    salted = df.selectExpr(
        "*", f"CAST(pmod(xxhash64({spread}), {n_salts}) AS INT) AS _salt"
    )
    replicated = lookup.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS _salt")
    return salted.join(replicated, [*join_keys, "_salt"], "left").drop("_salt")


def repartition_with_salt(
    df: DataFrame, key: str, hot: Sequence[int], spread: str, tasks: int
) -> DataFrame:
    """Repartition by `key` and a new `_salt` column that splits `hot` keys by hashing `spread`."""
    salt_expr = f"CAST(pmod(xxhash64({spread}), IF({is_in(key, hot)}, {tasks}, 1)) AS INT) AS _salt"
    return df.selectExpr("*", salt_expr).repartition(tasks, key, "_salt")


def replicate_for_salts(
    lookup: DataFrame, key: str, hot: Sequence[int], tasks: int
) -> DataFrame:
    """Replicate hot-key rows for every salt and partition to match `repartition_with_salt`."""
    salt_expr = f"explode(sequence(0, IF({is_in(key, hot)}, {tasks - 1}, 0))) AS _salt"
    return lookup.selectExpr("*", salt_expr).repartition(tasks, key, "_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join an arbitrarily skewed DataFrame to a lookup table with few rows per key.

    Rows with a hot key are salted by hashing `spread`, and the matching lookup rows are replicated
    for each salt. `sizes` optionally provides a precomputed row `count` per key.
    """
    spark = df.sparkSession
    threshold = max(1, int(spark.conf.get(*HOT_KEY_ROWS)))
    if sizes is None:
        sizes = df.groupBy(key).count()
    salt_col = unique_column_name("_salt", df, lookup)
    n_salts = least(ceil(col("count") / threshold), lit(shuffle_partitions(spark)))
    salt_counts = sizes.filter(col("count") > threshold).select(
        key, n_salts.alias(salt_col)
    )
    hot_keys = materialize(salt_counts.orderBy(desc(salt_col)).limit(_MAX_SALTED_KEYS))
    if hot_keys.isEmpty():
        return df.join(lookup, key, how)
    hot_key_col = unique_column_name("_hot_key", df, lookup)

    def add_salt(input_df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        salt_lookup = broadcast(hot_keys.toDF(hot_key_col, salt_col))
        joined = input_df.join(
            salt_lookup, col(key).eqNullSafe(col(hot_key_col)), "left"
        )
        return joined.drop(hot_key_col).withColumn(
            salt_col, salt_fn(coalesce(salt_col, lit(1)))
        )

    salted = add_salt(df, lambda n_salts: pmod(xxhash64(spread), n_salts))
    replicated = add_salt(
        lookup, lambda n_salts: explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix `name` with underscores until it does not collide with any column in `dfs`."""
    existing_cols = {column.lower() for df in dfs for column in df.columns}
    while name in existing_cols:
        name = f"_{name}"
    return name


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the broadcast limit. Assumes narrow rows.

    Larger DataFrames are shuffled, and adaptive query execution splits any skewed partitions.
    """
    return broadcast(df) if df.count() <= broadcast_limit(df) else df


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's maximum row count for broadcasting a narrow DataFrame."""
    return int(df.sparkSession.conf.get(*BROADCAST_ROWS))


def max_rows_per_task(df: DataFrame) -> int:
    """Return the session's limit on rows sorted by one task, assuming a few dozen columns."""
    return max(1, int(df.sparkSession.conf.get(*TASK_ROWS)))


def ensure_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition ahead of expensive per-row work if the input has too few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
