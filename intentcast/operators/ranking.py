"""Exact ranks and running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from intentcast.functions.sql import aggregate, array, is_in
from intentcast.operators.skew import broadcast_if_small, broadcast_limit, salted_join
from intentcast.session import materialize, shuffle_partitions


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Mapping[str, str],
) -> DataFrame:
    """Add each weight's sum over preceding rows (`<name>_before`) and its group (`<name>_total`).

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    evenly, each partition is summed independently, and only the partition subtotals are combined
    across the group. `order_by` must be unique within a group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitioning.
    partitioned = materialize(partitioned)
    range_keys = ["_range", *group_cols]
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*group_cols)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(*preceding_frame)
    preceding_rows = (
        Window.partitionBy(*range_keys).orderBy(*order_by).rowsBetween(*preceding_frame)
    )

    def sum_over(weight: str, window: WindowSpec) -> Column:
        return coalesce(expr(f"sum({weight})").over(window), lit(0))

    subtotals = aggregate(
        partitioned, range_keys, {name: f"sum({w})" for name, w in weights.items()}
    )
    offsets = subtotals.select(
        *range_keys,
        *(sum_over(name, preceding_ranges).alias(f"{name}_offset") for name in weights),
        *(sum_over(name, group_window).alias(f"{name}_total") for name in weights),
    )
    return (
        # Partition by id, since hash collisions would assign several ranges to the same task.
        partitioned.repartitionById(shuffle_partitions(df.sparkSession), "_range")
        .withColumns(
            {f"{n}_before": sum_over(w, preceding_rows) for n, w in weights.items()}
        )
        .join(broadcast_if_small(materialize(offsets)), range_keys)
        .withColumns({f"{n}_before": expr(f"{n}_before + {n}_offset") for n in weights})
        .drop("_range", *(f"{name}_offset" for name in weights))
    )


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`."""
    counted = with_running_totals(df, group_cols, order_by, {"rows": "1"})
    return counted.withColumnsRenamed(
        {"rows_before": "position", "rows_total": "group_size"}
    )


def with_ranks(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    score_cols: Sequence[str],
    hot_keys: Sequence[int],
    shuffle_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add an array of descending within-group ranks, one per score. Ties rank as 1, 1, 3.

    Non-skewed groups are ranked with window functions after one shuffle. Set `shuffle_by` to a
    subset of the group columns to let a later step reuse that partitioning. `hot_keys` lists the
    values of `group_cols[0]` with too many rows for one task; if there are any, `df` is read three
    times and should be materialized. Input rows must be distinct.
    """
    is_hot = is_in(group_cols[0], hot_keys)
    window_ranked = (
        df.filter(f"NOT ({is_hot})")
        .repartition(shuffle_partitions(df.sparkSession), *(shuffle_by or group_cols))
        .selectExpr("*", f"{window_ranks_expr(group_cols, score_cols)} AS {output_col}")
    )
    if not hot_keys:
        return window_ranked
    return window_ranked.unionByName(
        with_distributed_ranks(df.filter(is_hot), output_col, group_cols, score_cols)
    )


def window_ranks_expr(group_cols: Sequence[str], score_cols: Sequence[str]) -> str:
    """Return a SQL expression for the `with_ranks` array. Each group must fit in one task."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    return array(
        f"rank() OVER ({partition_clause} ORDER BY {score} DESC)"
        for score in score_cols
    )


def with_distributed_rank(
    df: DataFrame, group_cols: Sequence[str], score_col: str, spread: Column
) -> DataFrame:
    """Add each row's `_rank` within its group by descending score, and the `_group_size`.

    Avoids shuffling a whole group to one task: rows are counted per distinct score, the scores are
    ranked with a distributed running total, and the ranks are joined back. Unless the lookup is
    broadcast, heavily tied scores are salted by `spread`. `df` is read twice.
    """
    score_counts = df.groupBy(*group_cols, score_col).count()
    rank_lookup = with_running_totals(
        score_counts, group_cols, [desc(score_col)], {"rows": "count"}
    )
    join_key_expr = f"struct({', '.join([*group_cols, score_col])}) AS _step"
    rank_exprs = "rows_before + 1 AS _rank", "rows_total AS _group_size"
    ranked_counts = materialize(
        rank_lookup.selectExpr(join_key_expr, *rank_exprs, "count")
    )
    keyed_rows = df.selectExpr("*", join_key_expr)
    rank_lookup = ranked_counts.drop("count")
    if rank_lookup.count() <= broadcast_limit(df):
        return keyed_rows.join(broadcast(rank_lookup), "_step").drop("_step")
    return salted_join(
        keyed_rows, rank_lookup, "_step", spread, sizes=ranked_counts
    ).drop("_step")


def with_distributed_ranks(
    df: DataFrame, output_col: str, group_cols: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Add the `with_ranks` array without shuffling any group to one task. Rows must be distinct."""
    exploded = df.selectExpr(
        "*", f"posexplode({array(score_cols)}) AS (_score_no, _score)"
    )
    ranked = with_distributed_rank(
        exploded, [*group_cols, "_score_no"], "_score", struct(*df.columns)
    )
    rank_exprs = (
        f"INT(max(IF(_score_no = {index}, _rank, NULL)))"
        for index in range(len(score_cols))
    )
    return aggregate(ranked, df.columns, {output_col: array(rank_exprs)})
