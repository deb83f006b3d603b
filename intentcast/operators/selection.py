"""Top-k selection for building shortlists. Ties at rank k are broken by ascending id."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, rank, spark_partition_id

from intentcast.config import PAIR_KEYS
from intentcast.session import materialize, session_settings, shuffle_partitions

# Number of partial top-k results merged by one task.
_FAN_IN = 64
# For k up to this threshold, Spark applies the per-group limit in each task before the shuffle.
_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame,
    score_col: str,
    k: int,
    keys: Sequence[str] = PAIR_KEYS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the `k` highest-scoring rows, overall or `per` group.

    Each task emits only its local top `k` per group. These partial results are merged in a tree
    reduction, so each task reads from at most a few dozen others regardless of cluster size.
    """
    order_by = [desc(score_col), *keys]
    if not per:
        return df.orderBy(*order_by).limit(k)

    def limit_per_group(candidates: DataFrame, *group_cols) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        return (
            candidates.withColumn("_place", row_number)
            .filter(f"_place <= {k}")
            .drop("_place")
        )

    n_buckets = shuffle_partitions(df.sparkSession)
    candidates = df.withColumn("_heat", spark_partition_id())
    while (n_buckets := math.ceil(n_buckets / _FAN_IN)) > 1:
        candidates = limit_per_group(
            candidates.withColumn("_heat", col("_heat") % n_buckets), "_heat", *per
        )
    with session_settings(df.sparkSession, {_WINDOW_GROUP_LIMIT_KEY: str(max(k, 0))}):
        return materialize(limit_per_group(candidates.drop("_heat"), *per))


def best_per_user(
    top_pairs: DataFrame, score_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Keep each user's highest-scoring rows from a top-k result, including ties."""
    window = Window.partitionBy("user_id", *per).orderBy(desc(score_col))
    ranked = top_pairs.withColumn("_place", rank().over(window))
    return ranked.filter("_place = 1").drop("_place")


def build_shortlist(
    scores: DataFrame, score_col: str, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Select the top `k` pairs, then keep each user's highest-scoring product as the prediction."""
    return best_per_user(top_k(scores, score_col, k, per=per), score_col, per)


def mark_picked(
    scores: DataFrame, selected: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add a `picked` flag that is true for rows present in `selected`, a top-k result."""
    flags = broadcast(selected.selectExpr(*join_keys, "true AS picked"))
    return scores.join(flags, list(join_keys), "left").fillna({"picked": False})
