"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from intentcast.config import (
    HISTORY_START,
    PAIR_KEYS,
    PAIR_CUTOFF,
    SCORING_CUTOFF,
    WINDOW_DAYS,
)
from intentcast.features.events import filter_events, filter_user_events
from intentcast.functions.measures import (
    HAS_CATEGORY_AND_BRAND,
    IS_ORDER,
    IS_SIGNED_IN,
    decayed_sum_from_counts,
    decayed_sums,
    is_action,
)
from intentcast.functions.periods import EVENT_DATE, Period, age_days, explode_cutoffs
from intentcast.functions.sql import (
    aggregate,
    array,
    count_where,
    is_in,
    literal,
    explode_rows,
)
from intentcast.operators.ranking import with_distributed_rank
from intentcast.session import materialize, resolve_work_folder
from intentcast.sources.outputs import SnapshotTable
from intentcast.sources.shop import read_table

# 2^14 HyperLogLog buckets: a standard error of 0.8% in at most 16 KB.
_HLL_BITS = 14
# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def approx_product_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    end: date = SCORING_CUTOFF,
) -> DataFrame:
    """Estimate the number of distinct users and buyers per product."""

    def approx_distinct(expr: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({expr}, {_HLL_BITS}))"

    reach_aggs = {
        "n_events": "count(1)",
        "approx_users": approx_distinct("user_id"),
        "approx_buyers": approx_distinct(f"IF({IS_ORDER}, user_id, NULL)"),
    }
    events = filter_events(read_table(spark, data_dir, "actions"), Period(start, end))
    return aggregate(events, ["sku_id"], reach_aggs)


def approx_candidate_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = WINDOW_DAYS,
    work_dir: str | None = None,
) -> DataFrame:
    """Estimate active users and candidate pairs per category and cutoff, for sizing builds.

    Sketches are persisted per day and category, then merged for each window, so the event log is
    scanned only once for all cutoffs.
    """
    events = read_table(spark, data_dir, "actions").filter(
        f"{IS_SIGNED_IN} AND {HAS_CATEGORY_AND_BRAND}"
    )
    sketch_aggs = {
        "n_events": "count(1)",
        "users": f"hll_sketch_agg(user_id, {_HLL_BITS})",
        "pairs": f"hll_sketch_agg(xxhash64(user_id, sku_id), {_HLL_BITS})",
    }
    daily_sketches = aggregate(
        events.selectExpr("*", f"{EVENT_DATE} AS day"), ["day", "cate"], sketch_aggs
    )
    stored_sketches = SnapshotTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/daily_sketches"
    ).replace(daily_sketches)
    volume_aggs = {
        "n_events": "sum(n_events)",
        "approx_users": "hll_sketch_estimate(hll_union_agg(users))",
        "approx_pairs": "hll_sketch_estimate(hll_union_agg(pairs))",
    }
    sketches_by_cutoff = stored_sketches.selectExpr(
        "*", f"{explode_cutoffs('day', days)} AS cutoff"
    )
    return aggregate(sketches_by_cutoff, ["cutoff", "cate"], volume_aggs)


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = PAIR_CUTOFF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each decayed pair feature, including zeros."""
    decay_aggs = decayed_sums(cutoff)
    pairs = aggregate(
        _read_attributed_events(spark, data_dir, cutoff, days), PAIR_KEYS, decay_aggs
    )
    percentiles = array(literal(pct / 100) for pct in range(1, 100))
    quantile_aggs = {
        f: f"percentile_approx({f}, {percentiles}, {_QUANTILE_ACCURACY})"
        for f in decay_aggs
    }
    return (
        aggregate(pairs, [], quantile_aggs | {"n_pairs": "count(1)"})
        .selectExpr(
            "n_pairs",
            explode_rows({"feature": literal(f), "estimates": f} for f in decay_aggs),
        )
        .selectExpr("feature", "n_pairs", "posexplode(estimates) AS (index, estimate)")
        .selectExpr("feature", "index + 1 AS pct", "n_pairs", "estimate")
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the products and users that each account for at least `share` of all events.

    A frequent-items sketch finds a few hundred candidate keys with no shuffle and no false
    negatives. A second pass counts only those keys to remove false positives.
    """
    actions = read_table(spark, data_dir, "actions")
    key_by_kind = {"sku": "sku_id", "user": "user_id"}
    frequent_items = actions.freqItems(
        list(key_by_kind.values()), support=0.9 * share
    ).first()
    candidate_exprs = (
        {
            "kind": literal(kind),
            "key_id": f"IF({is_in(key, set(ids) - {None})}, {key}, NULL)",
        }
        for (kind, key), ids in zip(key_by_kind.items(), frequent_items)
    )
    # Group non-candidate keys under null for each kind so they still count towards the total.
    counts = aggregate(
        actions.selectExpr(explode_rows(candidate_exprs)),
        ["kind", "key_id"],
        {"n": "count(1)"},
    )
    return (
        counts.withColumn("total_events", F.sum("n").over(Window.partitionBy("kind")))
        .filter(f"key_id IS NOT NULL AND n >= {share:.10f} * total_events")
        .withColumnRenamed("n", "approx_events")
    )


def approx_rank_users_in_item(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = PAIR_CUTOFF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Rank each product's users by decayed browse count, without sorting or collecting them.

    A rank error within 1% of the product's user count would be acceptable. However, scores have low
    cardinality per product, so ranking the distinct scores is as cheap as a sketch and is exact.
    """
    events = _read_attributed_events(spark, data_dir, cutoff, days).selectExpr(
        *PAIR_KEYS,
        f"IF({is_action('browse')}, {age_days(literal(cutoff))}, NULL) AS age",
    )
    decay_expr = decayed_sum_from_counts(
        count_where(f"age = {age}") for age in range(days + 1)
    )
    pairs = materialize(aggregate(events, PAIR_KEYS, {"decay_browse": decay_expr}))
    ranked_pairs = with_distributed_rank(
        pairs, ["sku_id"], "decay_browse", spread=col("user_id")
    )
    return ranked_pairs.selectExpr(
        *PAIR_KEYS, "decay_browse", "_group_size n_users", "_rank approx_rank"
    )


def _read_attributed_events(
    spark: SparkSession, data_dir: str, cutoff: date, days: int
) -> DataFrame:
    actions = read_table(spark, data_dir, "actions")
    return filter_user_events(actions, Period.before(cutoff, days)).filter(
        HAS_CATEGORY_AND_BRAND
    )
