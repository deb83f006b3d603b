"""Streaming jobs that update features and labels using the same expressions as the batch jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add

from intentcast.config import (
    ACTION_TYPES,
    ENSEMBLE_SIZE,
    HISTORY_START,
    LABEL_DAYS,
    PAIR_KEYS,
    PAIR_CUTOFF,
    TARGET_CATEGORY,
    WINDOW_DAYS,
)
from intentcast.features.events import filter_events_and_future_orders, is_candidate
from intentcast.features.profiles import get_latest_reviews
from intentcast.functions.measures import (
    HAS_CATEGORY_AND_BRAND,
    IS_ORDER,
    ACTION_TYPE_OR_ZERO,
    IS_SIGNED_IN,
    USER_RATIOS,
    conversion_ratios,
    is_action,
    is_candidate_event,
    trend_tenths,
    type_counts,
)
from intentcast.functions.periods import (
    AT_MIDNIGHT,
    EVENT_DATE,
    Period,
    explode_cutoffs,
    daily_cutoffs,
    midnight,
)
from intentcast.functions.sql import Columns, aggregate, to_select_exprs
from intentcast.operators.cutoffs import aggregate_per_cutoff
from intentcast.session import materialize, resolve_work_folder
from intentcast.sources.outputs import UpsertTable, collect_distinct_dates
from intentcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    process_batches_once,
    upsert_stream,
    read_stream,
)

# Events that match on these columns have the same decay weight at every cutoff.
_TALLY_KEY = ("day", "at_midnight", "action_type")


def stream_user_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    pace: TriggerConfig = AVAILABLE_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain each user's event counts and conversion ratios since `start`."""
    path = f"{resolve_work_folder(spark, work_dir)}/user_conversion"
    events = read_stream(spark, data_dir, "actions", pace, path)
    events = events.filter(f"{IS_SIGNED_IN} AND action_time >= {midnight(start)}")
    counts = aggregate(events, ["user_id"], type_counts())
    ratios = counts.selectExpr("*", *to_select_exprs(conversion_ratios(USER_RATIOS)))
    return upsert_stream(ratios, path, ["user_id"], pace)


def stream_product_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = WINDOW_DAYS,
    pace: TriggerConfig = AVAILABLE_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain each product's event count and trend score for every daily cutoff.

    A sliding window would replicate every event across its cutoffs before aggregating and could
    never evict state. Instead, each micro-batch is pre-aggregated to daily totals, which are
    exploded by cutoff and added to the affected stored windows.
    """
    path = f"{resolve_work_folder(spark, work_dir)}/product_trend"
    events = read_stream(spark, data_dir, "actions", pace, path)
    events = events.selectExpr("sku_id", "action_type", f"{EVENT_DATE} AS day")
    keys = ["cutoff", "sku_id"]

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        daily_totals = aggregate(
            batch_df, ["sku_id", "day"], {"cnt": "count(1)", "tenths": trend_tenths()}
        )
        return daily_totals.selectExpr(
            f"{explode_cutoffs('day', days)} AS cutoff", "* EXCEPT (day)"
        )

    table = UpsertTable(
        spark, path, keys, dated_by="cutoff", schema=compute_increments(events).schema
    )

    def merge_batch(batch_df: DataFrame, tag: str) -> None:
        updates = compute_increments(batch_df)
        if table.exists():
            updates = materialize(updates)
            min_cutoff = min(
                collect_distinct_dates(updates, "cutoff"), default=date.max
            )
            updates = updates.unionByName(table.rows_for(updates, min_cutoff))
        table.upsert(
            aggregate(updates, keys, {"cnt": "sum(cnt)", "tenths": "sum(tenths)"}), tag
        )

    process_batches_once(events, table, merge_batch, pace)
    return table.read().selectExpr(*keys, "cnt", "tenths / 10 AS trend")


def stream_latest_comments(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain each product's latest review values. Older snapshots and nulls never overwrite them."""
    path = f"{resolve_work_folder(spark, work_dir)}/latest_comments"
    latest_reviews = get_latest_reviews(
        read_stream(spark, data_dir, "sku_comments", pace, path)
    )
    return upsert_stream(latest_reviews, path, ["sku_id"], pace)


def stream_candidate_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    newest_cutoff: date = PAIR_CUTOFF,
    n_cutoffs: int = ENSEMBLE_SIZE,
    pace: TriggerConfig = AVAILABLE_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Label the candidate pairs of each daily cutoff as their orders arrive.

    The candidate flag and first order time come from one aggregation per pair rather than a
    stream-stream join, so arrival order does not matter.
    """
    cutoffs = daily_cutoffs(newest_cutoff, n_cutoffs)
    lookback = Period.spanning(Period.before(cutoff, WINDOW_DAYS) for cutoff in cutoffs)
    path = f"{resolve_work_folder(spark, work_dir)}/candidate_labels"
    events = filter_events_and_future_orders(
        read_stream(spark, data_dir, "actions", pace, path), lookback
    )
    relevant_events = events.filter(
        f"{IS_ORDER} OR ({is_candidate_event(TARGET_CATEGORY)})"
    )

    def build_agg_exprs(cutoff: date) -> Columns:
        is_order_in_window = (
            f"{IS_ORDER} AND {Period.after(cutoff, LABEL_DAYS).condition}"
        )
        first_order_time = f"min(IF({is_order_in_window}, action_time, NULL))"
        return {"candidate": is_candidate(cutoff), "first_order_time": first_order_time}

    keys = ["cutoff", *PAIR_KEYS]
    labels = (
        aggregate_per_cutoff(relevant_events, PAIR_KEYS, cutoffs, build_agg_exprs)
        .filter("candidate")
        .selectExpr(
            *keys, "IF(first_order_time IS NULL, 0, 1) AS label", "first_order_time"
        )
    )
    return upsert_stream(labels, path, keys, pace, split_by="cutoff")


def stream_pair_decay(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = WINDOW_DAYS,
    pace: TriggerConfig = AVAILABLE_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain each pair's time-decayed sums as of the day after its latest event (`as_of`).

    Old events must expire as `as_of` advances, so a running sum is not enough. Each stored row also
    holds the pair's event counts for the last `days` days, and each micro-batch is merged into them.
    """
    path = f"{resolve_work_folder(spark, work_dir)}/pair_decay"
    events = read_stream(spark, data_dir, "actions", pace, path)
    event_counts = events.filter(
        f"{IS_SIGNED_IN} AND {HAS_CATEGORY_AND_BRAND}"
    ).selectExpr(
        *PAIR_KEYS,
        f"{EVENT_DATE} AS day",
        f"{AT_MIDNIGHT} AS at_midnight",
        f"{ACTION_TYPE_OR_ZERO} AS action_type",
        "1L AS n",
    )
    table = UpsertTable(
        spark,
        path,
        PAIR_KEYS,
        dated_by="as_of",
        schema=_aggregate_with_decay(event_counts, days).schema,
    )

    def merge_batch(batch_df: DataFrame, tag: str) -> None:
        if table.exists() and (batch_dates := collect_distinct_dates(batch_df, "day")):
            # Skip older rows, since their counts would fall outside the window anyway.
            existing_df = table.rows_for(
                batch_df, since=batch_dates[0] - timedelta(days)
            )
            batch_df = batch_df.unionByName(
                existing_df.selectExpr(*PAIR_KEYS, "inline(tallies)")
            )
        table.upsert(_aggregate_with_decay(batch_df, days), tag)

    process_batches_once(event_counts, table, merge_batch, pace)
    return table.read().drop("tallies")


def _aggregate_with_decay(tallies: DataFrame, days: int) -> DataFrame:
    """Return one row per pair with its decayed sums and the event counts still in its window."""
    recent_counts = (
        aggregate(tallies, [*PAIR_KEYS, *_TALLY_KEY], {"n": "sum(n)"})
        .withColumn(
            "as_of", date_add(F.max("day").over(Window.partitionBy(*PAIR_KEYS)), 1)
        )
        .filter(f"datediff(as_of, day) <= {days}")
    )
    weight = "n * exp(IF(at_midnight, 0, 1) - datediff(as_of, day))"
    decay_exprs = {
        f"decay_{a}": f"sum(IF({is_action(a)}, {weight}, 0D))" for a in ACTION_TYPES
    }
    counts_expr = f"collect_list(struct({', '.join(_TALLY_KEY)}, n))"
    return aggregate(
        recent_counts,
        PAIR_KEYS,
        {"as_of": "max(as_of)", **decay_exprs, "tallies": counts_expr},
    )
