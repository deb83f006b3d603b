"""Streaming jobs that append incoming events to a log table partitioned by event date."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from intentcast.functions.periods import EVENT_DATE
from intentcast.functions.sql import aggregate, count_where, is_in
from intentcast.operators.skew import broadcast_limit
from intentcast.session import materialize, resolve_work_folder
from intentcast.sources.outputs import AppendTable, cluster_by_date
from intentcast.sources.schemas import ACTIONS, EVENT
from intentcast.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    process_batches_once,
    read_stream,
)


def stream_action_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Append each incoming row to the log table exactly once, however late it arrives.

    Returns a summary of the log table by event date and action type.
    """
    path = f"{resolve_work_folder(spark, work_dir)}/action_log"
    stream_df = read_stream(spark, data_dir, "actions", pace, path)
    events = stream_df.selectExpr(*ACTIONS.names, f"{EVENT_DATE} AS event_date")
    log_table = _open_log_table(events, path)

    def append_batch(batch_df: DataFrame, tag: str) -> None:
        log_table.write(cluster_by_date(batch_df, "event_date"), tag)

    process_batches_once(events, log_table, append_batch, pace)
    summary_exprs = {
        "n_events": "count(1)",
        "n_anonymous": count_where("user_id IS NULL"),
        "n_late": count_where("log_date > event_date"),
        "n_skus": "count(DISTINCT sku_id)",
    }
    return aggregate(log_table.read(), ["event_date", "action_type"], summary_exprs)


def stream_dedup_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    work_dir: str | None = None,
) -> DataFrame:
    """Deduplicate events, keeping only the first occurrence however late the duplicates arrive.

    Stateful deduplication would need unbounded state. Duplicates share a timestamp, so it is
    enough to anti-join each micro-batch against the stored rows in the time ranges it covers.
    """
    path = f"{resolve_work_folder(spark, work_dir)}/first_copies"
    stream_df = read_stream(spark, data_dir, "actions", pace, path)
    events = stream_df.selectExpr(*EVENT.names, f"{EVENT_DATE} AS event_date")
    log_table = _open_log_table(events, path)
    is_duplicate = expr(
        " AND ".join(f"fresh.{name} <=> seen.{name}" for name in EVENT.names)
    )

    def append_new_events(batch_df: DataFrame, tag: str) -> None:
        new_df = batch_df.distinct()
        if log_table.exists():
            new_df = materialize(new_df)
            existing_df = _find_duplicate_candidates(new_df, log_table)
            new_df = new_df.alias("fresh").join(
                existing_df.alias("seen"), is_duplicate, "left_anti"
            )
        sorted_df = cluster_by_date(new_df, "event_date").sortWithinPartitions(
            "event_date", "action_time"
        )
        log_table.write(sorted_df, tag)

    process_batches_once(events, log_table, append_new_events, pace)
    return log_table.read().drop("event_date")


def _find_duplicate_candidates(
    batch_df: DataFrame, log_table: AppendTable
) -> DataFrame:
    """Return the stored rows that the batch may duplicate, without shuffling the stored data.

    Each date partition is read only for the time range the batch covers. Late events are sparse
    but span most of a day, so the dates with the fewest batch rows, up to the broadcast limit, are
    further filtered with a broadcast semi-join on the row hash.
    """
    time_bounds = {"first": "min(action_time)", "last": "max(action_time)"}
    daily_stats = aggregate(
        batch_df, ["event_date"], {"n": "count(1)", **time_bounds}
    ).collect()
    daily_stats.sort(key=lambda day: day.n)
    n_sparse_days = bisect_right(
        list(accumulate(day.n for day in daily_stats)), broadcast_limit(batch_df)
    )

    def read_time_ranges(days: list[Row]) -> DataFrame:
        time_ranges = (
            f"TIMESTAMP_NTZ '{day.first}' AND TIMESTAMP_NTZ '{day.last}'"
            for day in days
        )
        predicate = (
            " OR ".join(
                f"action_time BETWEEN {time_range}" for time_range in time_ranges
            )
            or "false"
        )
        return log_table.read(day.event_date for day in days).filter(predicate)

    sparse_df = batch_df.filter(
        is_in("event_date", (day.event_date for day in daily_stats[:n_sparse_days]))
    )
    hashes = broadcast(sparse_df.select(xxhash64(*EVENT.names).alias("hash")))
    matched_df = read_time_ranges(daily_stats[:n_sparse_days]).join(
        hashes, xxhash64(*EVENT.names) == hashes.hash, "semi"
    )
    return matched_df.union(read_time_ranges(daily_stats[n_sparse_days:]))


def _open_log_table(events: DataFrame, path: str) -> AppendTable:
    return AppendTable(
        events.sparkSession, path, split_by="event_date", schema=events.schema
    )
