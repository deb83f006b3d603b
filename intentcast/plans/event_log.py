"""Materialized views of the event log: a time slice, deduplicated events and daily counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from intentcast.config import ACTION_TYPES, PAIR_KEYS, PAIR_CUTOFF, WINDOW_DAYS
from intentcast.features.events import filter_events
from intentcast.functions.measures import IS_SIGNED_IN, is_action
from intentcast.functions.periods import Period
from intentcast.functions.sql import aggregate, is_in, to_select_exprs
from intentcast.session import resolve_work_folder
from intentcast.sources.log_tallies import LOG_MONTH, refresh_log_tallies
from intentcast.sources.outputs import (
    DatePartitionedTable,
    SnapshotTable,
    cluster_by_date,
)
from intentcast.sources.schemas import EVENT
from intentcast.sources.shop import read_table, with_event_date

_SINGLE_EVENT_COUNTS = {
    f"cnt_{a}": f"IF({is_action(a)}, 1L, 0L)" for a in ACTION_TYPES
} | {"n_events": "1L"}


def action_window(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PAIR_CUTOFF - timedelta(WINDOW_DAYS),
    end: date = PAIR_CUTOFF,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the events from `start` (inclusive) to `end` (exclusive) as CSV and read them back.

    The write is skipped if the work directory already has complete output for this range.
    """
    path = f"{resolve_work_folder(spark, work_dir)}/action_windows/{start}_{end}"
    table = SnapshotTable(spark, path, schema=EVENT, file_format="csv")
    if not table.exists():
        table.write(
            filter_events(read_table(spark, data_dir, "actions"), Period(start, end))
        )
    return table.read()


def dedup_actions(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Write deduplicated events with their occurrence count (`copies`) and earliest log date."""
    dedup_aggs = {"copies": "count(1)", "first_log_date": "min(log_date)"}
    events = aggregate(read_table(spark, data_dir, "actions"), EVENT.names, dedup_aggs)
    return SnapshotTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/distinct_actions"
    ).replace(events)


def daily_counts_upsert(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert daily action counts per pair, one monthly batch at a time.

    A batch is a calendar month of `log_date`. Its events are merged into their event date
    partitions, leaving other partitions untouched. Each partition records the tally of every batch
    it contains, and is recomputed from the log if one of them has since grown or changed. The job
    is therefore idempotent, and late-arriving rows are neither lost nor double-counted. A run with
    no new data reads no events.
    """
    work_path = resolve_work_folder(spark, work_dir)
    # Refresh tallies before reading the log, so the next run detects any file arriving in between.
    tallies = refresh_log_tallies(spark, data_dir, work_path)
    event_log = with_event_date(read_table(spark, data_dir, "actions")).filter(
        IS_SIGNED_IN
    )
    merge_aggs = {name: f"sum({name})" for name in _SINGLE_EVENT_COUNTS} | {
        "last_log_date": "max(last_log_date)"
    }
    table = DatePartitionedTable(
        spark,
        f"{work_path}/daily_counts",
        split_by="event_date",
        schema=_events_to_counts(event_log).schema,
    )

    stored_tallies = {day: sources or {} for day, sources in table.sources().items()}
    source_tallies: dict[date, dict[str, str]] = {day: {} for day in stored_tallies}
    for (month, day), tally in tallies.items():
        source_tallies.setdefault(day, {})[str(month)] = tally
        stored_tallies.setdefault(day, {})

    for month in sorted(
        {
            month
            for day in stored_tallies
            for month in (*stored_tallies[day], *source_tallies[day])
        }
    ):
        changed_dates = [
            day
            for day in stored_tallies
            if stored_tallies[day].get(month) != source_tallies[day].get(month)
        ]
        if not changed_dates:
            continue
        incremental_dates = [
            day
            for day in changed_dates
            if stored_tallies[day] and month not in stored_tallies[day]
        ]
        batch_date_keys = [f"{month} {day}" for day in incremental_dates]
        for day in changed_dates:
            if day in incremental_dates:
                stored_tallies[day][month] = source_tallies[day][month]
            else:
                stored_tallies[day] = {
                    m: t
                    for m, t in source_tallies[day].items()
                    if m == month or m in stored_tallies[day]
                }
                batch_date_keys += [f"{m} {day}" for m in stored_tallies[day]]
        events = filter_events(
            event_log, Period(min(changed_dates), max(changed_dates) + timedelta(1))
        )
        events = events.filter(
            is_in(f"concat_ws(' ', {LOG_MONTH}, event_date)", batch_date_keys)
        )
        partial_counts = _events_to_counts(events).unionByName(
            table.read(incremental_dates)
        )
        merged_counts = cluster_by_date(
            aggregate(partial_counts, ["event_date", *PAIR_KEYS], merge_aggs),
            "event_date",
        )
        table.write_from(
            merged_counts,
            {day: stored_tallies[day] for day in changed_dates},
            f"delivery-{month}",
        )
    return table.read()


def _events_to_counts(events: DataFrame) -> DataFrame:
    """Project events to the daily counts schema so they can be aggregated with stored counts."""
    return events.selectExpr(
        "event_date",
        *PAIR_KEYS,
        *to_select_exprs(_SINGLE_EVENT_COUNTS),
        "log_date AS last_log_date",
    )
