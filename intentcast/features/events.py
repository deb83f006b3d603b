"""Event log filtering, candidate selection and label generation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from intentcast.config import LABEL_DAYS, PAIR_KEYS, PAIR_FEATURES, PairSettings
from intentcast.functions.measures import IS_ORDER, IS_SIGNED_IN, is_candidate_event
from intentcast.functions.periods import Period, midnight
from intentcast.functions.sql import Columns, aggregate, literal
from intentcast.operators.cutoffs import aggregate_per_cutoff
from intentcast.sources.schemas import EVENT


def filter_events(actions: DataFrame, *periods: Period) -> DataFrame:
    """Filter events to the range spanning the periods, pruning any `event_date` partitions."""
    span = Period.spanning(periods)
    if "event_date" in actions.columns:
        partition_filter = (
            f"event_date >= {literal(span.start)} AND event_date < {literal(span.end)}"
        )
        actions = actions.filter(partition_filter)
    return actions.filter(span.condition)


def filter_user_events(actions: DataFrame, *periods: Period) -> DataFrame:
    """Return signed-in users' events in the range spanning the periods."""
    return filter_events(actions, *periods).filter(IS_SIGNED_IN)


def filter_events_and_future_orders(
    actions: DataFrame, lookback: Period, days: int = LABEL_DAYS
) -> DataFrame:
    """Return signed-in users' events in `lookback`, plus their orders in the next `days` days."""
    filtered = actions.filter(f"action_time < {midnight(lookback.end)} OR {IS_ORDER}")
    return filter_user_events(filtered, lookback, Period.after(lookback.end, days))


def deduplicate_events(actions: DataFrame) -> DataFrame:
    """Drop duplicate events without blocking predicate pushdown on event time and date."""
    event_columns = [
        name for name in actions.columns if name in (*EVENT.names, "event_date")
    ]
    return actions.select(event_columns).distinct()


def get_order_labels(
    actions: DataFrame,
    cutoff: date,
    keys: Sequence[str] = PAIR_KEYS,
    days: int = LABEL_DAYS,
) -> DataFrame:
    """Return distinct keys with an order in the label window, in any category, with `label` 1."""
    orders = filter_user_events(actions, Period.after(cutoff, days)).filter(IS_ORDER)
    return orders.select(*keys).distinct().selectExpr("*", "1 AS label")


def get_order_labels_per_cutoff(
    actions: DataFrame, cutoffs: Sequence[date], days: int = LABEL_DAYS
) -> DataFrame:
    """Return the pairs with an order in each cutoff's label window, scanning the orders once."""
    orders = filter_user_events(
        actions, *(Period.after(c, days) for c in cutoffs)
    ).filter(IS_ORDER)
    labels = aggregate_per_cutoff(
        orders, PAIR_KEYS, cutoffs, lambda c: {"label": order_label(c, days)}
    )
    return labels.filter("label = 1")


def order_label(cutoff: date, days: int = LABEL_DAYS) -> str:
    """Return a SQL aggregate that is 1 if the group has an order in the label window, else 0."""
    return f"max(IF({IS_ORDER} AND {Period.after(cutoff, days).condition}, 1, 0))"


def is_candidate(cutoff: date, settings: PairSettings = PAIR_FEATURES) -> str:
    """Return a SQL aggregate that checks whether a pair is a candidate at the cutoff."""
    window = Period.before(cutoff, settings.window_days)
    return f"bool_or(({is_candidate_event(settings.category)} AND {window.condition}) IS TRUE)"


def with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join `labels`, with `label` 0 for unmatched rows. Buyers not in `df` are omitted."""
    join_keys = [name for name in labels.columns if name != "label"]
    return df.join(labels, join_keys, "left").fillna({"label": 0})


def build_labelled_candidates(
    actions: DataFrame,
    cutoff: date,
    extra_aggs: Columns | None = None,
    settings: PairSettings = PAIR_FEATURES,
) -> DataFrame:
    """Build a cutoff's candidate pairs with `label` and any extra aggregates, without a join."""
    window = Period.before(cutoff, settings.window_days)
    events = filter_events_and_future_orders(actions, window, settings.label_days)
    aggs = {
        "candidate": is_candidate(cutoff, settings),
        "label": order_label(cutoff, settings.label_days),
    }
    return (
        aggregate(events, PAIR_KEYS, aggs | (extra_aggs or {}))
        .filter("candidate")
        .drop("candidate")
    )
