"""Feature table of recently active users, used to train and score the user model."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from intentcast.config import ACTION_TYPES, USER_FEATURES, UserSettings
from intentcast.features.events import (
    filter_events_and_future_orders,
    order_label,
    filter_user_events,
    deduplicate_events,
)
from intentcast.features.layout import LABEL, FeatureLayout
from intentcast.features.profiles import get_registered_user_codes
from intentcast.functions.encoding import TENURE_CODES, USER_CODES, Vocabulary, one_hot
from intentcast.functions.measures import (
    USER_RATIOS,
    conversion_ratios,
    decayed_sum_from_counts,
    is_action,
    get_action_windows,
    type_counts,
)
from intentcast.functions.periods import Period
from intentcast.functions.sql import Columns, aggregate, to_select_exprs

_RECENT_RATIOS = conversion_ratios(USER_RATIOS, counts="recent_{}", name="{}_7d")
_HISTORY_RATIOS = conversion_ratios(USER_RATIOS, counts="history_{}", name="{}_hist")

# Daily counts are bit-packed: this many low bits hold the day's event count, and the high bits
# count events at exactly midnight, whose age is one day greater. Packing both into one value
# halves the per-event work and the streaming state size.
_COUNT_BITS = 32


def build_user_layout(codes: Vocabulary) -> FeatureLayout:
    """Build the column layout of the user tables for the given profile vocabulary."""
    return FeatureLayout(
        keys=("user_id",),
        blocks={
            "one_hot": list(one_hot({**codes, **TENURE_CODES})),
            "recent_ratios": list(_RECENT_RATIOS),
            "history_ratios": list(_HISTORY_RATIOS),
            "events": ["inter_num"],
            "decay": [f"decay_{action}" for action in ACTION_TYPES],
            "cnt": [f"cnt_{window}" for window in get_action_windows()],
        },
        array_blocks=("one_hot", "cnt"),
    )


USER_LAYOUT = build_user_layout(USER_CODES)


def build_user_table(
    actions: DataFrame,
    users: DataFrame,
    cutoff: date,
    settings: UserSettings = USER_FEATURES,
    labelled: bool = False,
    codes: Vocabulary = USER_CODES,
    history_counts: DataFrame | None = None,
) -> DataFrame:
    """Build one feature row per user active in the window before the cutoff.

    See `build_user_layout` for the columns. The long history needs only six counts, so it is
    aggregated separately from the short window, which needs dozens. Both results are partitioned
    by user, so the join needs no extra shuffle. Labels are computed with the history to avoid
    another scan of the event log. Pass `history_counts` to reuse precomputed counts and labels
    for each active user.
    """
    if settings.drop_repeats:
        actions = deduplicate_events(actions)
    window, history = _get_feature_periods(cutoff, settings)
    recent = _with_days_back(filter_user_events(actions, window), window)
    recent = aggregate(recent, ["user_id"], _daily_aggregates(settings.window_days))
    label_days = settings.label_days if labelled else 0
    label_aggs = {LABEL: order_label(cutoff, label_days)} if labelled else {}
    history_aggs = _history_aggregates(history) | label_aggs
    if history_counts is None:
        events = filter_events_and_future_orders(
            actions, Period.spanning([history, window]), label_days
        )
        history_counts = aggregate(events, ["user_id"], history_aggs)
    user_counts = _with_counts_and_decay(recent, settings.window_days).join(
        history_counts.select("user_id", *history_aggs), "user_id"
    )
    return build_user_features(
        user_counts, users, cutoff, codes, carry=list(label_aggs)
    )


def aggregate_user_counts(
    actions: DataFrame, cutoff: date, settings: UserSettings = USER_FEATURES
) -> DataFrame:
    """Count events per active user in a single aggregation, so it can run as a streaming query."""
    window, history = _get_feature_periods(cutoff, settings)
    events = _with_days_back(filter_user_events(actions, history, window), window)
    aggs = _daily_aggregates(settings.window_days) | _history_aggregates(history)
    user_counts = aggregate(events, ["user_id"], aggs).filter("inter_num > 0")
    return _with_counts_and_decay(user_counts, settings.window_days)


def build_user_features(
    user_counts: DataFrame,
    users: DataFrame,
    cutoff: date,
    codes: Vocabulary = USER_CODES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Derive features from user counts and profiles, then append the `carry` columns unchanged.

    Users not registered by the cutoff are kept, with all one-hot columns set to 0.
    """
    derived = one_hot({**codes, **TENURE_CODES}) | _RECENT_RATIOS | _HISTORY_RATIOS
    features = {
        name: derived.get(name, name) for name in build_user_layout(codes).features
    }
    enriched = user_counts.join(
        get_registered_user_codes(users, cutoff), "user_id", "left"
    )
    return enriched.selectExpr("user_id", *to_select_exprs(features), *carry)


def _get_feature_periods(cutoff: date, settings: UserSettings) -> tuple[Period, Period]:
    return Period.before(cutoff, settings.window_days), Period(
        settings.history_start, cutoff
    )


def _with_days_back(events: DataFrame, window: Period) -> DataFrame:
    """Add `days_back` (null outside the window) and `adds`, the bit-packed count increment."""
    days = (window.end - window.start).days
    bucketed = events.selectExpr(
        "*", f"IF({window.condition}, {window.moment}, NULL) AS moment"
    )
    return bucketed.selectExpr(
        "*",
        f"{days} - shiftright(moment, 1) AS days_back",
        f"IF(moment % 2 = 0, {2**_COUNT_BITS + 1}L, 1L) AS adds",
    )


def _daily_aggregates(days: int) -> Columns:
    """Return aggregates for the window's event count and a packed count per action type and day."""
    packed_counts = {
        f"tally_{window}": f"sum(IF({is_action(window.action)} AND days_back = {window.days}, adds, 0L))"
        for window in get_action_windows(range(1, days + 1))
    }
    return {"inter_num": "count(days_back)", **packed_counts}


def _with_counts_and_decay(df: DataFrame, days: int) -> DataFrame:
    """Replace the packed daily counts with trailing-window counts and time-decayed sums."""

    def event_count(action: str, day_offsets: Iterable[int]) -> str:
        return f"(({' + '.join(f'tally_{action}_{n}d' for n in day_offsets)}) & {2**_COUNT_BITS - 1})"

    def midnight_count(action: str, day_offset: int) -> str:
        return (
            f"shiftright(tally_{action}_{day_offset}d, {_COUNT_BITS})"
            if day_offset
            else "0"
        )

    def count_at_age(action: str, age: int) -> str:
        after_midnight = (
            f"{event_count(action, [age + 1])} - {midnight_count(action, age + 1)}"
        )
        return (
            f"({midnight_count(action, age)} + {after_midnight if age < days else 0})"
        )

    measures = {
        f"cnt_{window}": event_count(window.action, range(1, window.days + 1))
        for window in get_action_windows()
    }
    for action in ACTION_TYPES:
        measures[f"recent_{action}"] = event_count(action, range(1, days + 1))
        measures[f"decay_{action}"] = decayed_sum_from_counts(
            count_at_age(action, n) for n in range(days + 1)
        )
    passthrough_columns = (name for name in df.columns if not name.startswith("tally_"))
    return df.selectExpr(*passthrough_columns, *to_select_exprs(measures))


def _history_aggregates(history: Period) -> Columns:
    return type_counts("history_{}", history.condition)
