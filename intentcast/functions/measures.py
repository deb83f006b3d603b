"""SQL expressions for event metrics: counts, time-decayed sums, trend scores and ratios."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from intentcast.config import ACTION_TYPES, TRAILING_DAYS
from intentcast.functions.periods import Period, age_days
from intentcast.functions.sql import Columns, count_where, is_in, literal

IS_ORDER = f"action_type = {ACTION_TYPES['order']}"
IS_SIGNED_IN = "user_id IS NOT NULL"
HAS_CATEGORY_AND_BRAND = "cate IS NOT NULL AND brand IS NOT NULL"
# Map unknown action types to 0 to bound the number of distinct types per group.
ACTION_TYPE_OR_ZERO = (
    f"IF({is_in('action_type', ACTION_TYPES.values())}, action_type, 0)"
)

# Weight of each action type in the trend score.
TREND_WEIGHTS = {"browse": 0.1, "cart": 0.6, "order": 1.0, "follow": 0.3, "click": 0.1}

# The conversion ratios, as (numerator, denominator) action types.
USER_RATIOS = (
    ("order", "browse"),
    ("order", "cart"),
    ("uncart", "cart"),
    ("order", "follow"),
    ("order", "click"),
)
PRODUCT_RATIOS = (
    ("order", "browse"),
    ("order", "cart"),
    ("order", "uncart"),
    ("order", "follow"),
    ("order", "click"),
)
LOG_RATIOS = (
    ("order", "browse"),
    ("order", "cart"),
    ("order", "follow"),
    ("order", "click"),
    ("uncart", "cart"),
)


class ActionWindow(NamedTuple):
    """An action type and trailing window, formatted like `cart_3d` in column names."""

    action: str
    days: int

    def __str__(self) -> str:
        return f"{self.action}_{self.days}d"


def get_action_windows(windows: Iterable[int] = TRAILING_DAYS) -> list[ActionWindow]:
    """Return every combination of action type and window, ordered by window first."""
    return [ActionWindow(action, days) for days in windows for action in ACTION_TYPES]


def is_action(action: str) -> str:
    """Return a predicate matching events of the given action type."""
    return f"action_type = {ACTION_TYPES[action]}"


def is_candidate_event(category: int) -> str:
    """Return a predicate matching events that make their pair a prediction candidate."""
    return f"cate = {category} AND brand IS NOT NULL"


def type_counts(name: str = "cnt_{}", condition: str = "true") -> Columns:
    """Return aggregates that count the events matching `condition` for each action type."""
    return {
        name.format(action): count_where(f"{is_action(action)} AND {condition}")
        for action in ACTION_TYPES
    }


def trailing_counts(cutoff: date) -> Columns:
    """Return aggregates that count events per action type and trailing window before the cutoff."""
    counts: Columns = {}
    for days in TRAILING_DAYS:
        counts |= type_counts(
            f"cnt_{{}}_{days}d", Period.before(cutoff, days).condition
        )
    return counts


def decayed_sums(cutoff: date) -> Columns:
    """Return aggregates that sum exp(-age) over the events of each action type."""
    weight = f"exp(-{age_days(literal(cutoff))})"
    return {
        f"decay_{action}": f"sum(IF({is_action(action)}, {weight}, 0D))"
        for action in ACTION_TYPES
    }


def decayed_sum_from_counts(counts_by_age: Iterable[str]) -> str:
    """Return the time-decayed sum of event counts ordered by age, starting at age 0.

    Summing floating-point weights per event makes rounding depend on row order. Weighting integer
    counts in a fixed order is deterministic, which keeps rank ties and model scores reproducible.
    """
    terms = (
        f"{count} * {literal(math.exp(-age))}"
        for age, count in enumerate(counts_by_age)
    )
    return f"({' + '.join(terms)})"


def trend_tenths(condition: str = "true") -> str:
    """Return an aggregate for the trend score in integer tenths, which sum exactly in any order."""
    cases = " ".join(
        f"WHEN {ACTION_TYPES[action]} THEN {round(10 * weight)}"
        for action, weight in TREND_WEIGHTS.items()
    )
    return f"sum(IF({condition}, CASE action_type {cases} ELSE 0 END, 0))"


def trend_score(condition: str = "true") -> str:
    """Return an aggregate for the weighted popularity of the events matching `condition`."""
    return f"{trend_tenths(condition)} / 10"


def safe_ratio(top: str, bottom: str) -> str:
    """Return the ratio of two counts, treating x/0 as 1 and 0/0 as 0."""
    return f"CASE WHEN {bottom} > 0 THEN {top} / {bottom} WHEN {top} > 0 THEN 1D ELSE 0D END"


def log_ratio(top: str, bottom: str) -> str:
    """Return the log ratio of two counts with add-one smoothing, rounded to two decimals."""
    return f"round(ln(1 + {top}) - ln(1 + {bottom}), 2)"


def conversion_ratios(
    ratios: Sequence[tuple[str, str]], counts: str = "cnt_{}", name: str = "{}"
) -> Columns:
    """Return columns for `ratios`, then `LOG_RATIOS`; `counts` is the input column name template."""
    specs = (("ratio", safe_ratio, ratios), ("logratio", log_ratio, LOG_RATIOS))
    return {
        name.format(f"{prefix}_{numer}_{denom}"): formula(
            counts.format(numer), counts.format(denom)
        )
        for prefix, formula, pairs in specs
        for numer, denom in pairs
    }
