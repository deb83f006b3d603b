"""Jobs that expose the models' activity features as standalone tables.

Windows start at midnight (inclusive) and end at the cutoff. Events are not deduplicated. An event
of an unknown type produces a row for its key but does not contribute to any per-type column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from intentcast.config import (
    HISTORY_START,
    PAIR_KEYS,
    PAIR_CUTOFF,
    TRAILING_DAYS,
    USER_CUTOFF,
    WINDOW_DAYS,
)
from intentcast.features.events import filter_events
from intentcast.features.pair_activity import (
    RANK_COLUMN_BY_KEY,
    compute_pair_ranks,
    compute_single_window_ranks,
)
from intentcast.functions.measures import (
    HAS_CATEGORY_AND_BRAND,
    PRODUCT_RATIOS,
    IS_SIGNED_IN,
    USER_RATIOS,
    conversion_ratios,
    decayed_sums,
    get_action_windows,
    trailing_counts,
    trend_score,
    type_counts,
)
from intentcast.functions.periods import Period
from intentcast.functions.sql import aggregate, array, count_where, to_select_exprs
from intentcast.sources.shop import read_table


def pair_action_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = PAIR_CUTOFF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count events by type for each user-product pair."""
    events = _read_events(spark, data_dir, Period.before(cutoff, days)).filter(
        IS_SIGNED_IN
    )
    return aggregate(events, PAIR_KEYS, type_counts())


def user_action_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = USER_CUTOFF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Count each user's events by type, total events (`inter_num`) and distinct products."""
    events = _read_events(spark, data_dir, Period.before(cutoff, days)).filter(
        IS_SIGNED_IN
    )
    totals = {"inter_num": "count(1)", "n_skus": "count(DISTINCT sku_id)"}
    return aggregate(events, ["user_id"], type_counts() | totals)


def pair_trailing_counts(
    spark: SparkSession, data_dir: str, *, cutoff: date = PAIR_CUTOFF
) -> DataFrame:
    """Count each pair's events by type over trailing windows of one to seven days."""
    events = _read_events(
        spark, data_dir, Period.before(cutoff, max(TRAILING_DAYS))
    ).filter(IS_SIGNED_IN)
    return aggregate(events, PAIR_KEYS, trailing_counts(cutoff))


def user_trailing_counts(
    spark: SparkSession, data_dir: str, *, cutoff: date = USER_CUTOFF
) -> DataFrame:
    """Count each user's events by type over trailing windows of one to seven days."""
    events = _read_events(
        spark, data_dir, Period.before(cutoff, max(TRAILING_DAYS))
    ).filter(IS_SIGNED_IN)
    return aggregate(events, ["user_id"], trailing_counts(cutoff))


def pair_decayed_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = PAIR_CUTOFF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Sum exp(-age in days) by type, grouped by pair and the event's category and brand."""
    events = _read_events(spark, data_dir, Period.before(cutoff, days)).filter(
        IS_SIGNED_IN
    )
    return aggregate(
        events.filter(HAS_CATEGORY_AND_BRAND),
        [*PAIR_KEYS, "cate", "brand"],
        decayed_sums(cutoff),
    )


def user_decayed_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = USER_CUTOFF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Sum exp(-age in days) by type for each user."""
    events = _read_events(spark, data_dir, Period.before(cutoff, days)).filter(
        IS_SIGNED_IN
    )
    return aggregate(events, ["user_id"], decayed_sums(cutoff))


def user_conversion_ratios(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    cutoff: date = PAIR_CUTOFF,
) -> DataFrame:
    """Compute raw and logarithmic action-to-order conversion ratios for each user."""
    events = _read_events(spark, data_dir, Period(start, cutoff)).filter(IS_SIGNED_IN)
    counts = aggregate(events, ["user_id"], type_counts())
    return counts.selectExpr(
        "user_id", *to_select_exprs(conversion_ratios(USER_RATIOS))
    )


def product_conversion_ratios(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    cutoff: date = PAIR_CUTOFF,
) -> DataFrame:
    """Compute raw and logarithmic action-to-order conversion ratios for each product."""
    counts = aggregate(
        _read_events(spark, data_dir, Period(start, cutoff)), ["sku_id"], type_counts()
    )
    return counts.selectExpr(
        "sku_id", *to_select_exprs(conversion_ratios(PRODUCT_RATIOS))
    )


def product_popularity(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = PAIR_CUTOFF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute each product's event count and trend score, weighting orders and carts over views."""
    events = _read_events(spark, data_dir, Period.before(cutoff, days))
    return aggregate(events, ["sku_id"], {"cnt": "count(1)", "trend": trend_score()})


def product_reach(
    spark: SparkSession, data_dir: str, *, cutoff: date = PAIR_CUTOFF
) -> DataFrame:
    """Count distinct users per product over trailing windows of one to seven days.

    The windows are nested, so a user's latest visit determines which windows include that user.
    """
    events = _read_events(spark, data_dir, Period.before(cutoff, max(TRAILING_DAYS)))
    latest_visits = aggregate(events, PAIR_KEYS, {"action_time": "max(action_time)"})
    reach_exprs = {
        f"users_{days}d": count_where(
            f"{IS_SIGNED_IN} AND {Period.before(cutoff, days).condition}"
        )
        for days in TRAILING_DAYS
    }
    return aggregate(latest_visits, ["sku_id"], reach_exprs)


def rank_items_in_user(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = PAIR_CUTOFF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Rank each user's products by time-decayed activity per action type. Ties rank as 1, 1, 3."""
    return compute_single_window_ranks(
        read_table(spark, data_dir, "actions"), cutoff, days, "user_id"
    )


def rank_users_in_item(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = PAIR_CUTOFF,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Rank each product's users by time-decayed activity per action type. Ties rank as 1, 1, 3."""
    return compute_single_window_ranks(
        read_table(spark, data_dir, "actions"), cutoff, days, "sku_id"
    )


def pair_trailing_ranks(
    spark: SparkSession, data_dir: str, *, cutoff: date = PAIR_CUTOFF
) -> DataFrame:
    """Rank each pair within its user and its product over trailing windows of one to seven days.

    Each array holds the six action types for the one-day window, then the two-day window, and so
    on. The rank is 0 for windows in which the pair was inactive.
    """
    ranks = compute_pair_ranks(
        read_table(spark, data_dir, "actions"), cutoff, TRAILING_DAYS
    )
    array_exprs = {
        name: array(f"{name}_{suffix}" for suffix in get_action_windows())
        for name in RANK_COLUMN_BY_KEY.values()
    }
    return ranks.selectExpr(*PAIR_KEYS, *to_select_exprs(array_exprs))


def _read_events(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return filter_events(read_table(spark, data_dir, "actions"), period)
