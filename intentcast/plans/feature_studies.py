"""Checks on the assumptions behind the features: window length, decay, profiles and stability."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from intentcast.config import (
    ACTION_TYPES,
    ENSEMBLE_SIZE,
    HISTORY_START,
    PAIR_KEYS,
    PAIR_CUTOFF,
    SCORING_CUTOFF,
    TARGET_CATEGORY,
    USER_CUTOFF,
    WINDOW_DAYS,
)
from intentcast.features.events import (
    filter_events_and_future_orders,
    build_labelled_candidates,
    order_label,
    filter_user_events,
)
from intentcast.features.profiles import (
    REVIEW_FIELDS,
    get_latest_reviews,
    get_registered_user_codes,
    get_reviews_as_of,
)
from intentcast.functions.encoding import TENURE_CODES, USER_CODES
from intentcast.functions.measures import (
    is_action,
    is_candidate_event,
    get_action_windows,
    trailing_counts,
)
from intentcast.functions.periods import Period, age_days, daily_cutoffs, days_back
from intentcast.functions.sql import (
    aggregate,
    array,
    correlation,
    count_where,
    literal,
    create_literal_table,
    to_select_exprs,
    explode_rows,
    safe_divide,
)
from intentcast.sources.shop import read_table

_COUNT_FEATURES = [f"cnt_{slot}" for slot in get_action_windows()]
_EXPLODE_COUNTS_EXPR = f"posexplode({array(_COUNT_FEATURES)}) AS (slot, value)"


def candidate_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = PAIR_CUTOFF,
    max_days: int = 31,
    category: int = TARGET_CATEGORY,
) -> DataFrame:
    """Compute recall of future orders and the candidate count for each lookback window length."""
    lookback = Period.before(cutoff, max_days)
    actions = read_table(spark, data_dir, "actions").filter(f"cate = {category}")
    candidate_condition = f"{is_candidate_event(category)} AND {lookback.condition}"
    pairs = aggregate(
        filter_events_and_future_orders(actions, lookback),
        PAIR_KEYS,
        {
            "needs_days": f"min(IF({candidate_condition}, {days_back(literal(cutoff))}, NULL))",
            "label": order_label(cutoff),
        },
    )
    window_lengths = range(1, max_days + 1)
    count_aggs = {"ordered_pairs": count_where("label = 1")}
    for days in window_lengths:
        count_aggs[f"candidates_{days}"] = count_where(f"needs_days <= {days}")
        count_aggs[f"covered_{days}"] = count_where(
            f"needs_days <= {days} AND label = 1"
        )
    window_rows = (
        {
            "window_days": literal(days),
            "candidates": f"candidates_{days}",
            "ordered_pairs": "ordered_pairs",
            "covered": f"covered_{days}",
        }
        for days in window_lengths
    )
    rate_exprs = {
        "recall": safe_divide("covered", "ordered_pairs"),
        "positive_rate": safe_divide("covered", "candidates"),
    }
    return (
        aggregate(pairs, [], count_aggs)
        .selectExpr(explode_rows(window_rows))
        .selectExpr("*", *to_select_exprs(rate_exprs))
    )


def order_rate_by_recency(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HISTORY_START,
    cutoff: date = PAIR_CUTOFF,
) -> DataFrame:
    """Compute the order rate by action type and days since a pair's latest action of that type."""
    lookback = Period(start, cutoff)
    events = filter_events_and_future_orders(
        read_table(spark, data_dir, "actions"), lookback
    )
    last_action_aggs = {
        f"last_{action}": f"max(IF({is_action(action)} AND {lookback.condition}, action_time, NULL))"
        for action in ACTION_TYPES
    }
    unpivot_expr = explode_rows(
        {"action_type": literal(code), "action_time": f"last_{action}"}
        for action, code in ACTION_TYPES.items()
    )
    action_recency = (
        aggregate(events, PAIR_KEYS, last_action_aggs | {"label": order_label(cutoff)})
        .selectExpr("label", unpivot_expr)
        .filter("action_time IS NOT NULL")
        .selectExpr("*", f"{age_days(literal(cutoff))} AS age_days")
    )
    rate_aggs = {
        "n_pairs": "count(1)",
        "n_ordered": "sum(label)",
        "order_rate": "avg(label)",
    }
    return aggregate(action_recency, ["action_type", "age_days"], rate_aggs)


def buyer_rate_by_profile(
    spark: SparkSession, data_dir: str, *, cutoff: date = USER_CUTOFF
) -> DataFrame:
    """Compute the buyer rate among active users by age band, sex, level and tenure.

    Users not registered by the cutoff have a null code in every field.
    """
    lookback = Period.before(cutoff, WINDOW_DAYS)
    active_users = aggregate(
        filter_events_and_future_orders(
            read_table(spark, data_dir, "actions"), lookback
        ),
        ["user_id"],
        {"active": f"bool_or({lookback.condition})", "label": order_label(cutoff)},
    ).filter("active")
    user_codes = get_registered_user_codes(read_table(spark, data_dir, "users"), cutoff)
    unpivot_expr = explode_rows(
        {"field": literal(f), "code": f} for f in (*USER_CODES, *TENURE_CODES)
    )
    return aggregate(
        active_users.join(user_codes, "user_id", "left").selectExpr(
            "label", unpivot_expr
        ),
        ["field", "code"],
        {"n_users": "count(1)", "n_buyers": "sum(label)", "buyer_rate": "avg(label)"},
    )


def feature_label_correlation(
    spark: SparkSession, data_dir: str, *, cutoff: date = PAIR_CUTOFF
) -> DataFrame:
    """Screen the pair model's trailing count features by correlation with the order label."""
    actions = read_table(spark, data_dir, "actions")
    candidates = build_labelled_candidates(actions, cutoff, trailing_counts(cutoff))
    agg_exprs = {
        "n_nonzero": count_where("value > 0"),
        "mean_ordered": "avg(IF(label = 1, value, NULL))",
        "mean_other": "avg(IF(label = 0, value, NULL))",
        "correlation": correlation("value", "label"),
    }
    feature_stats = aggregate(
        candidates.selectExpr("label", _EXPLODE_COUNTS_EXPR), ["slot"], agg_exprs
    )
    return _with_feature_names(feature_stats).fillna({"n_nonzero": 0})


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    train_cutoff: date = USER_CUTOFF,
    score_cutoff: date = SCORING_CUTOFF,
) -> DataFrame:
    """Measure drift in the user model's trailing counts between the training and scoring cutoffs.

    `ks_distance` is the exact Kolmogorov-Smirnov distance, computed from a histogram. The histogram
    stays small because n events produce at most about sqrt(2n) distinct count values.
    """
    actions = read_table(spark, data_dir, "actions")

    def get_feature_values(cutoff: date, is_training: bool) -> DataFrame:
        events = filter_user_events(actions, Period.before(cutoff, WINDOW_DAYS))
        user_counts = aggregate(events, ["user_id"], trailing_counts(cutoff))
        return user_counts.selectExpr(
            f"{literal(is_training)} AS training", _EXPLODE_COUNTS_EXPR
        )

    histogram = aggregate(
        get_feature_values(train_cutoff, True).union(
            get_feature_values(score_cutoff, False)
        ),
        ["slot", "value"],
        {"n_train": count_where("training"), "n_score": count_where("NOT training")},
    )
    feature_window = Window.partitionBy("slot")
    train_cdf, score_cdf = (
        try_divide(
            F.sum(count_column).over(feature_window.orderBy("value")),
            F.sum(count_column).over(feature_window),
        )
        for count_column in ("n_train", "n_score")
    )
    agg_exprs = {
        "train_mean": "try_divide(sum(value * n_train), sum(n_train))",
        "score_mean": "try_divide(sum(value * n_score), sum(n_score))",
        "ks_distance": "max(abs(gap))",
    }
    cdf_diffs = histogram.withColumn("gap", train_cdf - score_cdf)
    return _with_feature_names(aggregate(cdf_diffs, ["slot"], agg_exprs))


def review_leakage(
    spark: SparkSession,
    data_dir: str,
    *,
    newest_cutoff: date = PAIR_CUTOFF,
    n_cutoffs: int = ENSEMBLE_SIZE,
) -> DataFrame:
    """Measure the data leakage that the `latest_comments` setting would introduce into training.

    For each cutoff and review field, count the reviewed products whose latest value differs from
    the value as of the cutoff.
    """
    comments = read_table(spark, data_dir, "sku_comments")
    cutoffs = daily_cutoffs(newest_cutoff, n_cutoffs)
    latest_reviews = get_latest_reviews(comments).selectExpr(
        "sku_id",
        f"explode({array(map(literal, cutoffs))}) AS cutoff",
        *(f"{field} AS latest_{field}" for field in REVIEW_FIELDS),
    )
    unpivot_expr = explode_rows(
        {"field": literal(field), "differs": f"IF({field} <=> latest_{field}, 0, 1)"}
        for field in REVIEW_FIELDS
    )
    joined_reviews = latest_reviews.join(
        get_reviews_as_of(comments, cutoffs), ["sku_id", "cutoff"], "left"
    )
    leakage_aggs = {
        "n_skus": "count(1)",
        "n_leaked": "sum(differs)",
        "leaked_share": "avg(differs)",
    }
    return aggregate(
        joined_reviews.selectExpr("cutoff", unpivot_expr),
        ["cutoff", "field"],
        leakage_aggs,
    )


def _with_feature_names(feature_stats: DataFrame) -> DataFrame:
    """Replace the `slot` index with the feature name, including rows for features with no data."""
    name_rows = (
        {"slot": slot, "feature": name} for slot, name in enumerate(_COUNT_FEATURES)
    )
    return (
        create_literal_table(feature_stats.sparkSession, name_rows)
        .join(feature_stats, "slot", "left")
        .drop("slot")
    )
