"""Build the wide feature table of candidate pairs for pair model training and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from intentcast.config import (
    ACTION_TYPES,
    PAIR_KEYS,
    PAIR_FEATURES,
    TRAILING_DAYS,
    PairSettings,
)
from intentcast.features import profiles
from intentcast.features.events import filter_events, order_label, deduplicate_events
from intentcast.features.layout import LABEL, FeatureLayout
from intentcast.features.pair_activity import (
    aggregate_activity_by_type,
    activity_columns,
    rank_pair_activity,
)
from intentcast.functions.encoding import (
    COMMENT_CODES,
    PRODUCT_CODES,
    USER_CODES,
    Vocabulary,
    one_hot,
)
from intentcast.functions.measures import (
    IS_ORDER,
    PRODUCT_RATIOS,
    USER_RATIOS,
    conversion_ratios,
    get_action_windows,
    trend_score,
    type_counts,
)
from intentcast.functions.periods import Period, midnight
from intentcast.functions.sql import Columns, count_where, is_in, to_select_exprs
from intentcast.operators.cutoffs import aggregate_per_cutoff
from intentcast.session import materialize
from intentcast.sources.shop import ShopTables

PAIR_CODES = {**USER_CODES, **PRODUCT_CODES, **COMMENT_CODES}
_USER_RATIOS = conversion_ratios(USER_RATIOS, counts="history_{}", name="user_{}")
_PRODUCT_RATIOS = conversion_ratios(
    PRODUCT_RATIOS, counts="history_{}", name="product_{}"
)
_POPULARITY_COLUMNS = {
    "product_events": "recent_events",
    "product_trend": "recent_trend",
}


def build_pair_layout(
    vocabulary: Vocabulary, review_fields: Sequence[str]
) -> FeatureLayout:
    """Build the pair table's column layout from a one-hot vocabulary and the review fields."""
    return FeatureLayout(
        keys=PAIR_KEYS,
        blocks={
            "logged_product": ["cate", "brand"],
            "decay": [f"decay_{action}" for action in ACTION_TYPES],
            "rank_in_user": [f"rank_in_user_{slot}" for slot in get_action_windows()],
            "rank_in_item": [f"rank_in_item_{slot}" for slot in get_action_windows()],
            "cnt": [f"cnt_{slot}" for slot in get_action_windows()],
            "one_hot": list(one_hot(vocabulary)),
            "catalogue": ["product_cate", "product_brand"],
            "reviews": [field for field in review_fields if field not in vocabulary],
            "user_ratios": list(_USER_RATIOS),
            "product_ratios": list(_PRODUCT_RATIOS),
            "popularity": list(_POPULARITY_COLUMNS),
        },
        array_blocks=("rank_in_user", "rank_in_item", "cnt", "one_hot"),
    )


PAIR_LAYOUT = build_pair_layout(PAIR_CODES, profiles.REVIEW_FIELDS)


def build_pair_table(
    shop: ShopTables,
    cutoffs: Sequence[date],
    settings: PairSettings = PAIR_FEATURES,
    labelled: bool = False,
    vocabulary: Vocabulary = PAIR_CODES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Build one row per cutoff and candidate pair, with `build_pair_layout` columns and no nulls.

    Ranks and ratios cover all categories; only the output rows are limited to the target category.
    Features use only data from before the cutoff. All cutoffs share the same scans and shuffles.
    Pass `history` to reuse an existing `aggregate_history` result that covers the cutoffs.
    """
    actions = (
        deduplicate_events(shop.actions) if settings.drop_repeats else shop.actions
    )
    if history is None:
        history = aggregate_history(actions, cutoffs, settings, labelled)
    details = {
        "user_id": _build_user_details(history, shop, cutoffs),
        "sku_id": _build_product_details(history, shop, cutoffs, settings),
    }
    label_days = settings.label_days if labelled else 0
    user_counts = history.filter("of_user").selectExpr(
        "id AS user_id", "user_size AS count"
    )
    activity = aggregate_activity_by_type(
        actions,
        cutoffs,
        TRAILING_DAYS,
        settings.window_days,
        settings.category,
        label_days,
        user_counts,
    )
    candidates = rank_pair_activity(
        activity,
        TRAILING_DAYS,
        candidates_only=True,
        details=details,
        mostly_older=settings.window_days > 2 * max(TRAILING_DAYS),
    )
    features = build_pair_layout(
        vocabulary, resolve_review_fields(shop, settings)
    ).features
    output_names = [*features, LABEL] if labelled else features
    derived_columns = (
        {"cate": str(settings.category)}
        | activity_columns(TRAILING_DAYS)
        | one_hot(vocabulary)
    )
    columns = {
        name: derived_columns.get(name, f"coalesce({name}, 0)") for name in output_names
    }
    return candidates.selectExpr("cutoff", *PAIR_KEYS, *to_select_exprs(columns))


def resolve_review_fields(shop: ShopTables, settings: PairSettings) -> Sequence[str]:
    """Return the review fields to include in the pair tables."""
    if settings.all_review_fields:
        return profiles.get_review_fields(shop.comments)
    return profiles.REVIEW_FIELDS


def get_training_period(cutoff: date, settings: PairSettings) -> Period:
    """Return the period of events needed to build a cutoff's training table."""
    label_window = Period.after(cutoff, settings.label_days)
    return Period.spanning([*_get_lookback_periods([cutoff], settings), label_window])


def aggregate_history(
    actions: DataFrame,
    cutoffs: Sequence[date],
    settings: PairSettings,
    labelled: bool = False,
) -> DataFrame:
    """Aggregate user and product history in one scan, materialized for `filter_history_by_key`.

    Returns one row per cutoff and id with an event in that cutoff's window. If `labelled`, `label`
    indicates an order in the label window. `user_size` counts a user's events from the start of
    the first window, including those orders. It is recorded only under the last cutoff, even if
    the user is inactive at that cutoff.
    """
    first_window = Period.before(min(cutoffs), settings.window_days)
    user_event_count = count_where(
        f"of_user AND action_time >= {midnight(first_window.start)}"
    )
    label_window = Period.after(max(cutoffs), settings.label_days if labelled else 0)
    filtered = actions.filter(
        f"action_time < {midnight(label_window.start)} OR {IS_ORDER}"
    )
    events = (
        filter_events(filtered, *_get_lookback_periods(cutoffs, settings), label_window)
        .unpivot(["action_time", "action_type"], list(PAIR_KEYS), "name", "id")
        .filter("id IS NOT NULL")
        .selectExpr("*", "name = 'user_id' AS of_user")
    )

    def build_aggs(cutoff: date) -> Columns:
        label_agg = (
            {LABEL: order_label(cutoff, settings.label_days)} if labelled else {}
        )
        count_agg = {"user_size": user_event_count if cutoff == max(cutoffs) else "0L"}
        return _history_aggregates(cutoff, settings) | label_agg | count_agg

    history = aggregate_per_cutoff(events, ["of_user", "id"], cutoffs, build_aggs)
    return materialize(history.filter("recent_events > 0 OR user_size > 0"))


def filter_history_by_key(
    history: DataFrame, key: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Filter `aggregate_history` output to the `user_id` or `sku_id` rows active at the cutoffs."""
    condition = f"of_user = {key == 'user_id'} AND {is_in('cutoff', cutoffs)} AND recent_events > 0"
    return history.filter(condition).drop("of_user").withColumnRenamed("id", key)


def _get_lookback_periods(
    cutoffs: Sequence[date], settings: PairSettings
) -> list[Period]:
    """Return the history period and first feature window, which is longer for early cutoffs."""
    return [
        Period(settings.history_start, max(cutoffs)),
        Period.before(min(cutoffs), settings.window_days),
    ]


def _history_aggregates(cutoff: date, settings: PairSettings) -> Columns:
    """Return SQL aggregates for historical counts by type, recent events and product trend."""
    in_window = Period.before(cutoff, settings.window_days).condition
    history_counts = type_counts(
        "history_{}", Period(settings.history_start, cutoff).condition
    )
    product_filter = f"NOT of_user AND {in_window}"
    return history_counts | {
        "recent_events": count_where(in_window),
        "recent_trend": trend_score(product_filter),
    }


def _build_user_details(
    history: DataFrame, shop: ShopTables, cutoffs: Sequence[date]
) -> DataFrame:
    """Build historical conversion ratios and profile codes per active user and cutoff."""
    return (
        filter_history_by_key(history, "user_id", cutoffs)
        .join(profiles.get_user_codes(shop.users), "user_id", "left")
        .selectExpr("user_id", "cutoff", *to_select_exprs(_USER_RATIOS), *USER_CODES)
    )


def _build_product_details(
    history: DataFrame,
    shop: ShopTables,
    cutoffs: Sequence[date],
    settings: PairSettings,
) -> DataFrame:
    """Build conversion, popularity, catalogue and review features per active product and cutoff."""
    catalogue = shop.products.selectExpr(
        "sku_id", *PRODUCT_CODES, "cate AS product_cate", "brand AS product_brand"
    )
    products = (
        filter_history_by_key(history, "sku_id", cutoffs)
        .join(catalogue, "sku_id", "left")
        .selectExpr(
            *catalogue.columns,
            "cutoff",
            *to_select_exprs(_PRODUCT_RATIOS),
            *to_select_exprs(_POPULARITY_COLUMNS),
        )
    )
    fields = resolve_review_fields(shop, settings)
    if settings.latest_comments:
        return products.join(
            profiles.get_latest_reviews(shop.comments, fields), "sku_id", "left"
        )
    reviews = profiles.get_reviews_as_of(shop.comments, cutoffs, fields)
    return products.join(reviews, ["sku_id", "cutoff"], "left")
