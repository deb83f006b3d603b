"""Pair activity features before a cutoff, with ranks within each user and product.

A pair has 132 of these features, but typically has events for only two of the six action types.
They are therefore computed in long format, one row per pair and observed action type, and pivoted
to columns at the end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from intentcast.config import ACTION_TYPES, PAIR_KEYS, TARGET_CATEGORY
from intentcast.features.events import (
    filter_events_and_future_orders,
    filter_user_events,
)
from intentcast.functions.measures import (
    HAS_CATEGORY_AND_BRAND,
    IS_ORDER,
    ACTION_TYPE_OR_ZERO,
    decayed_sum_from_counts,
    is_action,
    is_candidate_event,
    get_action_windows,
)
from intentcast.functions.periods import Period, age_days
from intentcast.functions.sql import (
    Columns,
    aggregate,
    array,
    count_where,
    is_in,
    literal,
    to_select_exprs,
)
from intentcast.operators.ranking import (
    window_ranks_expr,
    with_distributed_ranks,
    with_ranks,
)
from intentcast.operators.skew import (
    broadcast_limit,
    replicate_for_salts,
    repartition_with_salt,
    find_hot_keys,
    count_rows_per_id,
    count_rows_and_find_hot_keys,
    max_rows_per_task,
)
from intentcast.session import materialize, partitions_for_rows

PAIR_CUTOFF_KEYS = (*PAIR_KEYS, "cutoff")

# For each partition key: the name of its rank column, and the key being ranked within it.
RANK_COLUMN_BY_KEY = {"user_id": "rank_in_user", "sku_id": "rank_in_item"}
_OTHER_KEY = {"user_id": "sku_id", "sku_id": "user_id"}
_PER_TYPE_COLUMNS = ("cnt", "decay")


def aggregate_activity_by_type(
    actions: DataFrame,
    cutoffs: Sequence[date],
    windows: Sequence[int],
    span: int,
    category: int = TARGET_CATEGORY,
    label_days: int = 0,
    user_counts: DataFrame | None = None,
) -> DataFrame:
    """Aggregate events by cutoff, pair and action type over the `span` days before each cutoff.

    - `cnt` is an array of event counts, one per window.
    - `decay_<days>` is the time-decayed sum for a window, and `decay` for the whole span. Only
      events with both a category and a brand contribute.
    - `active_from` is the length of the shortest window that contains such an event.
    - `brand` is the minimum brand logged under `category`, or null if there is none.
    - `label` is 1 in a pair's order row if it has an order within `label_days` from the cutoff.
      These orders affect no other aggregate; including them avoids a join on the wide table.

    `user_counts` holds each user's `count` of these events, or an upper bound. It only affects
    partitioning; if omitted, computing the counts takes an extra scan of the log.
    """
    lookback = Period.spanning(Period.before(cutoff, span) for cutoff in cutoffs)
    events = filter_events_and_future_orders(actions, lookback, label_days)
    # After repartitioning, each event is replicated for every cutoff whose window contains it.
    fanout = max(
        sum(0 <= (later - first).days < span for later in cutoffs) for first in cutoffs
    )
    row_count, hot_users = count_rows_and_find_hot_keys(
        events, "user_id", max_rows_per_task(events) // fanout, user_counts
    )
    num_partitions = partitions_for_rows(
        events.sparkSession, row_count * fanout, 2 * max_rows_per_task(events)
    )
    moment_expr = Period(lookback.start, lookback.end + timedelta(label_days)).moment
    events = events.selectExpr(
        *PAIR_KEYS,
        f"{ACTION_TYPE_OR_ZERO} AS action_type",
        "cate",
        "brand",
        f"{moment_expr} AS moment",
    )
    # Pre-aggregating identical rows costs a shuffle, so it only pays off with a high fan-out.
    if fanout > 2:
        events = aggregate(events, events.columns, {"n": "count(1)"})
    else:
        events = events.selectExpr("*", "1L AS n")
    days_back = f"datediff(cutoff, {literal(lookback.start)}) - shiftright(moment, 1)"
    events = (
        repartition_with_salt(events, "user_id", hot_users, "sku_id", num_partitions)
        .sortWithinPartitions(*PAIR_KEYS, "action_type")
        .selectExpr("*", f"explode({array(map(literal, cutoffs))}) AS cutoff")
        .selectExpr("*", f"{days_back} AS days_back")
        .filter(f"days_back BETWEEN IF({IS_ORDER}, {1 - label_days}, 1) AND {span}")
        .selectExpr(
            "*",
            f"IF(days_back > 0 AND {HAS_CATEGORY_AND_BRAND}, days_back - moment % 2, NULL) AS age",
        )
    )

    def count_events_where(condition: str) -> str:
        return f"sum(IF({condition}, n, 0L))"

    def decayed_sum_expr(days: int) -> str:
        at_window_start = f"age = {days} AND days_back = {days}"
        age_conditions = [*(f"age = {age}" for age in range(days)), at_window_start]
        return decayed_sum_from_counts(map(count_events_where, age_conditions))

    aggs = {
        "brand": f"min(IF(days_back > 0 AND {is_candidate_event(category)}, brand, NULL))",
        "active_from": "min(IF(age IS NOT NULL, days_back, NULL))",
        "cnt": array(
            count_events_where(f"days_back BETWEEN 1 AND {days}") for days in windows
        ),
        "decay": decayed_sum_expr(span),
        **{f"decay_{days}": decayed_sum_expr(days) for days in windows},
        "label": "max(IF(days_back > 0, 0, 1))",
    }
    return aggregate(events, [*PAIR_CUTOFF_KEYS, "action_type", "_salt"], aggs).drop(
        "_salt"
    )


def rank_pair_activity(
    activity: DataFrame,
    windows: Sequence[int],
    candidates_only: bool = False,
    details: Mapping[str, DataFrame] | None = None,
    mostly_older: bool = False,
) -> DataFrame:
    """Rank `aggregate_activity_by_type` output and pivot it to one row per pair and cutoff.

    Use `activity_columns` to select features from the result. Ranks account for all pairs, even
    with `candidates_only`. `details` maps `user_id` or `sku_id` to a table of extra columns per id
    and cutoff, added through a join that ranking already requires. Set `mostly_older` if most rows
    predate the windows, to filter those rows out wherever they would only be ranking input.

    The rows are shuffled twice, by user and by product, with a partition count based on the row
    count. All cutoffs of a pair share a partition because similar rows compress well.
    """
    activity = materialize(activity)
    output_filter = "brand IS NOT NULL" if candidates_only else "true"
    is_needed_agg = {"is_needed": f"bool_or({output_filter})"}
    # A single pass provides the row count, the hot keys and the products that have a candidate.
    key_counts = materialize(count_rows_per_id(activity, PAIR_KEYS, is_needed_agg))
    products = key_counts.filter("name = 'sku_id'")
    row_count, num_output_products = products.selectExpr(
        "nvl(sum(count), 0)", count_where("is_needed")
    ).first()
    num_partitions = partitions_for_rows(
        activity.sparkSession, row_count, max_rows_per_task(activity)
    )
    # A key's rows add to a partition's normal load, so the hot key threshold is half that load.
    hot_keys = find_hot_keys(
        activity, PAIR_KEYS, tasks=2 * num_partitions, total=row_count, sizes=key_counts
    )
    score_columns = [f"decay_{days}" for days in windows]
    ranking_columns = [*PAIR_CUTOFF_KEYS, "action_type", *score_columns]
    ranking_filter = f"decay_{max(windows)} > 0" if mostly_older else "true"

    df = output_activity = activity
    # If there are too many products to broadcast, filtering costs as much as ranking them all.
    if candidates_only and num_output_products <= broadcast_limit(products):
        products = broadcast(products.filter("is_needed").selectExpr("id AS sku_id"))
        output_activity, other_activity = (
            activity.join(products, "sku_id", how) for how in ("semi", "anti")
        )
        df = _union_by_name(
            output_activity,
            other_activity.filter(ranking_filter)
            .select(ranking_columns)
            .drop("sku_id"),
        )

    # An active pair with no events of a type has no row for it, and ranks after all positive scores.
    score_conditions = (
        f"{is_action(slot.action)} AND decay_{slot.days} > 0"
        for slot in get_action_windows(windows)
    )
    default_ranks = array(
        f"CAST({count_where(condition)} + 1 AS INT)" for condition in score_conditions
    )

    def repartition_by_key(df: DataFrame, key: str, source_df: DataFrame) -> DataFrame:
        return _repartition_for_ranking(
            df,
            key,
            source_df.filter(ranking_filter).select(ranking_columns),
            score_columns,
            hot_keys[key],
            num_partitions,
        )

    def join_details(df: DataFrame, key: str, source_df: DataFrame) -> DataFrame:
        aggs = {f"last_{RANK_COLUMN_BY_KEY[key]}": default_ranks} | is_needed_agg
        details_df = (
            aggregate(source_df, [key, "cutoff"], aggs)
            .filter("is_needed")
            .drop("is_needed")
        )
        if details:
            details_df = details_df.join(details[key], [key, "cutoff"], "left")
        return _with_details_struct(
            df, replicate_for_salts(details_df, key, hot_keys[key], num_partitions), key
        )

    df = _with_user_ranks(
        repartition_by_key(df, "user_id", activity), score_columns, hot_keys["user_id"]
    )
    # Drop rows that only served as input to the user ranking; they have no label or rank.
    df = df.filter("label IS NOT NULL OR rank_in_user IS NOT NULL")
    df = repartition_by_key(
        join_details(df, "user_id", activity), "sku_id", output_activity
    )
    df = _with_item_rank_rows(df, score_columns, hot_keys["sku_id"])

    measures_struct = (
        f"struct({', '.join(name for name in _PER_TYPE_COLUMNS if name in df.columns)})"
    )
    pair_aggs = {
        "brand": "min(brand)",
        "active_from": "min(active_from)",
        "label": "max(label)",
        "per_user_id": "any_value(per_user_id, true)",
        "rank_in_item": _collect_map("_slot", "rank_in_item", "_slot IS NOT NULL"),
    }
    map_aggs = {
        "rank_in_user": _collect_map(
            "action_type", "rank_in_user", "rank_in_user IS NOT NULL"
        ),
        "measures": _collect_map("action_type", measures_struct, "label IS NOT NULL"),
    }
    pairs = aggregate(
        df, ["sku_id", "_salt", "cutoff", "user_id"], pair_aggs | map_aggs
    )
    pairs = join_details(pairs.filter(output_filter), "sku_id", output_activity)

    pivot_columns = {
        f"{name}_of_{action}": f"{name}[{code}]"
        for name in map_aggs
        for action, code in ACTION_TYPES.items()
    }
    for action, code in ACTION_TYPES.items():
        action_slots = range(code * len(score_columns), (code + 1) * len(score_columns))
        pivot_columns[f"rank_in_item_of_{action}"] = array(
            f"rank_in_item[{n}]" for n in action_slots
        )
    base_columns = *PAIR_CUTOFF_KEYS, "brand", "active_from", "label"
    return pairs.selectExpr(
        *base_columns, "per_user_id.*", "per_sku_id.*", *to_select_exprs(pivot_columns)
    )


def _repartition_for_ranking(
    df: DataFrame,
    key: str,
    scores_df: DataFrame,
    score_columns: Sequence[str],
    hot_keys: Sequence[int],
    num_partitions: int,
) -> DataFrame:
    """Repartition by `key` for ranking, salting the hot keys.

    Ranks for `hot_keys` are precomputed from `scores_df` into `_apart`. They are unioned in as
    extra rows before the shuffle, so rows for other keys are not read or shuffled twice.
    """
    if hot_keys:
        partition_keys = [key, "cutoff", "action_type"]
        hot_key_ranks = with_distributed_ranks(
            scores_df.filter(is_in(key, hot_keys)),
            "_apart",
            partition_keys,
            score_columns,
        )
        df = _union_by_name(df, hot_key_ranks.drop(*score_columns))
    return repartition_with_salt(df, key, hot_keys, _OTHER_KEY[key], num_partitions)


def _with_user_ranks(
    df: DataFrame, score_columns: Sequence[str], hot_keys: Sequence[int]
) -> DataFrame:
    """Add the `rank_in_user` array to labelled rows. Expects `df` to be partitioned by user."""
    ranks_expr = window_ranks_expr(
        ["user_id", "cutoff", "action_type", "_salt"], score_columns
    )
    ranks_expr = (
        f"IF(label IS NULL OR {is_in('user_id', hot_keys)}, NULL, {ranks_expr})"
    )
    if hot_keys:
        ranks_expr = f"coalesce(_apart, {ranks_expr})"
    return df.selectExpr("*", f"{ranks_expr} AS rank_in_user").drop("_apart")


def _with_item_rank_rows(
    df: DataFrame, score_columns: Sequence[str], hot_keys: Sequence[int]
) -> DataFrame:
    """Add a narrow row per `rank_in_item` and `_slot`. Expects `df` to be partitioned by product.

    The input rows are wide, and sorting once per score would hold a copy of them for each sort.
    Unpivoting the scores lets a single sort rank them all. A score of 0 needs no row because it
    defaults to the last rank within its product.
    """
    partition_keys = ["sku_id", "_salt", "cutoff"]
    key_columns = [*partition_keys, "user_id", "action_type"]
    payload_columns = [
        name
        for name in df.columns
        if name not in (*key_columns, *score_columns, "_apart")
    ]
    score_cases = " ".join(
        f"WHEN {index} THEN {name}" for index, name in enumerate(score_columns)
    )
    columns = {
        name: f"IF(_score_no IS NULL, {name}, NULL)" for name in payload_columns
    } | {
        "_slot": f"action_type * {len(score_columns)} + _score_no",
        "_score": f"IF(label IS NULL OR {is_in('sku_id', hot_keys)}, NULL, CASE _score_no {score_cases} END)",
        "_apart": "_apart[_score_no]" if hot_keys else "INT(NULL)",
    }
    score_indices = array(["NULL", *map(literal, range(len(score_columns)))])
    needs_rank = "_score > 0 OR _apart IS NOT NULL OR (_score = 0 AND sku_id IS NULL)"
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(partition_keys)}, _slot ORDER BY _score DESC)"
    return (
        df.selectExpr("*", f"explode({score_indices}) AS _score_no")
        .selectExpr(*key_columns, *to_select_exprs(columns))
        .filter(f"_slot IS NULL OR {needs_rank}")
        .selectExpr("*", f"coalesce(_apart, {rank_expr}) AS rank_in_item")
    )


def _with_details_struct(df: DataFrame, details_df: DataFrame, key: str) -> DataFrame:
    """Join details per id and cutoff as a `per_<key>` struct. Both sides are partitioned by id."""
    aliased_keys = f"{key} AS _id", "_salt AS _share", "cutoff AS _cutoff"
    struct_fields = ", ".join(
        name for name in details_df.columns if name not in (key, "_salt", "cutoff")
    )
    # Compare cutoffs with datediff: as an equi-join key, cutoff would reshuffle both sides.
    join_condition = F.expr(
        f"{key} = _id AND _salt = _share AND datediff(cutoff, _cutoff) = 0"
    )
    # A partition has fewer ids than rows, so a hash join is cheaper than sorting its wide rows.
    details_df = details_df.selectExpr(
        *aliased_keys, f"struct({struct_fields}) AS per_{key}"
    ).hint("shuffle_hash")
    return df.join(details_df, join_condition, "left").drop(
        "_salt", "_id", "_share", "_cutoff"
    )


def _collect_map(key: str, value: str, condition: str) -> str:
    """Return a SQL aggregate that builds a key-value map from the rows matching `condition`."""
    return (
        f"map_from_entries(collect_list(IF({condition}, struct({key}, {value}), NULL)))"
    )


def _union_by_name(df: DataFrame, other_df: DataFrame) -> DataFrame:
    return df.unionByName(other_df, allowMissingColumns=True)


def activity_columns(windows: Sequence[int]) -> Columns:
    """Return expressions for the decayed sums, counts and ranks in `rank_pair_activity` output.

    A pair that is inactive in a window has rank 0.
    """
    columns = {
        f"decay_{a}": f"coalesce(measures_of_{a}.decay, 0D)" for a in ACTION_TYPES
    }
    for index, slot in enumerate(get_action_windows(windows)):
        window_index = windows.index(slot.days)
        columns[f"cnt_{slot}"] = (
            f"coalesce(measures_of_{slot.action}.cnt[{window_index}], 0L)"
        )
        for name in RANK_COLUMN_BY_KEY.values():
            rank_expr = f"coalesce({name}_of_{slot.action}[{window_index}], last_{name}[{index}])"
            columns[f"{name}_{slot}"] = (
                f"IF(active_from <= {slot.days}, {rank_expr}, 0)"
            )
    return columns


def compute_pair_ranks(
    actions: DataFrame, cutoff: date, windows: Sequence[int]
) -> DataFrame:
    """Compute ranks for every pair that is active in the longest window, in any category."""
    activity = aggregate_activity_by_type(
        actions.filter(HAS_CATEGORY_AND_BRAND), [cutoff], windows, span=max(windows)
    )
    rank_columns = {
        name: expr
        for name, expr in activity_columns(windows).items()
        if name.startswith("rank")
    }
    return rank_pair_activity(activity.drop("cnt", "decay"), windows).selectExpr(
        *PAIR_KEYS, *to_select_exprs(rank_columns)
    )


def compute_single_window_ranks(
    actions: DataFrame, cutoff: date, days: int, partition_key: str
) -> DataFrame:
    """Compute each active pair's six ranks within its user or product. With so few ranks, one
    row per pair is more efficient than one row per action type."""
    events = filter_user_events(actions, Period.before(cutoff, days)).filter(
        HAS_CATEGORY_AND_BRAND
    )
    events = events.selectExpr(
        *PAIR_KEYS, "action_type", f"{age_days(literal(cutoff))} AS age"
    )
    scores = {
        action: decayed_sum_from_counts(
            count_where(f"{is_action(action)} AND age = {age}")
            for age in range(days + 1)
        )
        for action in ACTION_TYPES
    }
    pairs = materialize(
        aggregate(events, PAIR_KEYS, {f"decay_{a}": s for a, s in scores.items()})
    )
    hot_keys = find_hot_keys(pairs, [partition_key])[partition_key]
    ranked = with_ranks(
        pairs,
        "ranks",
        [partition_key],
        [f"decay_{action}" for action in scores],
        hot_keys,
    )
    columns = {
        f"{RANK_COLUMN_BY_KEY[partition_key]}_{a}": f"ranks[{index}]"
        for index, a in enumerate(scores)
    }
    return ranked.selectExpr(*PAIR_KEYS, *to_select_exprs(columns))
