"""Evaluate saved model scores and a baseline against actual orders.

Scores are read from the CSV files in `scores_dir`, defaulting to the `model_scores` table in the
data directory.

F11 measures buyer prediction: a hit is an ordered pair whose user was predicted, regardless of
product. A user with two orders counts as two hits, so precision can exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number

from intentcast.config import (
    BLEND_SHORTLIST_SIZE,
    ENSEMBLE_SIZE,
    LABEL_DAYS,
    PAIR_KEYS,
    PAIR_CUTOFF,
    SAVED_CUTOFFS,
    SAVED_SCORING_CUTOFF,
    SHORTLIST_SIZE,
    TARGET_CATEGORY,
    WINDOW_DAYS,
)
from intentcast.features.events import (
    is_candidate,
    get_order_labels,
    get_order_labels_per_cutoff,
    filter_user_events,
    with_label,
)
from intentcast.functions.measures import IS_ORDER, IS_SIGNED_IN, trend_tenths
from intentcast.functions.periods import Period, daily_cutoffs, midnight
from intentcast.functions.sql import Columns, aggregate, count_where, safe_divide
from intentcast.models import blending, metrics
from intentcast.operators.cutoffs import aggregate_per_cutoff
from intentcast.operators.ranking import with_positions
from intentcast.operators.selection import (
    best_per_user,
    mark_picked,
    build_shortlist,
    top_k,
)
from intentcast.plans.ensembles import best_item_per_user
from intentcast.session import materialize
from intentcast.sources.score_files import read_scores
from intentcast.sources.shop import read_table


def f11_score(
    spark: SparkSession,
    data_dir: str,
    *,
    scored_at: date = SAVED_SCORING_CUTOFF,
    k: int = SHORTLIST_SIZE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compute precision, recall and F11 for each saved model."""
    actual_orders = _read_actual_orders(spark, data_dir, scored_at)
    selected_pairs = best_item_per_user(spark, data_dir, k=k, scores_dir=scores_dir)
    predictions = metrics.with_hits(selected_pairs, actual_orders)
    counts = aggregate(predictions, ["train_cutoff"], metrics.PREDICTION_AGGREGATES)
    counts = counts.withColumn("n_actual", metrics.row_count(actual_orders))
    return metrics.with_f11(counts, ["train_cutoff"])


def f11_resampled(
    spark: SparkSession,
    data_dir: str,
    *,
    train_cutoff: date = SAVED_CUTOFFS[-1],
    scored_at: date = SAVED_SCORING_CUTOFF,
    k: int = SHORTLIST_SIZE,
    samples: int = 10,
    seed: int = 0,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compute one model's F11 on random 50% samples of actual orders to assess its stability."""
    scores = blending.deduplicate_scores(
        read_scores(spark, data_dir, scores_dir), [train_cutoff]
    )
    actual_orders = _read_actual_orders(spark, data_dir, scored_at)
    return metrics.compute_resampled_f11(
        top_k(scores, "prob", k), actual_orders, samples, seed
    )


def f11_by_top_k(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = SAVED_CUTOFFS,
    scored_at: date = SAVED_SCORING_CUTOFF,
    step: int = 100,
    longest: int = 3000,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compute the sum ensemble's F11 at each shortlist size, for tuning `k`.

    A user's best pair ranks ahead of their other pairs, so the predictions for a smaller `k` are a
    prefix of those for the largest. A single selection therefore covers all sizes.
    """
    blend = blending.get_common_pair_scores(
        read_scores(spark, data_dir, scores_dir), cutoffs
    )
    top_pairs = top_k(
        blend.select(*PAIR_KEYS, "sum_prob"), "sum_prob", longest
    ).withColumn(
        "position", row_number().over(Window.orderBy(desc("sum_prob"), *PAIR_KEYS))
    )
    predictions = (
        best_per_user(top_pairs, "sum_prob")
        .selectExpr("*", f"explode(sequence({step}, {longest}, {step})) AS k")
        .filter("position <= k")
    )
    actual_orders = _read_actual_orders(spark, data_dir, scored_at)
    return metrics.compute_f11_per_setting(
        predictions, actual_orders, "k", range(step, longest + 1, step)
    )


def f11_by_min_votes(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = SAVED_CUTOFFS,
    scored_at: date = SAVED_SCORING_CUTOFF,
    k: int = SHORTLIST_SIZE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compute the voting ensemble's F11 at each vote threshold, for tuning `min_votes`."""
    pair_votes = blending.select_pairs_by_vote(
        read_scores(spark, data_dir, scores_dir), cutoffs, k, min_votes=1
    )
    pairs_by_threshold = pair_votes.selectExpr(
        "*", "explode(sequence(1, votes)) AS min_votes"
    )
    predictions = best_per_user(pairs_by_threshold, "sum_prob", per=["min_votes"])
    actual_orders = _read_actual_orders(spark, data_dir, scored_at)
    return metrics.compute_f11_per_setting(
        predictions, actual_orders, "min_votes", range(1, len(cutoffs) + 1)
    )


def product_pick_accuracy(
    spark: SparkSession,
    data_dir: str,
    *,
    scored_at: date = SAVED_SCORING_CUTOFF,
    k: int = SHORTLIST_SIZE,
    category: int = TARGET_CATEGORY,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compute each saved model's product-level accuracy, which F11 ignores.

    Of the `n_pred` predicted pairs, `buyer_hits` counts those whose user ordered in the category,
    and `pair_hits` those where the product also matches. `accuracy` is `pair_hits / buyer_hits`.
    """
    actions = read_table(spark, data_dir, "actions")
    actual_orders = get_order_labels(actions.filter(f"cate = {category}"), scored_at)
    selected_pairs = best_item_per_user(spark, data_dir, k=k, scores_dir=scores_dir)
    predictions = metrics.with_hits(selected_pairs, actual_orders)
    count_aggs = {
        "n_pred": "count(1)",
        "buyer_hits": count_where("hits > 0"),
        "pair_hits": "sum(label)",
    }
    hit_counts = aggregate(
        with_label(predictions, actual_orders), ["train_cutoff"], count_aggs
    )
    return hit_counts.withColumn(
        "accuracy", expr(safe_divide("pair_hits", "buyer_hits"))
    )


def missed_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = SAVED_CUTOFFS,
    scored_at: date = SAVED_SCORING_CUTOFF,
    k: int = BLEND_SHORTLIST_SIZE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Classify each actual order by the stage, if any, at which the sum ensemble drops it.

    `blend_rank` is the rank among pairs scored by every model. `outcome` is the first match of:
    `picked`, `not_users_best` (in the top `k`), `below_cut`, `unscored` (despite being a candidate),
    `other_category` (ordered outside the target), `seen_before` (before the window), `unseen`.
    """
    blend = blending.get_common_pair_scores(
        read_scores(spark, data_dir, scores_dir), cutoffs
    )
    ranked_pairs = with_positions(
        blend.select(*PAIR_KEYS, "sum_prob"), [], [desc("sum_prob"), *PAIR_KEYS]
    )
    ranked_pairs = materialize(
        ranked_pairs.selectExpr(*PAIR_KEYS, "sum_prob", "position + 1 AS blend_rank")
    )
    selected_pairs = best_per_user(
        ranked_pairs.filter(f"blend_rank <= {k}"), "sum_prob"
    )

    is_label_order = f"{IS_ORDER} AND {Period.after(scored_at, LABEL_DAYS).condition}"
    is_before_cutoff = f"action_time < {midnight(scored_at)}"
    events = read_table(spark, data_dir, "actions").filter(
        f"({is_label_order}) OR {is_before_cutoff}"
    )
    history_aggs = {
        "is_ordered": f"bool_or({is_label_order})",
        "in_category": f"bool_or({is_label_order} AND cate <=> {TARGET_CATEGORY})",
        "is_candidate": is_candidate(scored_at),
        "was_seen": f"bool_or({is_before_cutoff})",
    }
    orders = aggregate(events.filter(IS_SIGNED_IN), PAIR_KEYS, history_aggs).filter(
        "is_ordered"
    )
    outcome_conditions = {
        "picked": "picked",
        "not_users_best": f"blend_rank <= {k}",
        "below_cut": "blend_rank IS NOT NULL",
        "unscored": "is_candidate",
        "other_category": "NOT in_category",
        "seen_before": "was_seen",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{outcome}'"
        for outcome, condition in outcome_conditions.items()
    )
    flagged_orders = mark_picked(
        orders.join(ranked_pairs, list(PAIR_KEYS), "left"), selected_pairs, PAIR_KEYS
    )
    return flagged_orders.selectExpr(
        *PAIR_KEYS, "blend_rank", f"CASE {when_clauses} ELSE 'unseen' END AS outcome"
    )


def score_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    scored_at: date = SAVED_SCORING_CUTOFF,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compute log loss and exact ROC AUC for each saved model over all its scored pairs."""
    scores = blending.deduplicate_scores(read_scores(spark, data_dir, scores_dir))
    labelled_scores = with_label(
        scores, _read_actual_orders(spark, data_dir, scored_at)
    )
    return metrics.compute_loss_and_auc(labelled_scores, ["train_cutoff"])


def score_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    scored_at: date = SAVED_SCORING_CUTOFF,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compare each saved model's predicted probabilities with actual order rates in ten bins."""
    scores = blending.deduplicate_scores(read_scores(spark, data_dir, scores_dir))
    labelled_scores = with_label(
        scores, _read_actual_orders(spark, data_dir, scored_at)
    )
    return metrics.compute_calibration(labelled_scores, ["train_cutoff"])


def trend_baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    newest_cutoff: date = PAIR_CUTOFF,
    n_cutoffs: int = ENSEMBLE_SIZE,
    k: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Backtest the F11 of a baseline that ranks candidates by trend-weighted counts alone."""
    actions = read_table(spark, data_dir, "actions")
    cutoffs = daily_cutoffs(newest_cutoff, n_cutoffs)
    events = filter_user_events(
        actions, *(Period.before(cutoff, WINDOW_DAYS) for cutoff in cutoffs)
    )

    def build_aggs(cutoff: date) -> Columns:
        score_expr = trend_tenths(Period.before(cutoff, WINDOW_DAYS).condition)
        return {"score": score_expr, "candidate": is_candidate(cutoff)}

    scores = aggregate_per_cutoff(events, PAIR_KEYS, cutoffs, build_aggs).filter(
        "candidate"
    )
    predictions = build_shortlist(scores, "score", k, per=["cutoff"])
    return metrics.compute_f11_per_cutoff(
        predictions, get_order_labels_per_cutoff(actions, cutoffs), cutoffs
    )


def _read_actual_orders(
    spark: SparkSession, data_dir: str, scored_at: date
) -> DataFrame:
    return get_order_labels(read_table(spark, data_dir, "actions"), scored_at)
