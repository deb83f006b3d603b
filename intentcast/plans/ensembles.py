"""Ensemble saved model scores.

Scores are read from the CSV files in `scores_dir`, defaulting to the `model_scores` table in the
data directory. `cutoffs` selects models by training cutoff; other files, such as those from an
older run, are ignored. `scored_at` is the scoring cutoff the predictions were made for.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from intentcast.config import (
    BLEND_SHORTLIST_SIZE,
    MIN_VOTES,
    PAIR_KEYS,
    SAVED_CUTOFFS,
    SAVED_SCORING_CUTOFF,
    SHORTLIST_SIZE,
)
from intentcast.features.events import get_order_labels, with_label
from intentcast.functions.sql import (
    Columns,
    aggregate,
    correlation,
    count_where,
    is_in,
    literal,
    create_literal_table,
    explode_rows,
)
from intentcast.models import blending
from intentcast.operators.selection import best_per_user, build_shortlist
from intentcast.session import materialize, resolve_work_folder
from intentcast.sources.score_files import read_scores, open_score_table
from intentcast.sources.shop import read_table


def best_item_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = SHORTLIST_SIZE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Return the highest-scoring pair per user from each model's top `k` pairs."""
    top_pairs = blending.get_top_k_per_model(
        read_scores(spark, data_dir, scores_dir), None, k
    )
    return best_per_user(top_pairs, "prob", per=["train_cutoff"])


def align_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = SAVED_CUTOFFS,
    scores_dir: str | None = None,
) -> DataFrame:
    """Pivot scores to one column per model, plus their sum, for pairs scored by every model."""
    return blending.get_common_pair_scores(
        read_scores(spark, data_dir, scores_dir), cutoffs
    )


def ensemble_sum(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = SAVED_CUTOFFS,
    k: int = BLEND_SHORTLIST_SIZE,
    scores_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Sum the model scores and return each user's best pair among the top `k` common pairs.

    If `scores_dir` is not set, the scores in the data directory are first exported as score files
    to the work directory.
    """
    scores = read_scores(spark, data_dir, scores_dir)
    if scores_dir is None:
        score_table = open_score_table(
            spark, f"{resolve_work_folder(spark, work_dir)}/score_files"
        )
        score_table.write(scores.filter(is_in("train_cutoff", cutoffs)), dates=cutoffs)
        scores = score_table.read(cutoffs)
    blend = blending.get_common_pair_scores(scores, cutoffs)
    return build_shortlist(blend.select(*PAIR_KEYS, "sum_prob"), "sum_prob", k)


def ensemble_vote(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = SAVED_CUTOFFS,
    k: int = SHORTLIST_SIZE,
    min_votes: int = MIN_VOTES,
    scores_dir: str | None = None,
) -> DataFrame:
    """Return each user's best pair by summed score among those with enough top-`k` votes."""
    scores = read_scores(spark, data_dir, scores_dir)
    return best_per_user(
        blending.select_pairs_by_vote(scores, cutoffs, k, min_votes), "sum_prob"
    )


def model_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = SAVED_CUTOFFS,
    k: int = SHORTLIST_SIZE,
    scores_dir: str | None = None,
) -> DataFrame:
    """Compute the pairwise score correlation and top-`k` overlap between models."""
    cutoffs = sorted(set(cutoffs))
    if len(cutoffs) < 2:
        raise ValueError("at least two cutoffs are needed")
    scores = read_scores(spark, data_dir, scores_dir)
    cutoff_by_column = dict(zip(blending.prob_columns(cutoffs), cutoffs))
    key_columns = ["cutoff_a", "cutoff_b"]
    model_pairs_expr = explode_rows(
        {
            "cutoff_a": literal(cutoff_by_column[a]),
            "cutoff_b": literal(cutoff_by_column[b]),
            "a": a,
            "b": b,
        }
        for a, b in combinations(cutoff_by_column, 2)
    )

    def compare_models(model_scores: DataFrame, agg_exprs: Columns) -> DataFrame:
        return aggregate(
            blending.pivot_scores(model_scores, cutoffs).selectExpr(model_pairs_expr),
            key_columns,
            agg_exprs,
        )

    overlap_expr = count_where("a IS NOT NULL AND b IS NOT NULL")
    overall_aggs = {
        "have_rows": "count(a) > 0 AND count(b) > 0",
        "n_shared": overlap_expr,
        "correlation": correlation("IF(b IS NULL, NULL, a)", "IF(a IS NULL, NULL, b)"),
    }
    top_overlap = compare_models(
        blending.get_top_k_per_model(scores, cutoffs, k), {"top_overlap": overlap_expr}
    )
    return (
        compare_models(scores, overall_aggs)
        .filter("have_rows")
        .drop("have_rows")
        .join(top_overlap, key_columns)
    )


def blend_weights_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = SAVED_CUTOFFS,
    scored_at: date = SAVED_SCORING_CUTOFF,
    scores_dir: str | None = None,
) -> DataFrame:
    """Fit per-model blend weights using ridge logistic regression on actual orders."""
    common_scores = align_model_scores(
        spark, data_dir, cutoffs=cutoffs, scores_dir=scores_dir
    )
    labelled_scores = _prepare_labelled_scores(common_scores, data_dir, scored_at)
    weights = blending.fit_weights(labelled_scores, blending.prob_columns(cutoffs))
    terms = ["intercept", *map(str, cutoffs)]
    return create_literal_table(
        spark, ({"term": t, "weight": w} for t, w in zip(terms, weights))
    )


def greedy_model_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = SAVED_CUTOFFS,
    scored_at: date = SAVED_SCORING_CUTOFF,
    scores_dir: str | None = None,
) -> DataFrame:
    """Rank models by greedy forward selection to help choose the ensemble size."""
    cutoffs = sorted(set(cutoffs))
    cutoff_by_column = dict(zip(blending.prob_columns(cutoffs), cutoffs))
    common_scores = align_model_scores(
        spark, data_dir, cutoffs=cutoffs, scores_dir=scores_dir
    )
    labelled_scores = _prepare_labelled_scores(common_scores, data_dir, scored_at)
    steps = [
        {"step_no": step_no, "train_cutoff": cutoff_by_column[column], "log_loss": loss}
        for step_no, (column, loss) in enumerate(
            blending.rank_by_forward_selection(labelled_scores, list(cutoff_by_column)),
            1,
        )
    ]
    if not steps:
        return spark.createDataFrame(
            [], "step_no int, train_cutoff date, log_loss double"
        )
    return create_literal_table(spark, steps)


def _prepare_labelled_scores(
    common_scores: DataFrame, data_dir: str, scored_at: date
) -> DataFrame:
    """Join order labels to the common pairs' scores and materialize them for repeated scans."""
    actual_orders = get_order_labels(
        read_table(common_scores.sparkSession, data_dir, "actions"), scored_at
    )
    return materialize(
        with_label(common_scores, actual_orders).drop(*PAIR_KEYS, "sum_prob")
    )
