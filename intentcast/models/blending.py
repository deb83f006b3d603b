"""Ensemble the scores of models trained at different cutoffs.

Score DataFrames have the columns `train_cutoff`, `user_id`, `sku_id` and `prob`. Duplicate pairs
within a model are deduplicated by keeping the highest score.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from intentcast.config import PAIR_KEYS
from intentcast.functions.sql import aggregate, array, is_in, literal
from intentcast.models.metrics import log_loss
from intentcast.operators.selection import top_k

SUM_DECIMALS = 6
_LOSS_TOLERANCE = 1e-12
_MAX_NEWTON_ITERATIONS = 200


def prob_columns(cutoffs: Sequence[date]) -> list[str]:
    """Return the pivoted score column names, one per model."""
    return [f"prob_{model_no}" for model_no in range(1, len(cutoffs) + 1)]


def deduplicate_scores(
    scores: DataFrame, cutoffs: Sequence[date] | None = None
) -> DataFrame:
    """Keep the highest score per model and pair, optionally filtering to the given cutoffs."""
    if cutoffs is not None:
        scores = scores.filter(is_in("train_cutoff", cutoffs))
    return aggregate(scores, ["train_cutoff", *PAIR_KEYS], {"prob": "max(prob)"})


def pivot_scores(scores: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Pivot to one row per pair and one column per model, null if unscored. Supports streaming."""
    pivot_exprs = {
        name: f"max(IF(train_cutoff = {literal(cutoff)}, prob, NULL))"
        for name, cutoff in zip(prob_columns(cutoffs), cutoffs)
    }
    return aggregate(
        scores.filter(is_in("train_cutoff", cutoffs)), PAIR_KEYS, pivot_exprs
    )


def get_common_pair_scores(
    scores: DataFrame, cutoffs: Sequence[date], rounded: bool = True
) -> DataFrame:
    """Return the pivoted scores and their `sum_prob` for pairs scored by every model.

    Rounding prevents floating-point error from breaking ties between equal sums.
    """
    sum_expr = " + ".join(prob_columns(cutoffs))
    common_pairs = pivot_scores(scores, cutoffs).filter(f"({sum_expr}) IS NOT NULL")
    return common_pairs.withColumn(
        "sum_prob", expr(f"round({sum_expr}, {SUM_DECIMALS})" if rounded else sum_expr)
    )


def get_top_k_per_model(
    scores: DataFrame, cutoffs: Sequence[date] | None, k: int
) -> DataFrame:
    """Return the `k` highest-scoring pairs for each model."""
    return top_k(deduplicate_scores(scores, cutoffs), "prob", k, per=["train_cutoff"])


def select_pairs_by_vote(
    scores: DataFrame, cutoffs: Sequence[date], k: int, min_votes: int
) -> DataFrame:
    """Return pairs scored by every model and in the top `k` of at least `min_votes` models."""
    votes = aggregate(
        get_top_k_per_model(scores, cutoffs, k),
        PAIR_KEYS,
        {"votes": "CAST(count(1) AS INT)"},
    )
    # At most k pairs per model have a vote, so broadcast them and filter before the shuffle.
    qualified = broadcast(votes.filter(f"votes >= {min_votes}"))
    blended = get_common_pair_scores(
        scores.join(qualified, list(PAIR_KEYS), "left_semi"), cutoffs
    )
    return blended.join(qualified, list(PAIR_KEYS)).select(
        *PAIR_KEYS, "votes", "sum_prob"
    )


def fit_weights(labelled: DataFrame, columns: Sequence[str]) -> list[float]:
    """Fit a logistic regression and return the intercept followed by the column weights.

    A unit L2 penalty applies to all weights, including the intercept. Newton's method converges in
    about ten passes regardless of table size and handles these highly correlated columns, on which
    gradient methods converge slowly. A step that increases the loss is halved.
    """
    terms = ["1D", *columns]
    upper_idx = np.triu_indices(len(terms))

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the regularized loss and the Newton step at `weights` in a single pass."""
        margin = " + ".join(
            f"{literal(w)} * {term}" for w, term in zip(weights.tolist(), terms)
        )
        scored = labelled.selectExpr("*", f"{margin} AS z").selectExpr(
            "*", "1 / (1 + exp(-z)) AS p"
        )
        agg_exprs = {
            "loss": "sum(greatest(z, 0) + log1p(exp(-abs(z))) - label * z)",
            "slope": array(f"sum((p - label) * {term})" for term in terms),
            "curve": array(
                f"sum(p * (1 - p) * {terms[i]} * {terms[j]})"
                for i, j in zip(*upper_idx)
            ),
        }
        stats = aggregate(scored, [], agg_exprs).first()
        if stats.loss is None:
            return 0.0, -weights
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_idx] = hessian.T[upper_idx] = stats.curve
        step = -np.linalg.solve(hessian + np.eye(len(terms)), stats.slope + weights)
        return stats.loss + weights @ weights / 2, step

    weights = np.zeros(len(terms))
    loss, step = compute_loss_and_step(weights)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        if np.abs(step).max() < 1e-6:
            return (weights + step).tolist()
        next_loss, next_step = compute_loss_and_step(weights + step)
        if next_loss <= loss * (1 + 1e-10):
            weights, loss, step = weights + step, next_loss, next_step
        else:
            step = step / 2
    raise ArithmeticError("The blend weights did not converge")


def rank_by_forward_selection(
    labelled: DataFrame, columns: Sequence[str]
) -> list[tuple[str, float]]:
    """Greedily add columns to an averaged blend, returning each with the resulting log-loss.

    Each pass evaluates all remaining columns. Ties are broken by column order.
    """
    selected: dict[str, float] = {}
    while remaining := [column for column in columns if column not in selected]:
        mean_exprs = {
            c: f"({' + '.join([*selected, c])}) / {len(selected) + 1}"
            for c in remaining
        }
        loss_exprs = {
            column: f"avg({log_loss(mean)})" for column, mean in mean_exprs.items()
        }
        losses = aggregate(labelled, [], loss_exprs).first()
        if losses[0] is None:
            break
        best = next(
            column
            for column in remaining
            if losses[column] <= min(losses) + _LOSS_TOLERANCE
        )
        selected[best] = losses[best]
    return list(selected.items())
