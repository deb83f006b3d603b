"""Sparse logistic regression for a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# L1 and L2 regularisation strengths, relative to the summed log-loss.
_LASSO, _RIDGE = 0.02, 0.0001
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `n_rows` rows, stored in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, blocks: Sequence[SparseRows]) -> SparseRows:
        """Stack matrices vertically."""
        row_offsets = np.cumsum([0, *(block.n_rows for block in blocks)]).tolist()
        return cls(
            row_offsets[-1],
            np.concatenate(
                [block.rows + offset for block, offset in zip(blocks, row_offsets)]
            ),
            np.concatenate([block.columns for block in blocks]),
            np.concatenate([block.values for block in blocks]),
        )

    def renumbered(self, column_map: np.ndarray) -> SparseRows:
        """Return a copy with columns reindexed by `column_map`, dropping those mapped to -1."""
        entries = np.flatnonzero(column_map[self.columns] >= 0)
        columns = column_map[self.columns[entries]]
        return SparseRows(
            self.n_rows, self.rows[entries], columns, self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product, given one weight per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def column_sums(self, weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weighted column sums, given one weight per row."""
        return np.bincount(self.columns, self.values * weights[self.rows], n_columns)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    blocks: Sequence[SparseRows],
    n_columns: int,
    dense: np.ndarray,
    max_features: int,
    target: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression on the rows whose `target` is 0 or 1.

    Rows with a NaN target are excluded from both feature selection and training. `blocks` holds the
    sparse features in row blocks. Returns one weight array (sparse features, dense features, then
    the intercept) and the predicted probability for every row.
    """
    weights = np.zeros(n_columns + dense.shape[1] + 1)
    if not (target == 1).any():
        weights[-1] = -np.inf
        return weights, np.zeros(len(target))

    selected = _select_top_features(blocks, n_columns, target, max_features)
    column_map = np.full(n_columns, -1, np.int32)
    column_map[selected] = np.arange(len(selected))
    sparse = SparseRows.stacked([block.renumbered(column_map) for block in blocks])
    dense = np.column_stack([dense, np.ones(len(target))])
    dense_rows, dense_columns = np.nonzero(dense)
    matrix = SparseRows(
        len(target),
        np.concatenate([sparse.rows, dense_rows]),
        np.concatenate([sparse.columns, dense_columns + len(selected)]),
        np.concatenate([sparse.values, dense[dense_rows, dense_columns]]),
    )
    fitted_weights = _run_gradient_descent(
        matrix, len(selected) + dense.shape[1], target
    )
    weights[selected], weights[n_columns:] = np.split(fitted_weights, [len(selected)])
    return weights, sigmoid(matrix.times(fitted_weights))


def _select_top_features(
    blocks: Sequence[SparseRows], n_columns: int, target: np.ndarray, max_features: int
) -> np.ndarray:
    """Return the columns whose presence is most associated with the positive class, by z-score."""
    negative_counts, positive_counts = counts = np.zeros((2, n_columns), np.int64)
    block_ends = np.cumsum([block.n_rows for block in blocks])
    for block, labels in zip(blocks, np.split(target, block_ends)):
        for label in (0, 1):
            np.add.at(counts[label], block.columns[(labels == label)[block.rows]], 1)
    total_counts = positive_counts + negative_counts
    z_scores = (positive_counts - total_counts * np.nanmean(target)) / np.sqrt(
        total_counts + 1
    )
    top_features = np.argsort(-z_scores, kind="stable")[:max_features]
    return top_features[z_scores[top_features] > 0]


def _run_gradient_descent(
    matrix: SparseRows, n_columns: int, target: np.ndarray
) -> np.ndarray:
    """Run accelerated proximal gradient descent. The intercept (last column) is not penalised."""
    is_labelled = ~np.isnan(target)
    is_penalised = np.arange(n_columns) < n_columns - 1
    # Features are non-negative, so the Hessian bound's row sums give a safe step size per weight.
    curvature = (
        matrix.column_sums(is_labelled * matrix.times(np.ones(n_columns)), n_columns)
        / 4
    )
    step_sizes = 1 / (curvature + _RIDGE)
    weights = lookahead = np.zeros(n_columns)
    for iteration in range(_MAX_ITERATIONS):
        errors = np.where(is_labelled, sigmoid(matrix.times(lookahead)) - target, 0)
        updated = lookahead - step_sizes * (
            matrix.column_sums(errors, n_columns) + _RIDGE * is_penalised * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_sizes * _LASSO * is_penalised, 0
        )
        weights, lookahead = thresholded, thresholded + (
            thresholded - weights
        ) * iteration / (iteration + 3)
    return weights
