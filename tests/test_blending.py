"""Brute-force checks for the saved-score jobs that cannot be expressed in SQL."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest

from intentcast.config import SAVED_CUTOFFS
from intentcast.definitions import get_sql_definitions
from intentcast.plans import ensembles, evaluation
from tests.compare import run_sql, assert_rows
from tests.shops import write_shop

ORDERS_SQL = """
    SELECT DISTINCT user_id, sku_id, 1 AS label
    FROM actions
    WHERE user_id IS NOT NULL AND action_type = 4
        AND action_time >= '2016-04-09' AND action_time < '2016-04-14'
"""


def load_labelled_scores(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    aligned_sql = get_sql_definitions()["align_model_scores"]
    scores_pdf = run_sql(
        data_dir,
        f"FROM ({aligned_sql}) LEFT JOIN ({ORDERS_SQL}) USING (user_id, sku_id)",
    ).df()
    return (
        scores_pdf.filter(regex=r"prob_\d").to_numpy(float),
        pd.notna(scores_pdf.label).to_numpy(),
    )


@pytest.fixture(scope="module")
def one_class_dir(tmp_path_factory) -> str:
    """Write a dataset with seven identical models and no positive labels."""
    scores = [
        (cutoff, user, 1, user / 10) for cutoff in SAVED_CUTOFFS for user in range(10)
    ]
    return write_shop(tmp_path_factory.mktemp("one_class"), model_scores=scores)


@pytest.mark.parametrize("shop", ["sample_dir", "one_class_dir", "empty_dir"])
def test_blend_weights_converge_to_zero_gradient(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    weights_pdf = ensembles.blend_weights_fit(spark, data_dir).toPandas()
    assert weights_pdf.term.tolist() == ["intercept", *map(str, SAVED_CUTOFFS)]

    probs, labels = load_labelled_scores(data_dir)
    design_matrix = np.c_[np.ones(len(probs)), probs]
    weights = weights_pdf.weight.to_numpy()
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
        + weights
    )
    assert np.abs(gradient).max() < 1e-7


@pytest.mark.parametrize(
    "shop", ["sample_dir", "awkward_dir", "one_class_dir", "empty_dir"]
)
def test_greedy_selection_adds_best_model_at_each_step(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    probs, labels = load_labelled_scores(data_dir)

    def log_loss(models: list[int]) -> float:
        mean_prob = probs[:, models].mean(axis=1)
        return -np.log(
            np.maximum(np.where(labels, mean_prob, 1 - mean_prob), 1e-15)
        ).mean()

    selected, expected = [], []
    while len(probs) and (
        remaining := [model for model in range(7) if model not in selected]
    ):
        selected.append(
            min(remaining, key=lambda model: round(log_loss([*selected, model]), 12))
        )
        expected.append(
            (len(selected), SAVED_CUTOFFS[selected[-1]], log_loss(selected))
        )
    assert_rows(ensembles.greedy_model_selection(spark, data_dir), expected)


@pytest.mark.parametrize("shop", ["sample_dir", "awkward_dir", "empty_dir"])
def test_resampled_f11_uses_unbiased_exact_half_samples(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    n_pred, n_orders, full_hits = run_sql(
        data_dir,
        f"""
        WITH top AS (
            SELECT user_id FROM model_scores WHERE train_cutoff = '2016-04-04'
            GROUP BY user_id, sku_id ORDER BY max(prob) DESC, user_id, sku_id LIMIT 1500
        )
        SELECT
            (SELECT count(DISTINCT user_id) FROM top),
            count(*),
            count(*) FILTER (user_id IN (FROM top))
        FROM ({ORDERS_SQL})
        """,
    ).fetchone()
    result_pdf = evaluation.f11_resampled(spark, data_dir).toPandas()
    assert sorted(result_pdf.sample_no) == list(range(10))
    assert set(zip(result_pdf.n_pred, result_pdf.n_actual, result_pdf.full_hits)) == {
        (n_pred, (n_orders + 1) // 2, full_hits)
    }
    assert ((result_pdf.hits - full_hits / 2).abs() <= 3 * full_hits**0.5 + 1).all()


def test_blends_external_csv_score_files(spark, empty_dir, tmp_path):
    files = {
        "scores_2016-04-10.csv": "9007199254740993.0,5,0.25\n2.0,5,1e-05\n3.0,5,0.9\n",
        "scores_2016-04-11.csv": "9007199254740993.0,5,0.5\n2.0,5,0.5\n",
        "scores_2016-03-01.csv": "2.0,5,1\n",
        "notes.csv": "not,a,score\n",
    }
    for name, lines in files.items():
        (tmp_path / name).write_text(f"user_id,sku_id,prob\n{lines}")
    cutoffs = [date(2016, 4, 10), date(2016, 4, 11)]
    blended_df = ensembles.ensemble_sum(
        spark, empty_dir, cutoffs=cutoffs, scores_dir=str(tmp_path)
    )
    assert_rows(blended_df, [(9007199254740993, 5, 0.75), (2, 5, 0.50001)])
