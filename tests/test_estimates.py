"""Check that approximate results stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from intentcast.config import PAIR_KEYS
from intentcast.definitions import get_sql_definitions
from intentcast.operators.skew import BROADCAST_ROWS, HOT_KEY_ROWS
from intentcast.plans import estimates
from intentcast.session import session_settings
from tests.compare import run_sql, assert_matches_sql, assert_rows
from tests.shops import make_event, write_shop


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, samples, awkward_dir) -> str:
    """Return the edge-case dataset or, as sketches are exact on small data, the largest sample."""
    return str(samples / "sf0.1") if request.param == "large" else awkward_dir


def join_exact_values(approx_df, data_dir: str, sql: str, join_keys) -> pd.DataFrame:
    approx_pdf = approx_df.toPandas()
    exact_pdf = run_sql(data_dir, sql).df(date_as_object=True)
    joined_pdf = approx_pdf.merge(exact_pdf, on=list(join_keys), validate="1:1")
    assert len(joined_pdf) == len(approx_pdf) == len(exact_pdf) > 0
    return joined_pdf


def assert_within_tolerance(estimate: pd.Series, exact: pd.Series) -> None:
    assert ((estimate - exact).abs() <= np.maximum(0.05 * exact, exact > 0)).all()


def test_product_reach(spark, data_dir):
    sql = """
        SELECT
            sku_id, count(*) AS n_events, count(DISTINCT user_id) AS users,
            count(DISTINCT user_id) FILTER (action_type = 4) AS buyers
        FROM actions
        WHERE action_time >= '2016-02-01' AND action_time < '2016-04-16'
        GROUP BY sku_id
    """
    approx_df = estimates.approx_product_reach(spark, data_dir)
    joined_pdf = join_exact_values(approx_df, data_dir, sql, ["sku_id", "n_events"])
    assert_within_tolerance(joined_pdf.approx_users, joined_pdf.users)
    assert_within_tolerance(joined_pdf.approx_buyers, joined_pdf.buyers)


def test_candidate_volume(spark, data_dir):
    sql = """
        SELECT
            action_time::DATE + ahead::INT AS cutoff, cate, count(*) AS n_events,
            count(DISTINCT user_id) AS users, count(DISTINCT (user_id, sku_id)) AS pairs
        FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM actions)
        WHERE user_id IS NOT NULL AND cate IS NOT NULL AND brand IS NOT NULL
        GROUP BY ALL
    """
    approx_df = estimates.approx_candidate_volume(spark, data_dir)
    joined_pdf = join_exact_values(
        approx_df, data_dir, sql, ["cutoff", "cate", "n_events"]
    )
    assert_within_tolerance(joined_pdf.approx_users, joined_pdf.users)
    assert_within_tolerance(joined_pdf.approx_pairs, joined_pdf.pairs)


def test_feature_quantiles(spark, data_dir):
    decayed_pdf = run_sql(data_dir, get_sql_definitions()["pair_decayed_actions"]).df()
    pairs_pdf = decayed_pdf.groupby(list(PAIR_KEYS)).sum()
    quantiles_pdf = (
        estimates.approx_feature_quantiles(spark, data_dir)
        .toPandas()
        .sort_values("pct")
    )
    assert len(quantiles_pdf) == 6 * 99 and set(quantiles_pdf.n_pairs) == {
        len(pairs_pdf)
    }
    for feature, rows in quantiles_pdf.groupby("feature"):
        values = np.sort(pairs_pdf[feature])
        target_ranks = rows.pct * len(pairs_pdf) / 100
        tolerance = 0.001 * len(pairs_pdf) + 1
        assert rows.estimate.is_monotonic_increasing
        assert (
            np.searchsorted(values, rows.estimate - 1e-9) + 1
            <= target_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, rows.estimate + 1e-9) >= target_ranks - tolerance
        ).all()


def test_heavy_hitters(spark, data_dir):
    sql = """
        SELECT
            kind, key_id, count(*) AS approx_events, (SELECT count(*) FROM actions) AS total_events
        FROM (
            SELECT unnest(['sku', 'user']) AS kind, unnest([sku_id, user_id]) AS key_id FROM actions
        )
        WHERE key_id IS NOT NULL
        GROUP BY kind, key_id
        HAVING count(*) >= 0.005 * (SELECT count(*) FROM actions)
    """
    assert_matches_sql(estimates.approx_heavy_hitters(spark, data_dir), data_dir, sql)


def test_ranks_within_product_are_independent_of_other_products(spark, tmp_path):
    target_events = [
        make_event(n % 1500, 1, f"2016-04-{4 + n % 7:02} 08:00", 1) for n in range(4000)
    ]
    other_events = [
        make_event(user, sku, "2016-04-10 08:00", 1)
        for user in range(3000)
        for sku in (2, 3, 4)
    ]
    baseline_df = estimates.approx_rank_users_in_item(
        spark, write_shop(tmp_path / "a", actions=target_events)
    )
    force_skew_conf = {BROADCAST_ROWS[0]: "0", HOT_KEY_ROWS[0]: "10"}
    with session_settings(spark, force_skew_conf):
        combined_dir = write_shop(tmp_path / "b", actions=target_events + other_events)
        combined_df = estimates.approx_rank_users_in_item(spark, combined_dir)
    assert_rows(combined_df.where("sku_id = 1"), baseline_df.collect())


@pytest.mark.parametrize(
    "job", [estimates.approx_feature_quantiles, estimates.approx_heavy_hitters]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
