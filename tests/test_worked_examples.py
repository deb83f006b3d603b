"""Check job outputs against hand-computed values on a synthetic dataset of eleven events."""

from __future__ import annotations

from datetime import date, datetime
from math import exp, log

import pytest
from pyspark.sql import DataFrame

from intentcast.cli import get_jobs
from intentcast.config import SAVED_CUTOFFS
from tests.compare import assert_rows
from tests.shops import tiny_shop, write_shop

FIRST_MODEL, *OTHER_MODELS = SAVED_CUTOFFS


def april(day: int) -> date:
    return date(2016, 4, day)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = write_shop(tmp_path_factory.mktemp("tiny"), **tiny_shop())
    return lambda job, **options: get_jobs()[job](spark, data_dir, **options)


def collect_active_flags(df: DataFrame) -> dict[int, list[str]]:
    return {
        row[0]: [name for name in df.columns[1:] if row[name]] for row in df.collect()
    }


def test_deduplicates_events_across_log_months(run):
    events_df = run("dedup_actions")
    assert events_df.count() == 10
    duplicates_df = events_df.filter("copies > 1").select(
        "user_id", "copies", "first_log_date"
    )
    assert_rows(duplicates_df, [(1, 2, april(8))])


def test_reports_conflict_for_product_with_two_brands(run):
    conflict_time = datetime(2016, 4, 8, 20)
    assert_rows(
        run("sku_attribute_conflicts"),
        [
            (10, 8, 1, 7, datetime(2016, 4, 5, 12), datetime(2016, 4, 14), True),
            (10, 8, 2, 1, conflict_time, conflict_time, False),
        ],
    )


def test_late_arrival_rate_by_action_type(run):
    impact_df = run("late_arrival_impact").filter(
        "cutoff = '2016-04-09' AND action_type < 3"
    )
    assert_rows(impact_df, [(april(9), 1, 4, 1, 0.25), (april(9), 2, 1, 0, 0.0)])


def test_abnormal_users_ignores_order_at_exclusive_window_end(run):
    abnormal_df = run("abnormal_users", min_events=1, end=april(14))
    assert_rows(abnormal_df, [(2, 1, 0, 1, 1, 1, True), (3, 1, 0, 1, 1, 1, True)])


def test_user_profiles_as_of_cutoff(run):
    assert collect_active_flags(run("user_profile_asof")) == {
        1: ["age_3", "sex_0", "user_lv_cd_5", "reg_time_1"],
        2: ["age_m1", "reg_time_0"],
    }


def test_comment_profile_uses_latest_value_per_field(run):
    expected_latest = [(10, 0, 0.5, 0, 0, 0, 1, 0), (11, None, None, 0, 0, 0, 0, 0)]
    assert_rows(run("comment_profile"), expected_latest)
    expected_asof = [
        (april(10), 10, 1, 0.5, 0, 0, 1, 0, 0),
        (april(11), 10, 1, 0.5, 0, 0, 0, 1, 0),
    ]
    assert_rows(run("comment_profile_asof", n_cutoffs=2), expected_asof)
    expected_leakage = [
        ("comment_num", 2, 0, 0.0),
        ("has_bad", 2, 1, 0.5),
        ("bad_rate", 2, 0, 0.0),
    ]
    assert_rows(run("review_leakage", n_cutoffs=1).drop("cutoff"), expected_leakage)


def test_user_counts_include_window_start_duplicates_and_unknown_types(run):
    assert_rows(
        run("user_action_counts"),
        [
            (1, 3, 1, 0, 0, 0, 0, 4, 2),
            (2, 0, 0, 0, 0, 0, 0, 1, 1),
            (3, 1, 0, 0, 0, 0, 0, 1, 1),
        ],
    )
    browse_columns = (f"cnt_browse_{days}d" for days in (1, 3, 4, 6, 7))
    assert_rows(
        run("user_trailing_counts").select("user_id", "cnt_cart_1d", *browse_columns),
        [(1, 1, 2, 2, 2, 2, 3), (2, 0, 0, 0, 0, 0, 0), (3, 0, 0, 0, 1, 1, 1)],
    )


def test_decay_treats_midnight_event_as_one_day_older(run):
    assert_rows(
        run("user_decayed_actions").select("user_id", "decay_browse", "decay_cart"),
        [(1, 2 + exp(-7), exp(-1)), (2, 0.0, 0.0), (3, exp(-3), 0.0)],
    )


def test_conversion_ratios(run):
    expected_user = (1, 0.5, 2.0, 0.0, 1.0, 1.0, -0.51, 0.41, 1.1, 1.1, -0.69)
    assert_rows(run("user_conversion_ratios").filter("user_id = 1"), [expected_user])
    expected_product = (10, 1 / 3, 1.0, 1.0, 1.0, 1.0, -0.69, 0.0, 0.69, 0.69, 0.0)
    assert_rows(
        run("product_conversion_ratios").filter("sku_id = 10"), [expected_product]
    )


def test_product_reach_counts_distinct_signed_in_users(run):
    assert_rows(run("product_reach"), [(10, 1, 1, 2, 2, 2, 3, 3), (11, *[1] * 7)])


def test_ranking_includes_zero_scores_and_excludes_inactive_pairs(run):
    user_1_ranks = [(1, 10, 2, 1, 1, 1, 1, 1), (1, 11, 1, 2, 1, 2, 1, 1)]
    assert_rows(
        run("rank_items_in_user"), [*user_1_ranks, (2, 10, *[1] * 6), (3, 10, *[1] * 6)]
    )
    ranks_in_item = [0] * 12 + [2, 2, 1, 2, 1, 1] * 3 + [3, 2, 1, 2, 1, 1] * 2
    ranks_df = run("pair_trailing_ranks").filter("user_id = 2")
    assert_rows(ranks_df, [(2, 10, [0] * 12 + [1] * 30, ranks_in_item)])


def test_order_rates_by_recency_and_by_profile(run):
    no_order_rows = [
        (kind, age, 1, 0, 0.0)
        for kind, age in [(1, 0), (1, 2), (2, 3), (4, 0), (4, 21)]
    ]
    assert_rows(run("order_rate_by_recency"), [*no_order_rows, (1, 5, 1, 1, 1.0)])
    by_sex_df = run("buyer_rate_by_profile").filter("field = 'sex'")
    assert_rows(by_sex_df, [("sex", 0, 1, 1, 1.0), ("sex", None, 2, 0, 0.0)])


def test_best_item_per_user_includes_ties(run):
    picks = [(FIRST_MODEL, 1, 10, 0.9), (FIRST_MODEL, 1, 11, 0.9)]
    picks += [
        (model, *pick)
        for model in OTHER_MODELS
        for pick in [(1, 10, 0.9), (2, 10, 0.6)]
    ]
    assert_rows(run("best_item_per_user", k=2), picks)
    accuracy = [
        (FIRST_MODEL, 2, 2, 1, 0.5),
        *((model, 2, 1, 1, 1.0) for model in OTHER_MODELS),
    ]
    assert_rows(run("product_pick_accuracy", k=2), accuracy)


def test_only_unanimous_vote_excludes_false_positive_user(run):
    expected = [*((votes, 2, 3 / 5.5) for votes in range(1, 7)), (7, 1, 1.0)]
    assert_rows(
        run("f11_by_min_votes", k=2).select("min_votes", "n_pred", "f11"), expected
    )


def test_log_loss_auc_and_calibration_for_single_model(run):
    model_filter = f"train_cutoff = '{FIRST_MODEL}'"
    expected_metrics = (FIRST_MODEL, 4, 1, -log(0.9 * 0.1 * 0.4) / 4, 2.5 / 3)
    assert_rows(run("score_quality").filter(model_filter), [expected_metrics])
    other_deciles = [
        (decile, 1, 0, prob, 0.0, 1.0)
        for decile, prob in [(3, 0.9), (6, 0.6), (8, 0.0)]
    ]
    deciles_df = run("score_calibration").filter(model_filter).drop("train_cutoff")
    assert_rows(deciles_df, [(1, 1, 1, 0.9, 1.0, 1.0), *other_deciles])


def test_missed_orders_reports_stage_where_ensemble_drops_order(run):
    outcomes_df = run("missed_orders", scored_at=april(10), k=2)
    assert_rows(outcomes_df, [(1, 10, 1, "picked"), (3, 10, 4, "below_cut")])
