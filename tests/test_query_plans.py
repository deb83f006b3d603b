"""Test physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from intentcast.config import PAIR_KEYS, PAIR_CUTOFF, PairSettings
from intentcast.features.pair_table import build_pair_table
from intentcast.features.user_table import aggregate_user_counts, build_user_table
from intentcast.functions.periods import daily_cutoffs
from intentcast.operators.selection import top_k
from intentcast.operators.skew import BROADCAST_ROWS
from intentcast.plans import (
    activity,
    ensembles,
    estimates,
    evaluation,
    feature_studies,
    quality,
)
from intentcast.session import session_settings
from intentcast.sources.shop import ShopTables, read_table


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Return a function that captures a DataFrame's physical plan.

    Its output starts with the plans of any DataFrames checkpointed since the previous call.
    """
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return original_checkpoint(df)

    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    return capture_plan


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_trailing_counts_push_down_filter_prune_columns_and_shuffle_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(activity.pair_trailing_counts(spark, sample_dir))
    assert "GreaterThanOrEqual(action_time,2016-04-04" in plan
    assert (
        "struct<user_id:bigint,sku_id:bigint,action_time:timestamp_ntz,action_type:int>"
        in plan
    )
    assert steps(plan, "Exchange") == 1


def test_window_filter_prunes_date_partitions(spark, awkward_dir, tmp_path, plan_of):
    actions_df = read_table(spark, awkward_dir, "actions").filter(
        "action_time >= '2016-04-01'"
    )
    dated_df = actions_df.selectExpr("*", "date(action_time) AS event_date")
    dated_df.write.parquet(f"{tmp_path}/actions.parquet", partitionBy="event_date")
    plan = plan_of(activity.product_popularity(spark, str(tmp_path)))
    assert re.search(r"PartitionFilters: .*>= 2016-04-04.*< 2016-04-11", plan)


def test_user_table_shuffles_each_input_once(spark, sample_dir, plan_of):
    shop = ShopTables.read(spark, sample_dir)
    plan = plan_of(
        build_user_table(shop.actions, shop.users, PAIR_CUTOFF, labelled=True)
    )
    assert steps(plan, "Exchange") == steps(plan, "Scan parquet")


def test_user_table_labels_add_no_extra_scan(spark, awkward_dir, plan_of):
    shop = ShopTables.read(spark, awkward_dir)
    scoring_plan, training_plan = (
        plan_of(
            build_user_table(shop.actions, shop.users, PAIR_CUTOFF, labelled=labelled)
        )
        for labelled in (False, True)
    )
    assert steps(training_plan, "Scan parquet") == steps(scoring_plan, "Scan parquet")


def test_user_aggregation_state_has_one_value_per_type_and_day(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        aggregate_user_counts(read_table(spark, awkward_dir, "actions"), PAIR_CUTOFF)
    )
    n_daily_aggs = 6 * 7
    n_history_aggs = 6
    n_weekly_aggs = 1
    assert set(re.findall(r"Functions \[(\d+)\]", plan)) == {
        str(n_daily_aggs + n_history_aggs + n_weekly_aggs)
    }


def test_daily_cutoffs_share_scans_and_aggregate_before_explode(
    spark, awkward_dir, plan_of
):
    shop = ShopTables.read(spark, awkward_dir)
    single_plan, daily_plan = (
        plan_of(build_pair_table(shop, daily_cutoffs(PAIR_CUTOFF, n))) for n in (1, 7)
    )
    assert steps(daily_plan, "Scan parquet") == steps(single_plan, "Scan parquet")
    # The extra shuffle pre-aggregates events by day before they are exploded across cutoffs.
    assert steps(daily_plan, "Exchange") == steps(single_plan, "Exchange") + 1
    assert (
        re.search(r"^\(\d+\) (Exchange|Generate)", daily_plan, re.MULTILINE)[1]
        == "Exchange"
    )
    assert "GreaterThanOrEqual(action_time,2016-03-29" in daily_plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", daily_plan)


def test_weekly_cutoffs_add_no_extra_shuffle(spark, awkward_dir, plan_of):
    shop = ShopTables.read(spark, awkward_dir)
    weekly_cutoffs = [
        PAIR_CUTOFF - timedelta(days_back) for days_back in (19, 14, 12, 7, 5, 0)
    ]
    single_plan, weekly_plan = (
        plan_of(build_pair_table(shop, cutoffs))
        for cutoffs in ([PAIR_CUTOFF], weekly_cutoffs)
    )
    assert steps(weekly_plan, "Exchange") == steps(single_plan, "Exchange")


def test_rows_per_cutoff_are_shuffled_once_by_user_and_once_by_product(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        build_pair_table(
            ShopTables.read(spark, awkward_dir), daily_cutoffs(PAIR_CUTOFF, 7)
        )
    )
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert (
        sum(
            all(f"{key}#" in columns for key in (*PAIR_KEYS, "cutoff"))
            for columns in shuffle_inputs
        )
        == 2
    )


def test_rows_with_user_features_are_ranked_in_one_window(spark, awkward_dir, plan_of):
    settings = PairSettings(window_days=31)
    plan = plan_of(
        build_pair_table(ShopTables.read(spark, awkward_dir), [PAIR_CUTOFF], settings)
    )
    assert (
        len(re.findall(r"^\(\d+\) Window\nInput .*per_user_id#", plan, re.MULTILINE))
        == 1
    )


def test_salted_lookups_use_shuffled_hash_joins(spark, awkward_dir, plan_of):
    plan = plan_of(build_pair_table(ShopTables.read(spark, awkward_dir), [PAIR_CUTOFF]))
    joins = re.findall(r"^\(\d+\) (\w+Join).*\nLeft keys .*_salt#", plan, re.MULTILINE)
    assert joins == ["ShuffledHashJoin"] * 2


def test_pair_table_avoids_range_partitioning_and_timestamp_casts(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        build_pair_table(
            ShopTables.read(spark, awkward_dir), [PAIR_CUTOFF], labelled=True
        )
    )
    assert "rangepartitioning" not in plan
    assert "cast(action_time" not in plan


def test_no_broadcast_above_row_limit(spark, awkward_dir, plan_of):
    with session_settings(spark, {BROADCAST_ROWS[0]: "0"}):
        assert "Broadcast" not in plan_of(
            build_pair_table(ShopTables.read(spark, awkward_dir), [PAIR_CUTOFF])
        )


def test_item_ranks_use_one_scan_two_shuffles_and_no_join(spark, sample_dir, plan_of):
    plan = plan_of(activity.rank_items_in_user(spark, sample_dir))
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (1, 2)
    assert "Join" not in plan


def test_shortlist_applies_partial_top_k_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(ensembles.best_item_per_user(spark, sample_dir, k=1500))
    assert "row_number(), 1500, Partial" in plan


def test_top_k_merges_in_stages_with_many_shuffle_partitions(spark, plan_of):
    ids_df = spark.range(3000, numPartitions=100)
    scores_df = ids_df.selectExpr("id AS user_id", "0 AS sku_id", "id % 2 AS model")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "130"}):
        top_df = top_k(scores_df, "user_id", 1200, per=["model"])
    assert plan_of(top_df).count("row_number(), 1200, Partial") == 2
    assert sorted(row.user_id for row in top_df.collect()) == list(range(600, 3000))


def test_approx_user_ranks_avoid_window_over_user_rows(spark, sample_dir, plan_of):
    plan = plan_of(estimates.approx_rank_users_in_item(spark, sample_dir))
    assert not re.search(r"^\(\d+\) Window\nInput .*user_id", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        ensembles.ensemble_vote,
        ensembles.model_agreement,
        evaluation.f11_by_top_k,
        evaluation.f11_score,
        evaluation.trend_baseline_backtest,
        feature_studies.candidate_recall,
        feature_studies.feature_drift,
        quality.input_quality_report,
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, sample_dir, plan_of, job):
    assert not re.search("Python|Cartesian|NestedLoop", plan_of(job(spark, sample_dir)))
