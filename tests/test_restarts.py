"""Batch jobs resume after a failure and reuse only committed output."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from intentcast.plans import ensembles, event_log
from intentcast.sources.outputs import DatePartitionedTable
from intentcast.sources.score_files import open_score_table
from intentcast.sources.shop import read_table
from tests.compare import assert_matches_definition, list_file_mtimes
from tests.shops import edge_case_shop, write_shop


def test_action_window_write_is_atomic_and_idempotent(
    spark, awkward_dir, empty_dir, work_dir, stopping
):
    with stopping("data"):
        event_log.action_window(spark, empty_dir, work_dir=work_dir)
    event_log.action_window(spark, awkward_dir, work_dir=work_dir)
    mtimes_before = list_file_mtimes(work_dir)

    reused_df = event_log.action_window(spark, empty_dir, work_dir=work_dir)
    assert_matches_definition(reused_df, awkward_dir, "action_window")
    assert list_file_mtimes(work_dir) == mtimes_before
    part_file = next(
        Path(work_dir).glob("action_windows/2016-04-04_2016-04-11/version=2/*.csv")
    )
    assert part_file.read_text().startswith("user_id,sku_id,action_time,")


def test_daily_counts_upsert_is_idempotent(
    spark, awkward_dir, tmp_path, work_dir, stopping
):
    early_rows = [
        row for row in edge_case_shop()["actions"] if row[-1] < date(2016, 2, 15)
    ]
    event_log.daily_counts_upsert(
        spark, write_shop(tmp_path, actions=early_rows), work_dir=work_dir
    )

    upsert = partial(
        event_log.daily_counts_upsert, spark, awkward_dir, work_dir=work_dir
    )
    with stopping("delivery-2016-03-01"):
        upsert()
    with stopping("delivery-2016-03-01", after_marker=True):
        upsert()
    upsert()
    mtimes_before = list_file_mtimes(work_dir)

    assert_matches_definition(upsert(), awkward_dir, "daily_counts_upsert")
    assert list_file_mtimes(work_dir) == mtimes_before
    partition_dirs = DatePartitionedTable(
        spark, f"{work_dir}/daily_counts", split_by="event_date"
    ).folders()
    assert len({path.partition("/")[0] for path in partition_dirs.values()}) > 2


def test_ensemble_ignores_stale_and_uncommitted_score_files(
    spark, awkward_dir, work_dir, stopping
):
    scores_df = read_table(spark, awkward_dir, "model_scores")
    score_table = open_score_table(spark, work_dir)
    score_table.write(scores_df)
    with stopping("data"):
        score_table.write(scores_df.withColumn("prob", 1 - scores_df.prob))

    run_ensemble = partial(
        ensembles.ensemble_sum, spark, awkward_dir, scores_dir=work_dir
    )
    assert_matches_definition(run_ensemble(), awkward_dir, "ensemble_sum")
    assert run_ensemble(cutoffs=[date(2016, 4, 4), date(2016, 4, 5)]).isEmpty()
