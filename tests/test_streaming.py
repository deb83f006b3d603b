"""Streams match batch results regardless of arrival order, micro-batch boundaries or restarts."""

from __future__ import annotations

import os
import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from intentcast.cli import get_jobs
from intentcast.operators.skew import BROADCAST_ROWS
from intentcast.session import session_settings
from intentcast.sources.outputs import AppendTable
from intentcast.sources.shop import ShopTables, with_event_date
from intentcast.streaming.ingest import _find_duplicate_candidates
from intentcast.streaming.runner import TriggerConfig
from intentcast.streaming.scoring import stream_user_scoring
from tests.compare import assert_matches_definition, assert_rows
from tests.shops import edge_case_shop, make_event, write_shop, write_table

SOURCE_TABLE_BY_JOB = {
    "stream_action_ingest": "actions",
    "stream_candidate_labels": "actions",
    "stream_dedup_actions": "actions",
    "stream_latest_comments": "sku_comments",
    "stream_pair_decay": "actions",
    "stream_product_trend": "actions",
    "stream_score_blend": "model_scores",
    "stream_user_conversion": "actions",
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_input_files(input_dir: Path, table: str, *parts: int) -> None:
    """Write the given random thirds of an edge-case table, backdating the mtime of part 2."""
    rows = edge_case_shop()[table]
    random.Random(1).shuffle(rows)
    for part in parts:
        path = input_dir / f"{table}.parquet" / f"part-{part}.parquet"
        write_table(path, table, rows[part::3])
        if part == 2:
            os.utime(path, (1e9, 1e9))


@pytest.mark.parametrize("job", ["stream_pair_decay", "stream_product_trend"])
def test_skipping_old_state_preserves_results_for_in_order_events(
    spark, job, tmp_path, awkward_dir, work_dir
):
    actions = sorted(edge_case_shop()["actions"], key=lambda row: row[2])
    midpoint = len(actions) // 2
    for part, rows in enumerate([actions[:midpoint], [], actions[midpoint:]]):
        write_table(
            tmp_path / "actions.parquet" / f"part-{part}.parquet", "actions", rows
        )
        result_df = get_jobs()[job](spark, str(tmp_path), work_dir=work_dir)
    assert_matches_definition(result_df, awkward_dir, job)


def test_empty_input_directory_returns_empty_table(spark, tmp_path):
    (tmp_path / "actions.parquet").mkdir()
    assert get_jobs()["stream_user_conversion"](spark, str(tmp_path)).isEmpty()


def test_duplicate_candidates_exclude_rows_that_cannot_match_batch(
    spark, tmp_path, work_dir
):
    def make_actions_df(name: str, rows: list[tuple]):
        return with_event_date(
            ShopTables.read(spark, write_shop(tmp_path / name, actions=rows)).actions
        )

    stored = [
        make_event(None, 1, datetime(2016, 4, d, h), 1)
        for d in range(1, 11)
        for h in range(24)
    ]
    log_table = AppendTable(spark, work_dir, split_by="event_date")
    log_table.write(make_actions_df("stored", stored))
    late_duplicates = [stored[0], stored[23], stored[100]]
    recent_rows = stored[-4:]
    with session_settings(spark, {BROADCAST_ROWS[0]: "3"}):
        candidates_df = _find_duplicate_candidates(
            make_actions_df("batch", late_duplicates + recent_rows), log_table
        )
    assert_rows(candidates_df.drop("event_date"), late_duplicates + recent_rows)
