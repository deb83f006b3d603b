"""Tests for incremental loads of new and redelivered files. All test data is synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pytest

from intentcast.config import PAIR_KEYS, PAIR_BOOSTING
from intentcast.plans import event_log, loading, quality
from intentcast.plans.end_to_end import files_to_shortlist
from intentcast.sources import deliveries
from intentcast.sources.outputs import DatePartitionedTable
from intentcast.sources.shop import read_table
from intentcast.streaming import features
from tests.compare import (
    assert_matches_definition,
    assert_rows,
    list_file_mtimes,
    corrupt_file,
)
from tests.shops import make_event, shop_with_signal, write_shop, write_table

HEADERS = {
    loading.load_action_files: "user_id,sku_id,time,model_id,type,cate,brand",
    loading.load_user_file: "user_id,age,sex,user_lv_cd,user_reg_tm",
    loading.load_product_file: "sku_id,a1,a2,a3,cate,brand",
    loading.load_comment_file: "dt,sku_id,comment_num,has_bad,bad_rate",
}
FEBRUARY_LINES = ["7,5,2016-02-27 10:00:00,,1,8,2", "7,5,2016-02-28 10:00:00,,2,8,2"]
MARCH_LINES = ["7,5,2016-02-27 11:00:00,,4,8,2", "7,5,2016-03-09 10:00:00,,1,8,2"]


@pytest.fixture
def deliver(spark, tmp_path, work_dir):
    """Return a helper that writes and loads a CSV file, using work_dir as the data directory too."""

    def write_and_load(job, name: str, *lines: str, **options):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join([HEADERS[job], *lines]))
        return job(
            spark, work_dir, files=str(tmp_path / name), work_dir=work_dir, **options
        )

    return write_and_load


def test_reloading_modified_file_replaces_its_valid_and_rejected_rows(
    spark, deliver, work_dir
):
    deliver(loading.load_user_file, "users.csv", "1,-1,0,1,", "2,-1,0,1,", "oops")
    report_df = deliver(
        loading.load_user_file, "users.csv", "1,-1,0,5,", "x,,,,", "3,-1,0,2,"
    )
    assert_rows(
        report_df.select("line_no", "status", "user_id"),
        [(2, "ok", 1), (3, "bad_value", None), (4, "ok", 3)],
    )
    levels_df = read_table(spark, work_dir, "users").select("user_id", "user_lv_cd")
    assert_rows(levels_df, [(1, 5), (3, 2)])


def test_load_skips_parsing_duplicate_files_and_reading_known_files(
    spark, deliver, tmp_path, work_dir
):
    deliver(loading.load_action_files, "in/feb 2016.csv", *FEBRUARY_LINES)
    with patch.object(deliveries, "parse_lines", side_effect=AssertionError):
        report_df = deliver(
            loading.load_action_files, "archive/feb 2016.csv", *FEBRUARY_LINES
        )
    assert_rows(
        report_df.select("file_name", "line_no"),
        [("feb 2016.csv", 2), ("feb 2016.csv", 3)],
    )

    load_options = {"files": f"{tmp_path}/*/*.csv", "work_dir": work_dir}
    with patch.object(deliveries, "read_lines", side_effect=AssertionError):
        assert loading.load_action_files(spark, work_dir, **load_options).count() == 2


def test_single_load_rejects_different_files_with_same_name(spark, tmp_path):
    for month, lines in (("02", FEBRUARY_LINES), ("03", MARCH_LINES)):
        (tmp_path / month).mkdir()
        (tmp_path / month / "log.csv").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="share a name"):
        loading.load_action_files(spark, str(tmp_path), files=f"{tmp_path}/*/log.csv")


def test_late_arriving_order_updates_daily_counts_and_reports(spark, deliver, work_dir):
    upsert = partial(event_log.daily_counts_upsert, spark, work_dir, work_dir=work_dir)
    days = date(2016, 2, 27), date(2016, 2, 28), date(2016, 3, 9)
    columns = "event_date", "cnt_order", "n_events", "last_log_date"
    deliver(loading.load_action_files, "02.csv", *FEBRUARY_LINES)
    upsert()
    deliver(loading.load_action_files, "03.csv", *MARCH_LINES)
    expected = [
        (days[0], 1, 2, days[2]),
        (days[1], 0, 1, days[1]),
        (days[2], 0, 1, days[2]),
    ]
    assert_rows(upsert().select(*columns), expected)

    impact_df = quality.late_arrival_impact(spark, work_dir).where(
        "cutoff = '2016-03-01'"
    )
    assert_rows(impact_df.select("action_type", "n_too_late"), [(1, 0), (2, 0), (4, 1)])

    deliver(
        loading.load_action_files,
        "02.csv",
        FEBRUARY_LINES[0],
        delivered_on="2016-04-02",
    )
    assert_rows(
        upsert().select(*columns), [(days[0], 1, 2, date(2016, 4, 2)), expected[2]]
    )


def test_upsert_merges_new_file_for_same_log_date_without_rereading_history(
    spark, tmp_path, work_dir
):
    input_dir = tmp_path / "inbox" / "actions.parquet"
    upsert = partial(
        event_log.daily_counts_upsert, spark, str(input_dir.parent), work_dir=work_dir
    )
    table = DatePartitionedTable(
        spark, f"{work_dir}/daily_counts", split_by="event_date"
    )
    initial_rows = [
        make_event(7, 5, "2016-02-27 10:00", 1),
        make_event(7, 5, "2016-02-28 10:00", 1),
    ]
    write_table(input_dir / "a.parquet", "actions", initial_rows)
    write_table(input_dir / "empty.parquet", "actions", [])
    upsert()
    old_dirs = table.folders()
    write_table(
        input_dir / "b.parquet", "actions", [make_event(7, 5, "2016-02-27 11:00", 4)]
    )
    assert_matches_definition(upsert(), str(input_dir.parent), "daily_counts_upsert")
    assert [day for day in old_dirs if old_dirs[day] != table.folders()[day]] == [
        date(2016, 2, 27)
    ]

    mtimes_before = list_file_mtimes(work_dir)
    for path in input_dir.iterdir():
        corrupt_file(path)
    assert sum(row.n_events for row in upsert().collect()) == 3
    assert list_file_mtimes(work_dir) == mtimes_before


def test_streams_read_committed_loads_and_reject_replaced_files(
    spark, deliver, work_dir, stopping
):
    run_stream = partial(
        features.stream_user_conversion, spark, work_dir, work_dir=work_dir
    )
    count_columns = "cnt_browse", "cnt_cart", "cnt_order"
    deliver(loading.load_action_files, "02.csv", FEBRUARY_LINES[0])
    deliver(loading.load_action_files, "02.csv", *FEBRUARY_LINES)
    assert_rows(run_stream().select(*count_columns), [(1, 1, 0)])
    with stopping("ledger"):
        deliver(loading.load_action_files, "03.csv", *MARCH_LINES)
    deliver(loading.load_action_files, "03.csv", *MARCH_LINES)
    assert_rows(run_stream().select(*count_columns), [(2, 1, 1)])

    deliver(loading.load_action_files, "03.csv", MARCH_LINES[1])
    with pytest.raises(ValueError, match=re.escape("03.csv")):
        run_stream()

    deliver(
        loading.load_comment_file, "c.csv", "2016-04-04,5,1,1,0.5", "2016-04-11,5,2,,"
    )
    latest_df = features.stream_latest_comments(spark, work_dir)
    assert_rows(latest_df, [(5, date(2016, 4, 11), 2, 1, 0.5)])


def test_shortlist_is_recomputed_only_when_input_files_change(
    spark, tmp_path, work_dir
):
    data_dir = write_shop(tmp_path / "shop [1]", **shop_with_signal())
    new_user_event = "900000,900001,2016-04-15 10:00:00,,2,8,3"

    def run_pipeline(user_level: int, *events: str) -> pd.DataFrame:
        for name, job, lines in (
            ("actions.csv", loading.load_action_files, events),
            ("users.csv", loading.load_user_file, [f"900000,-1,0,{user_level},"]),
            ("products.csv", loading.load_product_file, ["900001,1,1,1,8,44"]),
        ):
            (tmp_path / name).write_text("\n".join([HEADERS[job], *lines]))
        files = {
            f"{kind}_files": f"{tmp_path}/{kind}s.csv"
            for kind in ("action", "user", "product")
        }
        options = {
            "k": 50,
            "boosting": replace(PAIR_BOOSTING, max_trees=2),
            "work_dir": work_dir,
        }
        return files_to_shortlist(spark, data_dir, **files, **options).toPandas()

    def get_new_user_features(scores_pdf: pd.DataFrame) -> list:
        columns = ["n_events", "user_lv_cd", "product_brand"]
        return scores_pdf.query("user_id == 900000")[columns].values.tolist()

    initial_pdf = run_pipeline(3, new_user_event, "bad line")
    assert get_new_user_features(initial_pdf) == [[1, 3, 44]]
    assert len(initial_pdf) > 1000
    assert get_new_user_features(run_pipeline(3, new_user_event, "bad line")) == [
        [1, 3, 44]
    ]
    assert len(list(Path(work_dir, "runs").iterdir())) == 1

    updated_pdf = run_pipeline(4, new_user_event, new_user_event)
    assert get_new_user_features(updated_pdf) == [[2, 4, 44]]
    (output_file,) = Path(work_dir).glob("shortlist/version=3/*.csv")
    picked_pdf = updated_pdf[updated_pdf.picked][list(PAIR_KEYS)]
    assert sorted(pd.read_csv(output_file).itertuples(False)) == sorted(
        picked_pdf.itertuples(False)
    )
