"""Tests for the shared folder, temporary session settings and concurrent jobs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from intentcast.session import (
    run_concurrently,
    session_settings,
    get_shared_folder,
    resolve_work_folder,
)


def test_work_folder_defaults_to_unique_path_in_shared_folder(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            first = resolve_work_folder(spark, None)
            second = resolve_work_folder(spark, None)
    assert first != second
    assert first.startswith(f"{tmp_path}/")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_concurrent_jobs_preserve_result_order_and_propagate_exceptions(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
