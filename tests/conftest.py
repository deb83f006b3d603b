from __future__ import annotations

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from intentcast.session import build_session
from intentcast.sources.folders import VersionedFolder
from tests.shops import edge_case_shop, write_shop


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "intentcast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # DST skipped midnight here on 2016-03-27. Results must not depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Beirut",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample data at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small edge-case dataset to a directory whose name needs glob escaping."""
    return write_shop(
        tmp_path_factory.mktemp("shop") / "awkward [1]", **edge_case_shop()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "work")


@pytest.fixture
def stopping():
    """Return a context manager that injects a failure just before or after a write is committed."""

    @contextmanager
    def inject_failure(tag: str, skip: int = 0, after_marker: bool = False):
        original_finish = VersionedFolder.finish
        match_counter = count()

        def failing_finish(folder, version, commit_tag, note):
            should_fail = commit_tag == tag and next(match_counter) == skip
            if after_marker or not should_fail:
                original_finish(folder, version, commit_tag, note)
            if should_fail:
                raise RuntimeError("stopped on purpose")

        with patch.object(VersionedFolder, "finish", failing_finish):
            with pytest.raises(Exception, match="stopped on purpose"):
                yield

    return inject_failure
