"""Run many short passes over the same rows within a single barrier stage.

Running one job per pass incurs scheduling and Python serialization overhead that far exceeds the
cost of the aggregation. Instead, each task keeps its partition for all passes. Only a small request
per pass and each task's partial result are exchanged. They are sent as files in the shared folder,
because the barrier stage's `allGather` takes a full second per call.
"""

from __future__ import annotations

import os
import pickle
import shutil
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from functools import partial
from itertools import count
from pathlib import Path
from typing import Any
from urllib.parse import urlsplit

from pyspark import RDD, inheritable_thread_target
from pyspark.sql import SparkSession

from intentcast.session import get_shared_folder

# Session config key and its default value.
RESIDENT_TASKS = ("spark.intentcast.residentTasks", "true")

_STOP_MARKER = "end"


class ResidentTasksUnavailable(RuntimeError):
    """Raised when the tasks cannot all run concurrently with access to the shared folder."""


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the current executors can run concurrently."""
    sc = spark.sparkContext._jsc.sc()
    return sc.maxNumConcurrentTasks(
        sc.resourceProfileManager().defaultResourceProfile()
    )


@contextmanager
def resident_tasks(
    spark: SparkSession, rows: RDD, load: Callable[[Iterator], Callable[[Any], Any]]
) -> Iterator[Callable[[Any], Iterator]]:
    """Provide a function that sends a request to every partition and yields the responses in order.

    `load` runs once per task; it takes the partition's rows and returns a request handler. Entering
    the context or sending a request may raise `ResidentTasksUnavailable`. Do not run other jobs
    inside the context, as the tasks may occupy every core.
    """
    sc = spark.sparkContext
    n_tasks = rows.getNumPartitions()
    shared_folder = get_shared_folder(spark)
    if spark.conf.get(*RESIDENT_TASKS).lower() != "true":
        raise ResidentTasksUnavailable(f"{RESIDENT_TASKS[0]} is off")
    if urlsplit(shared_folder).scheme not in ("", "file"):
        raise ResidentTasksUnavailable(f"{shared_folder} is not a mounted folder")
    if task_slots(spark) < n_tasks:
        raise ResidentTasksUnavailable(
            f"the executors cannot run {n_tasks} tasks at once"
        )
    folder = Path(
        shared_folder.removeprefix("file:"), f"passes-{uuid.uuid4().hex}"
    ).absolute()
    folder.mkdir(parents=True)
    request_ids = count()

    def run_stage() -> None:
        sc.addJobTag(folder.name)
        rows.barrier().mapPartitionsWithIndex(
            partial(_serve_requests, folder, load)
        ).collect()

    def send_request(request: Any) -> Iterator:
        request_id = next(request_ids)
        _write_atomically(request_path := folder / f"question-{request_id}", request)
        for response_path in (
            folder / f"answer-{request_id}-{task}" for task in range(n_tasks)
        ):
            for elapsed in _poll_with_backoff():
                if response_path.name in os.listdir(folder):
                    break
                if stage_future.done():
                    raise ResidentTasksUnavailable(
                        f"the stage ended early: {stage_future.exception()}"
                    )
                if elapsed > 5 and task_slots(spark) < n_tasks:
                    raise ResidentTasksUnavailable(
                        "executors were lost while the stage waited for its cores"
                    )
            yield pickle.loads(response_path.read_bytes())
            response_path.unlink()
        request_path.unlink()

    with ThreadPoolExecutor(1) as pool:
        stage_future = pool.submit(inheritable_thread_target(spark)(run_stage))
        try:
            yield send_request
        finally:
            with suppress(OSError):
                (folder / _STOP_MARKER).touch()
            # A stage still waiting to be scheduled cannot see the stop marker, so cancel it.
            while wait([stage_future], timeout=5).not_done:
                sc.cancelJobsWithTag(folder.name)
            shutil.rmtree(folder, ignore_errors=True)


def _serve_requests(folder: Path, load: Callable, task: int, rows: Iterator) -> list:
    # Fail the stage if the folder is inaccessible, or if this is a retry that missed earlier passes.
    (folder / f"task-{task}").touch(exist_ok=False)
    handler = load(rows)
    for request_id in count():
        request_path = folder / f"question-{request_id}"
        for _ in _poll_with_backoff():
            file_names = os.listdir(folder)
            if _STOP_MARKER in file_names:
                return []
            if request_path.name in file_names:
                break
        _write_atomically(
            folder / f"answer-{request_id}-{task}",
            handler(pickle.loads(request_path.read_bytes())),
        )


def _write_atomically(path: Path, value: Any) -> None:
    """Pickle `value` to a temporary file and rename it, so readers never see a partial write."""
    temp_path = path.with_suffix(".draft")
    temp_path.write_bytes(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
    temp_path.rename(path)


def _poll_with_backoff() -> Iterator[float]:
    """Yield the elapsed seconds indefinitely, with a capped backoff between iterations."""
    start = time.monotonic()
    while True:
        yield (elapsed := time.monotonic() - start)
        time.sleep(min(0.0003 + elapsed / 20, 0.1))
