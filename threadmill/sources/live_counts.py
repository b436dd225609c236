"""Log the progress of long-running load steps.

Spark only reports a task's metrics and accumulators on completion, which can take hours for a huge file.
Each decompression task therefore writes its counts to a shared directory, and a driver thread sums them.
Decoding runs as many short JVM-only tasks, so its progress is measured in completed tasks.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial

from pyspark import StatusTracker
from pyspark.sql import SparkSession

from threadmill.operators.audit import GIB
from threadmill.sources.file_tasks import ProgressStore

log = logging.getLogger(__name__)

_JOB_GROUP = "spark.jobGroup.id"


def report_progress(
    board: ProgressStore | None, n_files: int
) -> AbstractContextManager[None]:
    """Return a context manager that logs the progress store's totals at its update interval."""
    return (
        _report_periodically(board.seconds, partial(_log_counts, board, n_files))
        if board
        else nullcontext()
    )


@contextmanager
def reporting_tasks(spark: SparkSession, step: str, seconds: float) -> Iterator[None]:
    """Log the completed task count and ETA of the block's running jobs every ``seconds``.

    An existing job group is preserved, since streams use it for cancellation. All its running jobs are counted.
    """
    sc = spark.sparkContext
    original_group = sc.getLocalProperty(_JOB_GROUP)
    group = original_group or f"{step}-{uuid.uuid4().hex}"
    sc.setLocalProperty(_JOB_GROUP, group)
    try:
        with _report_periodically(
            seconds, partial(_log_task_progress, sc.statusTracker(), group, step)
        ):
            yield
    finally:
        sc.setLocalProperty(_JOB_GROUP, original_group)


@contextmanager
def _report_periodically(
    seconds: float, report: Callable[[float], None]
) -> Iterator[None]:
    """Periodically call ``report`` with the elapsed seconds from a background thread until the block exits."""
    start_time = time.monotonic()
    stop_event = threading.Event()

    def run_report_loop() -> None:
        while not stop_event.wait(seconds):
            report(time.monotonic() - start_time)

    reporter = threading.Thread(target=run_report_loop, daemon=True)
    reporter.start()
    try:
        yield
    finally:
        stop_event.set()
        reporter.join()


def _log_counts(board: ProgressStore, n_files: int, elapsed: float) -> None:
    try:
        n_finished, n_lines, n_bytes = board.totals()
    except OSError as error:
        log.warning("the counts of the running tasks cannot be read: %s", error)
        return
    message = "unpacked %d lines (%.2f GiB) and finished %d of %d files in %.1f s, %.0f lines a second"
    log.info(
        message, n_lines, n_bytes / GIB, n_finished, n_files, elapsed, n_lines / elapsed
    )


def _log_task_progress(
    tracker: StatusTracker, group: str, step: str, elapsed: float
) -> None:
    jobs = map(
        tracker.getJobInfo,
        set(tracker.getActiveJobsIds()) & set(tracker.getJobIdsForGroup(group)),
    )
    active_stage_ids = {
        stage_id for job in jobs if job for stage_id in job.stageIds
    } & set(tracker.getActiveStageIds())
    stages = list(filter(None, map(tracker.getStageInfo, active_stage_ids)))
    n_completed = sum(stage.numCompletedTasks for stage in stages)
    n_tasks = sum(stage.numTasks for stage in stages)
    if n_tasks:
        eta_suffix = (
            f", about {elapsed * (n_tasks - n_completed) / n_completed:.0f} s to go"
            if n_completed
            else ""
        )
        log.info(
            "%s has finished %d of %d tasks in %.1f s%s",
            step,
            n_completed,
            n_tasks,
            elapsed,
            eta_suffix,
        )
