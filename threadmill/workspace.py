"""Intermediate results stored in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import ExitStack, contextmanager
from itertools import islice
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from threadmill.folders import Folder
from threadmill.session import fallback_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A task can write this many partitions without sorting. The default row group size is split across their writers.
_OPEN_FOLDERS = 16
_SHARED_ROW_GROUP_BYTES = 128 << 20

_result_scopes: list[ExitStack] = []


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="threadmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return Folder(spark, sc.getCheckpointDir())


def new_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique path inside the shared folder."""
    return get_shared_folder(spark) / f"{label}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A private folder of intermediate tables.

    Saving a DataFrame truncates its lineage and gives the optimizer accurate size statistics. When used as
    a context manager, the folder is deleted on exit, so returned DataFrames must not depend on it.
    """

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        self._folder = new_folder(spark, label)

    @classmethod
    def for_result(cls, spark: SparkSession) -> ScratchSpace:
        """Create a scratch space that a returned plan can read. It is kept unless created in ``temporary_results``."""
        scratch = cls(spark, "result")
        return _result_scopes[-1].enter_context(scratch) if _result_scopes else scratch

    def subfolder(self) -> Folder:
        """Return a unique path inside the scratch folder."""
        return self._folder / uuid.uuid4().hex

    def save(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and return a DataFrame that reads it back."""
        uri = self.subfolder().uri
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(uri)
        return df.sparkSession.read.schema(df.schema).parquet(uri)

    def save_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``save``, but also return aggregate metrics computed during the write."""
        df, observation = observe_metrics(df, **metrics)
        return self.save(df), observation.get

    def save_partitioned(
        self, df: DataFrame, by: Sequence[str], **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``save_measured``, but partition by low-cardinality columns to enable partition pruning."""
        spark, uri = df.sparkSession, self.subfolder().uri
        df, observation = observe_metrics(df, **metrics)
        writer = df.write.partitionBy(*by).option(
            "parquet.block.size", _SHARED_ROW_GROUP_BYTES // _OPEN_FOLDERS
        )
        with fallback_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FOLDERS}
        ):
            writer.parquet(uri)
        return (
            spark.read.schema(df.schema).parquet(uri).select(*df.columns),
            observation.get,
        )

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info) -> None:
        file_system, path = self._folder.on_jvm()
        file_system.delete(path, True)


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete the job result folders that this process created while the block was active."""
    with ExitStack() as scope:
        _result_scopes.append(scope)
        scope.callback(_result_scopes.remove, scope)
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder so that a returned plan can read it."""
    return ScratchSpace.for_result(df.sparkSession).save(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return aggregate metrics computed during the write."""
    return ScratchSpace.for_result(df.sparkSession).save_measured(df, **metrics)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed during the DataFrame's first action."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def run_concurrently(
    spark: SparkSession, actions: dict[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}


def iter_with_prefetch(
    spark: SparkSession, steps: Iterable[Callable[[ScratchSpace], Any]]
) -> Iterator[Any]:
    """Yield each step's result in order while prefetching the next in the background.

    A step's scratch folder is kept until the next result is requested, so at most two exist at a time. Closing the
    iterator cancels the prefetched step, and a step's exception is raised only when its result is requested.
    """
    sc = spark.sparkContext
    job_tag = f"ahead-{uuid.uuid4().hex}"

    @inheritable_thread_target(spark)
    def run_step(step: Callable[[ScratchSpace], Any], scratch: ScratchSpace) -> Any:
        sc.addJobTag(job_tag)
        return step(scratch)

    pending = ((step, ScratchSpace(spark)) for step in steps)
    in_flight = deque()
    with ThreadPoolExecutor(1) as pool:
        try:
            while True:
                for step, scratch in islice(pending, 2 - len(in_flight)):
                    in_flight.append((pool.submit(run_step, step, scratch), scratch))
                if not in_flight:
                    return
                result = in_flight[0][0].result()
                with in_flight.popleft()[1]:
                    yield result
        finally:
            for future, scratch in reversed(in_flight):
                with scratch:
                    while not (future.cancel() or future.done()):
                        sc.cancelJobsWithTag(job_tag)
                        wait([future], timeout=0.1)
