"""Continuously ingest dump files as they arrive in the archive directory."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.layouts import COMMENTS, FAILED_FILES, SUBMISSIONS
from threadmill.operators.progress import unfinished_files
from threadmill.plans.archive_load import load_files
from threadmill.plans.loader import Loader, LoadOptions
from threadmill.plans.results import Additions, all_posts
from threadmill.sources.archive import Archive
from threadmill.sources.dataset import Dataset
from threadmill.sources.file_tasks import UNREADABLE_PREFIX
from threadmill.streaming.runner import start
from threadmill.workspace import new_folder

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Suffix that Hadoop tools add to a file name while its upload is in progress.
_UPLOAD_SUFFIX = "._COPYING_"


class ArchiveWatch:
    """Loads each archive file exactly once across restarts, deduplicating by id and keeping the first arrival.

    A file's arrival time is its modification time unless overridden by ``arrivals`` (``path``,
    ``arrived_at``), e.g. for a copied archive. Ids are deduplicated against the target tables, so
    the stream has no state that could expire and batch retries are idempotent.

    Each batch appends to the ledger and the tables, whose small files are compacted as they accumulate, so
    its cost does not depend on the number of earlier batches. This also holds for a loader that upserts,
    where ``on_conflict`` resolves duplicates in arrival order.
    """

    def __init__(
        self, archive: Archive, loader: Loader, arrivals: DataFrame | None = None
    ):
        if loader.options.max_lines_per_file:
            raise ValueError(
                "a stream sees each file once, so it has to load whole files"
            )
        self._archive = archive
        self._loader = loader
        self._arrivals = arrivals

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if files_per_batch:
            options["maxFilesPerTrigger"] = files_per_batch
        # Cap parallelism in a separate session so that the file source does not launch one task per file.
        session = self._archive.spark.newSession()
        for setting in (
            "sources.parallelPartitionDiscovery.parallelism",
            "files.maxPartitionNum",
        ):
            session.conf.set(
                f"spark.sql.{setting}", session.sparkContext.defaultParallelism
            )
        file_events = session.readStream.load(
            self._archive.root.uri, "binaryFile", _FILE_SCHEMA, **options
        )
        # The file source skips some files, so a heartbeat forces a batch on every trigger even if none are discovered.
        heartbeats = session.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        events = file_events.select("modificationTime").union(
            heartbeats.selectExpr("CAST(NULL AS timestamp)")
        )
        writer = events.writeStream.foreachBatch(
            lambda batch, _: self._load_due(batch if files_per_batch else None)
        )
        return start(writer, self._loader.warehouse, "archive_watch", interval)

    def _load_due(self, file_events: DataFrame | None) -> None:
        """Load unfinished files in arrival order. Given ``file_events``, stop before the first file of a later batch.

        Spark splits files with the same modification time arbitrarily across batches. It never discovers
        empty files, hidden files or corrupt files that have been repaired. Selecting by arrival time makes
        the result independent of this behavior. A corrupt file is retried once it has changed.
        """
        warehouse = self._loader.warehouse
        failed = warehouse.failed_files.read()
        files = self._archive.listing().filter(~F.col("path").endswith(_UPLOAD_SUFFIX))
        files = files.join(
            failed.filter(~F.col("error").startswith(UNREADABLE_PREFIX)),
            list(FAILED_FILES.key),
            "left_anti",
        )
        arrival_time = F.col("modified_at")
        if self._arrivals is not None:
            files = files.join(
                self._arrivals.select("path", "arrived_at"), "path", "left"
            )
            arrival_time = F.coalesce("arrived_at", arrival_time)
        files = files.withColumn("arrived_us", F.unix_micros(arrival_time))

        if file_events is not None:
            (max_mtime,) = file_events.agg(
                F.max(F.unix_seconds("modificationTime"))
            ).first()
            is_discoverable = ~F.col("path").rlike(r"(^|/)[._]") & (
                F.col("n_bytes") > 0
            )
            newer_files = files.filter(
                is_discoverable & (F.unix_seconds("modified_at") > F.lit(max_mtime))
            )
            pending_files = unfinished_files(newer_files, warehouse.ledger.read()).join(
                failed, "path", "left_anti"
            )
            (next_arrival,) = pending_files.agg(F.min("arrived_us")).first()
            files = (
                files
                if next_arrival is None
                else files.filter(F.col("arrived_us") < next_arrival)
            )
        load_files(self._archive, files, self._loader)


def split_by_arrival_time(archive_files: DataFrame, waves: int) -> list[DataFrame]:
    """Split the files by ``arrived_at`` into at most ``waves`` consecutive batches with similar file counts."""
    arrival_time = F.unix_seconds("arrived_at")
    quantiles = archive_files.agg(
        F.percentile_approx(arrival_time, [(i + 1) / waves for i in range(waves)])
    ).first()[0]
    bounds = [float("-inf"), *sorted(set((quantiles or [])[:-1])), float("inf")]
    return [
        archive_files.filter((arrival_time > lower) & (arrival_time <= upper))
        for lower, upper in pairwise(bounds)
    ]


def _simulate_file_arrivals(dataset: Dataset, loader: Loader, waves: int) -> None:
    """Restore the compressed dumps to a new archive in batches, restarting the stream after each one."""
    spark = loader.warehouse.spark
    archive = Archive(spark, new_folder(spark, "archive").uri)
    watcher = ArchiveWatch(archive, loader, arrivals=dataset.archive_files)
    for file_batch in split_by_arrival_time(dataset.archive_files, waves):
        archive.restore(file_batch)
        watcher.start().awaitTermination()


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the compressed dumps in two batches with a restart in between, and return one entry per inserted row."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SUBMISSIONS, COMMENTS)
    additions = Additions(warehouse)
    _simulate_file_arrivals(dataset, Loader(warehouse, dataset.allow_list), waves=2)
    return additions.receipt()


def refresh_stream(spark: SparkSession, data_dir: str, waves: int = 2) -> DataFrame:
    """Upsert the latest crawl of every post as the compressed dumps arrive, and return the rows of both tables.

    A late-arriving older dump overwrites nothing. Ties within the same second go to the stored row, then
    to the first arrival, so the result does not depend on the number of ``waves``.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(SUBMISSIONS, COMMENTS, keep_versions=1)
    _simulate_file_arrivals(
        dataset,
        Loader(warehouse, dataset.allow_list, LoadOptions(on_conflict="newest")),
        waves,
    )
    return all_posts(warehouse)
