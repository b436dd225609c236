"""Expose a folder of zstd-compressed dump files as DataFrames of files and lines."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.folders import Folder
from threadmill.layouts import LINEAGE_COLUMNS
from threadmill.operators.skew import lookup
from threadmill.sources import file_parts, file_tasks, frame_tasks
from threadmill.sources.file_tasks import ProgressStore, ReadOptions
from threadmill.sources.live_counts import report_progress
from threadmill.workspace import ScratchSpace, materialize

log = logging.getLogger(__name__)

# Compressed input bytes per task, unless a single file is larger.
COMPRESSED_TASK_BYTES = 64 << 20
_MIN_TASK_BYTES = 64 << 10
# Estimated cost of opening a file, as an equivalent number of bytes to decompress.
_OPEN_COST_BYTES = 4 << 10
# Approximate maximum number of files that one task sorts by size.
FILES_PER_LOT = 200_000

# Uncompressed bytes per frame of a reframed file, and the largest frame size its seek table allows.
FRAME_BYTES = 32 << 20
_MAX_FRAME_BYTES = 1 << 30

# Maps Arrow S3 option names to Hadoop configuration keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


@dataclass(frozen=True)
class MaterializedListing:
    """A materialized file listing with the totals used to plan its tasks."""

    files: DataFrame
    n_files: int
    n_bytes: int
    shared_bytes: int
    largest_bytes: int

    @classmethod
    def of(cls, files: DataFrame, scratch: ScratchSpace) -> MaterializedListing:
        materialized_df, totals = scratch.save_measured(files, **cls.totals())
        return cls(materialized_df, **totals)

    @staticmethod
    def totals() -> dict[str, Column]:
        """Return the aggregate expressions for a listing. ``shared_bytes`` caps each file's cost at one task."""
        sizes = {
            "n_bytes": F.sum("n_bytes"),
            "shared_bytes": F.sum(_estimate_file_cost(COMPRESSED_TASK_BYTES)),
            "largest_bytes": F.max("n_bytes"),
        }
        return {"n_files": F.count("*")} | {
            name: F.zeroifnull(size) for name, size in sizes.items()
        }

    def placed(self, cores: int) -> DataFrame:
        """Assign each file a ``task`` number and repartition using it as the partition ID.

        Files are bin-packed largest first: a file that fills a task gets its own, and smaller files share
        the remaining tasks. Spark schedules tasks in order, so the longest task never waits for the others.
        """
        task_bytes = min(
            max(-(-self.shared_bytes // cores), _MIN_TASK_BYTES), COMPRESSED_TASK_BYTES
        )
        n_tasks = min(-(-self.shared_bytes // task_bytes), self.n_files)
        n_buckets = self.n_files // FILES_PER_LOT + 1
        if n_tasks <= 1:
            return self.files.withColumn("task", F.lit(0)).coalesce(1)
        bucket = F.pmod(F.xxhash64("path"), F.lit(n_buckets))
        cost = _estimate_file_cost(task_bytes)
        key_columns = [
            name for name in ("path", "frame_offset") if name in self.files.columns
        ]
        preceding_cost = (
            F.sum(cost).over(
                Window.partitionBy(bucket).orderBy(F.desc("n_bytes"), *key_columns)
            )
            - cost
        )
        task_id = (F.floor(preceding_cost / task_bytes) * n_buckets + bucket) % n_tasks
        files = self.files.coalesce(1) if n_buckets == 1 else self.files
        return files.withColumn("task", task_id.cast("int")).repartitionById(
            n_tasks, "task"
        )


def _estimate_file_cost(task_bytes: int) -> Column:
    return F.least(F.col("n_bytes") + _OPEN_COST_BYTES, F.lit(task_bytes))


@dataclass(frozen=True)
class DecompressedFiles:
    """The ``lines`` and checkpoints (``marks``) of intact files, and the final checkpoint or ``error`` of all ``files``.

    All three include the listing columns. Lines add ``line_no`` and ``line``, which may not be valid UTF-8.
    Checkpoints add the ledger columns, where ``total_read`` counts bytes excluding line terminators.
    """

    files: DataFrame
    lines: DataFrame
    marks: DataFrame
    n_intact: int
    n_damaged: int
    n_inner_marks: int

    @property
    def damaged(self) -> DataFrame:
        return self.files.where("error IS NOT NULL")


class Archive:
    """All files in the immediate subfolders of ``root``, regardless of name, identified by relative path.

    Tasks access them through Arrow, using the session's S3 credentials and endpoint. For any other store
    that needs more than a URI, pass a configured ``file_system``.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_system: fs.FileSystem | None = None
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self._root = _resolve_arrow_root(self.root, file_system)

    def listing(self) -> DataFrame:
        """List each file's ``path``, ``n_bytes`` and ``modified_at``, plus an ``error`` row per unreadable folder.

        Tasks list the subfolders without opening any files. Spark's built-in listing would skip empty files
        and names that start with a dot or an underscore.
        """
        entries = self._root.file_system.get_file_info(fs.FileSelector(self._root.base))
        names = pa.array(
            [
                entry.base_name
                for entry in entries
                if entry.type == fs.FileType.Directory
            ],
            pa.string(),
        )
        folders = self.spark.createDataFrame(pa.table({"folder": names}))
        listing_df = folders.mapInArrow(
            partial(file_tasks.list_files, self._root),
            "path string, n_bytes bigint, modified_ms bigint, error string",
        )
        return listing_df.selectExpr(
            "path", "n_bytes", "timestamp_millis(modified_ms) AS modified_at", "error"
        )

    def files(self) -> DataFrame:
        """Return the ``listing`` for reports, which fails on an unreadable folder instead of omitting its files."""
        return (
            self.listing()
            .where("IF(error IS NULL, true, raise_error(error))")
            .drop("error")
        )

    def unpack(
        self,
        listed: MaterializedListing,
        scratch: ScratchSpace,
        reading: ReadOptions = ReadOptions(),
    ) -> DecompressedFiles:
        """Decompress each listed file once, staging it as Parquet that can be decoded in parallel without a shuffle.

        A zstd frame can only be read from its start, so a large file is splittable only if it has multiple frames.
        If the listing has ``LineSpan`` columns, only those lines are returned. Progress is logged
        while the tasks run.
        """
        files = self.parts(listed, scratch, reading.part_bytes).drop("task")
        passthrough_schema = files.drop(*file_tasks.LineSpan._fields, "error").schema
        schema = f"{passthrough_schema.toDDL()}, {from_arrow_schema(file_tasks.DECOMPRESSED_SCHEMA).toDDL()}"
        progress_store = _board(scratch.subfolder(), reading.report_seconds)
        with report_progress(progress_store, listed.n_files):
            decompress_fn = partial(
                file_tasks.unpack_files,
                self._root,
                reading=reading,
                board=progress_store,
            )
            rows = scratch.save(files.mapInArrow(decompress_fn, schema))

        checkpoints, counts = scratch.save_measured(
            file_parts.merge_split_checkpoints(
                rows.where("total_lines IS NOT NULL").drop("line_no", "line")
            ),
            n_intact=F.expr("count_if(is_last AND error IS NULL)"),
            n_damaged=F.count("error"),
            n_inner_marks=F.expr("count_if(NOT is_last)"),
        )
        lines = rows.where("line_no IS NOT NULL").select(
            *passthrough_schema.names, "line_no", F.col("line").cast("string")
        )
        lines = lines.drop(file_tasks.PARTS_LEFT)
        final_checkpoints = checkpoints.where("is_last")
        if counts["n_damaged"]:
            failed_paths = checkpoints.where("error IS NOT NULL").select("path")
            lines = lookup(
                lines, failed_paths, ["path"], "left_anti", spread_by=["line_no"]
            )
            checkpoints = checkpoints.where("error IS NULL")
            checkpoints = (
                checkpoints.join(failed_paths, "path", "left_anti")
                if counts["n_inner_marks"]
                else checkpoints
            )
        return DecompressedFiles(final_checkpoints, lines, checkpoints, **counts)

    def parts(
        self, listed: MaterializedListing, scratch: ScratchSpace, part_bytes: int
    ) -> DataFrame:
        """Return the listing partitioned by task (see ``placed``), with one row per split of a large multi-frame file."""
        cores = self.spark.sparkContext.defaultParallelism
        if listed.largest_bytes < 2 * part_bytes:
            return listed.placed(cores)
        splittable = MaterializedListing.of(
            file_parts.filter_splittable_files(listed.files, part_bytes), scratch
        )
        segment_fn = partial(frame_tasks.cut_files, self._root, part_bytes=part_bytes)
        segments = MaterializedListing.of(
            self._in_tasks(splittable, segment_fn, frame_tasks.SEGMENT_SCHEMA), scratch
        )
        if not segments.n_files:
            return listed.placed(cores)
        count_fn = partial(frame_tasks.count_line_feeds, self._root)
        segment_counts = self._in_tasks(
            segments, count_fn, frame_tasks.SEGMENT_COUNTS_SCHEMA
        )
        splits = MaterializedListing.of(
            file_parts.plan_file_splits(listed.files, segment_counts), scratch
        )
        log.info("%d files are unpacked in %d parts", listed.n_files, splits.n_files)
        return (
            splits.placed(cores)
            .withColumn("n_bytes", F.col("file_bytes"))
            .drop("file_bytes")
        )

    def reframe(self, target: Archive, frame_bytes: int = FRAME_BYTES) -> DataFrame:
        """Copy the files missing from ``target``, recompressed into frames of ``frame_bytes`` uncompressed bytes.

        A single-frame dump is not splittable, needs a large zstd window, and can only be resumed from its start.
        The copy has none of these limits and decompresses to the same bytes, so saved checkpoints remain valid.
        Copies are written atomically, and corrupt files are not copied. Returns ``path``, ``n_frames``,
        ``unpacked_bytes`` and ``error`` for each file attempted.
        """
        if not 0 < frame_bytes <= _MAX_FRAME_BYTES:
            raise ValueError(f"frame_bytes must be between 1 and {_MAX_FRAME_BYTES}")
        target.root.make()
        with ScratchSpace(self.spark) as scratch:
            missing = MaterializedListing.of(
                self.files().join(target.files().select("path"), "path", "left_anti"),
                scratch,
            )
            reframe_fn = partial(
                frame_tasks.reframe_files,
                self._root,
                target._root,
                frame_bytes=frame_bytes,
            )
            return materialize(
                self._in_tasks(missing, reframe_fn, frame_tasks.COPY_RESULT_SCHEMA)
            )

    def restore(self, compressed_files: DataFrame) -> None:
        """Write a DataFrame of ``path`` and ``content`` to the archive folder, one file per row."""
        self._write(compressed_files.select("path", "content"), file_tasks.write_files)

    def pack(self, lines: DataFrame) -> None:
        """Compress lines into a new archive in source order, using each line's ``stem`` as its output path prefix.

        A stem with many lines is split across multiple tasks, and therefore multiple files.
        """
        if self.root.names():
            raise FileExistsError(f"{self.root.uri} is not empty")
        sorted_lines = lines.hint("rebalance", "stem").sortWithinPartitions(
            "stem", *LINEAGE_COLUMNS
        )
        path = F.concat("stem", F.spark_partition_id().cast("string"), F.lit(".zst"))
        terminated_line = F.concat("line", F.lit("\n")).cast("binary")
        self._write(
            sorted_lines.select(path.alias("path"), terminated_line.alias("line")),
            file_tasks.pack_lines,
        )

    def _in_tasks(
        self, listed: MaterializedListing, task_fn: Callable, schema: pa.Schema
    ) -> DataFrame:
        return listed.placed(self.spark.sparkContext.defaultParallelism).mapInArrow(
            task_fn, from_arrow_schema(schema)
        )

    def _write(self, rows: DataFrame, task_fn: Callable) -> None:
        self.root.make()
        rows.mapInArrow(partial(task_fn, self._root), "path string").write.save(
            format="noop", mode="append"
        )


def _board(folder: Folder, seconds: float) -> ProgressStore | None:
    try:
        return ProgressStore(_resolve_arrow_root(folder.make(), None), seconds)
    except ValueError:
        log.warning(
            "tasks cannot reach %s through Arrow, so their counts are not logged while they run",
            folder.uri,
        )
        return None


def _resolve_arrow_root(
    root: Folder, file_system: fs.FileSystem | None
) -> file_tasks.ArchiveRoot:
    uri = urlsplit(root.qualified())
    if file_system is None and uri.scheme in ("s3", "s3a"):
        hadoop_conf = root.spark.sparkContext._jsc.hadoopConfiguration()
        file_system = fs.S3FileSystem(
            **{name: hadoop_conf.get(key) or None for name, key in _S3_SETTINGS.items()}
        )
    if file_system is not None:
        return file_tasks.ArchiveRoot(
            file_system,
            unquote(uri.path if uri.scheme == "hdfs" else uri.netloc + uri.path),
        )
    try:
        return file_tasks.ArchiveRoot(*fs.FileSystem.from_uri(root.qualified()))
    except (pa.ArrowException, OSError) as error:
        raise ValueError(
            f"Arrow cannot open {root.uri} by its URI alone; give the archive a file_system"
        ) from error
