"""A versioned Parquet table with atomic writes."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from threadmill.folders import Folder
from threadmill.layouts import LINE_CHECKPOINTS, LINEAGE_COLUMNS, TableSpec
from threadmill.operators.audit import (
    SchemaDifference,
    differences,
    empty_frame,
    parquet_stats,
)
from threadmill.operators.key_ranges import PruningBounds, prune_by_key_range
from threadmill.operators.keys import merge, union_all, exclude_existing_keys
from threadmill.session import fallback_settings
from threadmill.workspace import ScratchSpace, observe_metrics

_WRITE_NAME_PATTERN = re.compile(
    r"(\d{8})-(append|merge|update|compact|replace|clone)(?:-(\w+))?"
)
_SUCCESS_MARKER = "_SUCCESS"
_SOURCE = "_SOURCE"
_PARTITION = "part"
_EXTRAS = "_extras"

# Hidden lineage columns that a traced table stores in addition to its declared columns.
_ORIGIN_TYPES = {"_path": "string", "_line_no": "bigint"}

# A small batch can span hundreds of partition folders. Limit coalescing so one task does not create them serially.
_SMALL_TASK_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

# Lookups skip data by row group, so each file should contain several.
_ROW_GROUP_SETTING = "parquet.block.size"
_ROW_GROUP_BYTES = 16 << 20

# Merge appends once more than this many are small, either in absolute size or relative to later appends.
MOST_SMALL_WRITES = 8
SMALL_WRITE_BYTES = 32 << 20
_MAX_MERGE_BYTES = 8 << 30


class _WriteFolder:
    """The numbered folder of one write. No files are added after commit, so file system metadata is cached."""

    def __init__(self, table: Folder, name: re.Match):
        self.folder = table / name[0]
        self.number = int(name[1])
        self.action = name[2]
        self.label = name[3]
        self.adds_rows = self.action in ("append", "merge")
        self.first_number = (
            int(self.label)
            if self.label and self.action in ("merge", "update")
            else self.number
        )
        self._was_complete = False

    def is_complete(self) -> bool:
        self._was_complete = (
            self._was_complete or (self.folder / _SUCCESS_MARKER).exists()
        )
        return self._was_complete

    @cached_property
    def locations(self) -> list[str]:
        return (
            self.folder.read_text(_SOURCE).split("\n")
            if self.action == "clone"
            else [self.folder.uri]
        )

    @cached_property
    def partitions(self) -> dict[int, Folder] | None:
        """Partition folders by partition ID, or None if the write contains unpartitioned data."""
        names = self.folder.names()
        if _SOURCE in names or any(name.endswith(".parquet") for name in names):
            return None
        return {
            int(name.split("=")[1]): self.folder / name
            for name in names
            if name.startswith(f"{_PARTITION}=")
        }

    @cached_property
    def n_bytes(self) -> int:
        return self.folder.n_bytes()


class Table:
    """A table stored as one numbered subfolder of Parquet files per write.

    The current snapshot is the latest ``replace`` plus all later writes: an ``append`` adds rows, a
    ``merge`` supersedes consecutive appends, and an ``update`` supersedes either the partitions it contains
    or consecutive updates. A write is visible only after Spark commits it, so an interrupted job leaves
    the previous version readable and a table can be rewritten from itself. Only one writer may run at a time.

    Nothing is deleted unless ``keep_versions`` is set. Each write then deletes the folders written by this
    instance that are not needed by the current version or the ``keep_versions`` before it, which are
    retained for active readers. Cleanup of other folders is left to the owner; ``superseded`` lists them.
    """

    def __init__(
        self, folder: Folder, layout: TableSpec, keep_versions: int | None = None
    ):
        if keep_versions is not None and keep_versions < 0:
            raise ValueError("keep_versions cannot be negative")
        self.folder = folder
        self.layout = layout
        self._spark = folder.spark
        self._keep_versions = keep_versions
        self._known: dict[str, _WriteFolder] = {}
        self._made_here: set[str] = set()
        self._noted: list[_WriteFolder] | None = None

    @contextmanager
    def as_only_writer(self) -> Iterator[None]:
        """Cache the table's folder listing for the duration of the block. Requires exclusive write access."""
        is_nested, self._noted = self._noted is not None, self._writes()
        try:
            yield
        finally:
            if not is_nested:
                self._noted = None

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.folder.make()

    def clone(self, locations: list[str]) -> None:
        """Make the table a shallow clone of existing Parquet data. The source files are never modified."""
        write_folder = self._next_write("clone")
        write_folder.write_text(_SOURCE, "\n".join(locations))
        write_folder.write_text(_SUCCESS_MARKER, "")
        self._expire_after(write_folder)

    def version(self) -> int:
        """Return the version of the latest write, committed or not, or 0 if there are no writes."""
        return max((write.number for write in self._writes()), default=0)

    def locations(
        self, after_version: int = 0, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the table's Parquet paths, or only those that may contain ``partitions``, for any engine to read."""
        paths = []
        for write, live_partitions in self._holdings(after_version).items():
            selected = [
                part
                for part in live_partitions or ()
                if partitions is None or part in partitions
            ]
            is_full_scan = live_partitions is None or 0 < len(selected) == len(
                write.partitions
            )
            paths[:0] = (
                write.locations
                if is_full_scan
                else [write.partitions[part].uri for part in selected]
            )
        return paths

    def superseded(self, keep_versions: int = 0) -> list[str]:
        """List the folders that are safe to delete while retaining the current and ``keep_versions`` prior versions."""
        obsolete = self._unneeded(keep_versions)
        return [
            (write.folder if part is None else write.partitions[part]).uri
            for write, part in obsolete
        ]

    def read(
        self, with_origin: bool = False, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table with its declared schema, optionally adding lineage columns ``path`` and ``line_no``."""
        return read_with_declared_schema(
            self._spark, self.locations(partitions=partitions), self.layout, with_origin
        )

    def read_near(
        self,
        rows: DataFrame,
        columns: Sequence[str] = (),
        scratch: ScratchSpace | None = None,
    ) -> DataFrame:
        """Read a superset of the stored rows whose key appears in ``rows``, using partition and key-range pruning.

        Selects ``columns``, or all columns by default. ``scratch`` is used only by database tables.
        """
        key = self.layout.key
        partition_expr = self.layout.partition
        if (
            key
            and partition_expr
            and any(write.partitions for write in self._current_writes())
        ):
            bounds = PruningBounds.of(rows, key[0], partition_expr)
            return bounds.narrow(
                self.read(partitions=bounds.partitions).select(*columns or "*")
            )
        existing_df = self.read().select(*columns or "*")
        return prune_by_key_range(existing_df, rows, key[0]) if key else existing_df

    def read_for_rewrite(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read rows with lineage, packing any undeclared columns into a struct that is expanded on write."""
        extras = {
            name: sql_type
            for name, sql_type in self._found_types().items()
            if name not in self.layout.types
        }
        return read_with_declared_schema(
            self._spark,
            self.locations(partitions=partitions),
            self.layout,
            True,
            extras,
        )

    def written_since(self, version: int) -> DataFrame:
        """Read the rows written after ``version``, with lineage. Rows in expired folders are not included."""
        return read_with_declared_schema(
            self._spark, self.locations(version), self.layout, with_origin=True
        )

    def append(self, rows: DataFrame, label: str | None = None) -> int:
        """Append all rows and return the row count. A ``label`` lets a restarted writer detect a committed append."""
        return self._write(rows, f"append-{label}" if label else "append")

    def last_label(self) -> str | None:
        """Return the label of the latest committed write, ignoring merges."""
        non_merge_writes = (
            write
            for write in reversed(self._writes())
            if write.first_number == write.number
        )
        return next(
            (write.label for write in non_merge_writes if write.is_complete()), None
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        return self._write(rows, "replace")

    def insert_new(self, rows: DataFrame) -> int:
        """Insert rows whose key does not exist yet and return the inserted count. Input keys must be unique."""
        return self.append(
            exclude_existing_keys(
                rows, self.read_near(rows, self.layout.key), self.layout.key
            )
        )

    def upsert(self, rows: DataFrame) -> int:
        """Upsert rows by key and return the number of rows written. Input keys must be unique.

        Only the affected partitions are read and rewritten. Unpartitioned data is partitioned in the process.
        """

        def merge_into(existing_df: DataFrame) -> DataFrame:
            missing_columns = {
                field.name: F.lit(None).cast(field.dataType)
                for field in existing_df.schema
                if field.name not in rows.columns
            }
            preserved_columns = [
                name
                for name in existing_df.columns
                if name in (*self.layout.preserved, _EXTRAS)
            ]
            return merge(
                existing_df,
                rows.withColumns(missing_columns),
                self.layout.key,
                preserved_columns,
            )

        return self.rewrite_near(rows, merge_into)

    def rewrite_near(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Rewrite the partitions affected by ``rows`` using ``transform``, which must preserve all rows and columns."""
        partitions = self._partitions_of(rows) if self._is_all_partitioned() else None
        return self._write(
            transform(self.read_for_rewrite(partitions)),
            "replace" if partitions is None else "update",
        )

    def compact(
        self, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> int:
        """Compact partitions with appended data into evenly sized files, applying ``fold`` before writing."""
        if not self._is_all_partitioned():
            return self.replace(fold(self.read_for_rewrite()).hint("rebalance"))
        partitions = {
            part
            for write in self._current_writes()
            if write.adds_rows
            for part in write.partitions
        }
        return self._write(fold(self.read_for_rewrite(partitions)), "compact")

    def sort_by_key(self) -> int:
        """Partition and sort an externally created table so that lookups can skip most of its data.

        Returns the number of rows rewritten, or 0 if no rewrite is needed.
        """
        return (
            self.compact()
            if self.layout.partition and not self._is_all_partitioned()
            else 0
        )

    def merge_small_writes(self) -> int:
        """Merge appends or updates into one write once too many accumulate. Return the number of rows rewritten.

        This keeps the number of folders a reader must scan low, regardless of how many batches were written.
        """
        live_writes = self._current_writes()
        appends = list(takewhile(lambda write: write.adds_rows, live_writes))
        if len(appends) > MOST_SMALL_WRITES:
            return self._merge_additions(appends)
        updates = list(takewhile(lambda write: write.action == "update", live_writes))
        return self._merge_updates(updates) if len(updates) > MOST_SMALL_WRITES else 0

    def last_lines(self, lines: DataFrame | None = None) -> DataFrame:
        """Return the ``last_line_no`` ingested per ``path``, covering at least the paths in ``lines`` if given."""
        lineage_df = (
            self.read(with_origin=True)
            .filter("path IS NOT NULL")
            .selectExpr("path", "line_no AS last_line_no")
        )
        checkpoints_df = union_all(
            [
                (
                    lineage_df
                    if lines is None
                    else prune_by_key_range(lineage_df, lines, "path")
                ),
                self._kept_marks().read(),
            ]
        )
        return checkpoints_df.groupBy("path").agg(
            F.max("last_line_no").alias("last_line_no")
        )

    def keep_last_lines(self) -> None:
        """Checkpoint ``last_lines`` to a separate table before a rewrite that drops row lineage."""
        self._kept_marks().replace(self.last_lines())

    def differences(self) -> list[SchemaDifference]:
        """Return the differences between the Parquet schema and the declared schema."""
        return differences(self._found_types(), self.layout.types)

    def stats(self) -> Row:
        """Return the table's ``row_count``, ``n_bytes`` and ``gib``."""
        return parquet_stats(self._spark, self.locations()).first()

    def _merge_additions(self, appends: list[_WriteFolder]) -> int:
        """Merge appends that are small or at most twice the total size of newer ones, to limit write amplification."""
        selected, total_bytes = [], 0
        for write in appends:
            if write.n_bytes > min(
                max(SMALL_WRITE_BYTES, 2 * total_bytes), _MAX_MERGE_BYTES - total_bytes
            ):
                break
            selected.append(write)
            total_bytes += write.n_bytes
        if len(selected) <= MOST_SMALL_WRITES:
            return 0
        df = self.written_since(selected[-1].first_number - 1)
        return self._write(df.hint("rebalance"), f"merge-{selected[-1].first_number}")

    def _merge_updates(self, updates: list[_WriteFolder]) -> int:
        """Merge the longest run whose live data is small or at most a third of it, as only live data is copied."""
        partitions_by_write, n_selected, total_bytes, live_bytes = (
            self._holdings(),
            0,
            0,
            0,
        )
        for n_seen, write in enumerate(updates, 1):
            total_bytes += write.n_bytes
            live_bytes += write.n_bytes if partitions_by_write[write] else 0
            if live_bytes <= max(SMALL_WRITE_BYTES, total_bytes // 3):
                n_selected = n_seen
        if n_selected <= MOST_SMALL_WRITES:
            return 0
        partitions = {
            part
            for write in updates[:n_selected]
            for part in partitions_by_write[write]
        }
        return self._write(
            self.read_for_rewrite(partitions),
            f"update-{updates[n_selected - 1].first_number}",
        )

    def _writes(self) -> list[_WriteFolder]:
        if (cached_writes := self._noted) is not None:
            return list(cached_writes)
        matches = filter(None, map(_WRITE_NAME_PATTERN.fullmatch, self.folder.names()))
        self._known = {
            match[0]: self._known.get(match[0]) or _WriteFolder(self.folder, match)
            for match in matches
        }
        return list(self._known.values())

    def _current_writes(
        self, after_version: int = 0, at_version: float = math.inf
    ) -> list[_WriteFolder]:
        """Return committed writes that may have live rows, newest first. Compaction supersedes all earlier appends."""
        live_writes = []
        is_compacted = False
        upper_bound = at_version + 1
        for write in reversed(self._writes()):
            in_range = after_version < write.first_number and write.number < upper_bound
            if (
                in_range
                and not (is_compacted and write.adds_rows)
                and write.is_complete()
            ):
                live_writes.append(write)
                is_compacted = is_compacted or write.action == "compact"
                upper_bound = write.first_number
                if write.action in ("replace", "clone"):
                    break
        return live_writes

    def _holdings(
        self, after_version: int = 0, at_version: float = math.inf
    ) -> dict[_WriteFolder, list[int] | None]:
        """Map each current write to its live (not superseded) partitions, or to None if it is unpartitioned."""
        partitions_by_write, superseded = {}, set()
        for write in self._current_writes(after_version, at_version):
            partitions = write.partitions if self.layout.partition else None
            partitions_by_write[write] = partitions and [
                part for part in partitions if part not in superseded
            ]
            if not write.adds_rows:
                superseded.update(partitions or ())
        return partitions_by_write

    def _unneeded(
        self, keep_versions: int
    ) -> Iterator[tuple[_WriteFolder, int | None]]:
        """Yield ``(write, None)`` for superseded writes and ``(write, partition)`` for other superseded partitions.

        A ``replace`` or compaction is retained even when empty, as long as it is needed to supersede earlier writes.
        """
        writes = self._writes()
        retained_versions = [write.number for write in writes if write.is_complete()][
            -1 - keep_versions :
        ]
        min_version = min(retained_versions, default=0)
        partitions_by_write = self._holdings(at_version=min_version)
        for write in takewhile(lambda write: write.number < min_version, writes):
            live_partitions = partitions_by_write.get(write, [])
            if live_partitions is None:
                continue
            if live_partitions or (
                write in partitions_by_write and write.action in ("replace", "compact")
            ):
                yield from [
                    (write, part)
                    for part in write.partitions.keys() - set(live_partitions)
                ]
            else:
                yield write, None

    def _expire_after(self, written: Folder) -> None:
        if self._keep_versions is None:
            return
        self._made_here.add(written.uri)
        for write, part in list(self._unneeded(self._keep_versions)):
            if write.folder.uri in self._made_here:
                expired_folder = (
                    write.folder if part is None else write.partitions.pop(part)
                )
                file_system, path = expired_folder.on_jvm()
                file_system.delete(path, True)
                self._made_here.discard(expired_folder.uri)
                if part is None and self._noted is not None:
                    self._noted.remove(write)

    def _is_all_partitioned(self) -> bool:
        return bool(self.layout.partition) and all(
            write.partitions is not None for write in self._current_writes()
        )

    def _partitions_of(self, rows: DataFrame) -> set[int]:
        return {
            part
            for (part,) in rows.selectExpr(self.layout.partition).distinct().collect()
        }

    def _found_types(self) -> dict[str, str]:
        """Infer column types from the latest clone or rewrite, which has all undeclared columns. Appends have none."""
        base_writes = (
            write
            for write in self._current_writes()
            if not write.adds_rows and write.partitions != {}
        )
        base = next(base_writes, None)
        return dict(
            read_with_inferred_schema(
                self._spark, base.locations if base else [], self.layout
            ).dtypes
        )

    def _kept_marks(self) -> Table:
        return Table(self.folder / LINE_CHECKPOINTS.name, LINE_CHECKPOINTS)

    def _next_write(self, action: str) -> Folder:
        match = _WRITE_NAME_PATTERN.fullmatch(f"{self.version() + 1:08d}-{action}")
        if match is None:
            raise ValueError(
                f"a label may have only letters, digits and underscores: {action!r}"
            )
        write = self._known[match[0]] = _WriteFolder(self.folder, match)
        if self._noted is not None:
            self._noted.append(write)
        return write.folder

    def _write(self, rows: DataFrame, action: str) -> int:
        select_exprs = [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.layout.types.items()
        ]
        if self.layout.traced and "line_no" in rows.columns:
            select_exprs += [
                f"{name} AS {hidden_name}"
                for name, hidden_name in zip(LINEAGE_COLUMNS, _ORIGIN_TYPES)
            ]
        if _EXTRAS in rows.columns:
            select_exprs.append(f"{_EXTRAS}.*")
        rows = rows.selectExpr(*select_exprs)
        partition_columns = []
        if self.layout.partition:
            rows = rows.withColumn(_PARTITION, F.expr(self.layout.partition)).hint(
                "rebalance", _PARTITION
            )
            partition_columns = [_PARTITION]
        observed_df, observation = observe_metrics(rows, rows=F.count("*"))
        if self.layout.sorted_by:
            observed_df = observed_df.sortWithinPartitions(
                *partition_columns, self.layout.sorted_by
            )
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            _ROW_GROUP_SETTING: rows.sparkSession.conf.get(
                _ROW_GROUP_SETTING, str(_ROW_GROUP_BYTES)
            ),
        }
        write_folder = self._next_write(action)
        with fallback_settings(
            rows.sparkSession, _SMALL_TASK_SETTINGS if partition_columns else {}
        ):
            observed_df.write.options(**options).parquet(
                write_folder.uri, partitionBy=partition_columns
            )
        self._expire_after(write_folder)
        return observation.get["rows"]


def read_with_declared_schema(
    spark: SparkSession,
    locations: list[str],
    layout: TableSpec,
    with_origin: bool = False,
    extras: dict | None = None,
) -> DataFrame:
    """Read Parquet data with the declared schema, avoiding schema inference."""
    include_lineage = with_origin and layout.traced
    quoted_extras = {
        "`" + name.replace("`", "``") + "`": sql_type
        for name, sql_type in (extras or {}).items()
    }
    schema = layout.types | (_ORIGIN_TYPES if include_lineage else {})
    df = (
        _scan(spark, locations, schema | quoted_extras)
        if locations
        else empty_frame(spark, schema | quoted_extras)
    )
    if quoted_extras:
        df = df.select(*schema, F.struct(*quoted_extras).alias(_EXTRAS))
    return (
        df.withColumnsRenamed(dict(zip(_ORIGIN_TYPES, LINEAGE_COLUMNS)))
        if include_lineage
        else df
    )


def _scan(
    spark: SparkSession, locations: list[str], types: dict[str, str]
) -> DataFrame:
    """Read Parquet data with capped listing parallelism, since Spark defaults to one listing task per folder."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with fallback_settings(spark, listing_conf):
        return spark.read.schema(", ".join(map(" ".join, types.items()))).parquet(
            *locations, recursiveFileLookup=True
        )


def read_with_inferred_schema(
    spark: SparkSession, locations: list[str], layout: TableSpec
) -> DataFrame:
    """Read Parquet data with an inferred schema, falling back to the declared schema if ``locations`` is empty."""
    if not locations:
        return empty_frame(spark, layout.types)
    return spark.read.parquet(*locations, recursiveFileLookup=True).drop(*_ORIGIN_TYPES)
