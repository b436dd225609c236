"""Load dump lines into warehouse tables.

Lines are decoded once into a staging table that holds only the values to be written. The target
tables are then written concurrently from it, and checkpoints are saved to the ledger last. Every
write is idempotent, so a run that fails at any point can safely be restarted.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.layouts import TABLE_SPEC_BY_KIND, LINEAGE_COLUMNS, SUMMARY
from threadmill.operators import progress
from threadmill.operators.allow_list import AllowList
from threadmill.operators.decode import filter_by_kind
from threadmill.operators.keys import (
    first_per_key,
    last_per_key,
    split_by_incoming_keys,
    exclude_existing_keys,
)
from threadmill.operators.normalize import to_table_rows
from threadmill.operators.screen import (
    belongs_in_summary,
    evidence,
    quarantine_rows,
    screen,
)
from threadmill.operators.skew import lookup
from threadmill.records import FORMATS
from threadmill.sinks.database import DatabaseTable
from threadmill.sinks.table import Table
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.file_tasks import SPLIT_BYTES
from threadmill.sources.live_counts import reporting_tasks
from threadmill.workspace import ScratchSpace, run_concurrently

log = logging.getLogger(__name__)

# Columns that route a staged line to its target tables.
_TARGET_COLUMNS = ("kind", "loadable", "rejected", "in_summary")


class RejectedLinesError(Exception):
    """Raised when a line is rejected with ``on_error="fail"``. Nothing in the current commit is written."""


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    kind
        Load only ``submission`` or only ``comment`` lines; both if None.
    on_conflict
        Which record to keep for a duplicate id. ``ignore``: the existing row, else the first line in file order.
        ``update``: the last line, regardless of timestamp. ``newest``: the most recently retrieved record.
    skip_existing
        Filter out existing ids in Spark before writing, which reduces database load when most of
        the input is already stored. Cannot be combined with updates.
    on_error
        ``quarantine`` quarantines rejected lines, ``refuse_file`` leaves their entire files pending, and
        ``fail`` raises before anything in the commit is written.
    summary
        Also append every submission, regardless of subreddit, to the summary table.
    receipts
        Record whether each id in a commit is new before writing it. Implies ``skip_existing``.
    stage_bytes
        Approximate compressed bytes per archive stage. Each stage is decompressed while the previous one loads.
    part_bytes
        Approximate compressed bytes per split when a large multi-frame zstd file is decompressed in parallel.
    lines_per_mark
        Number of lines between a file's progress marks, where progress is logged and can be checkpointed.
    marks_per_commit
        Commit after this many mid-file progress marks (default: two per core) and at the end of each stage.
        Files that may be refused are committed whole.
    report_seconds
        Interval for logging the decompressed line count and decoding progress.
    max_lines_per_file
        Advance each file's line offset by at most this much per run.
    ignore_unknown_fields
        Accept records with fields that are not in the schema.
    keep_subreddit_id
        Populate ``subreddit_id`` for new submissions instead of leaving it null.
    """

    kind: str | None = None
    on_conflict: str = "ignore"
    skip_existing: bool = False
    on_error: str = "quarantine"
    summary: bool = False
    max_lines_per_file: int | None = None
    ignore_unknown_fields: bool = False
    keep_subreddit_id: bool = False
    stage_bytes: int = 1 << 40
    lines_per_mark: int = 1_000_000
    marks_per_commit: int | None = None
    report_seconds: float = 30.0
    receipts: bool = False
    part_bytes: int = SPLIT_BYTES

    def __post_init__(self) -> None:
        choices = {
            "kind": (None, *FORMATS),
            "on_conflict": ("ignore", "update", "newest"),
            "on_error": ("quarantine", "refuse_file", "fail"),
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )
        if (self.skip_existing or self.receipts) and self.on_conflict != "ignore":
            raise ValueError("a load cannot both update existing ids and skip them")
        size_options = (
            "stage_bytes",
            "part_bytes",
            "lines_per_mark",
            "marks_per_commit",
            "max_lines_per_file",
        )
        for name in (*size_options, "report_seconds"):
            if getattr(self, name) is not None and getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        if self.max_lines_per_file and self.on_error == "refuse_file":
            raise ValueError(
                "a file that is loaded all or nothing cannot be committed in stages"
            )


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a run or commit. ``written`` counts rows per table; ``kept`` counts lines, including duplicate ids.

    ``open_file`` is the path of the partially loaded file if the commit ended mid-file.
    """

    processed: int
    kept: int
    rejected: int
    written: dict[str, int]
    elapsed_seconds: float
    failed_files: int = 0
    open_file: str | None = None


@dataclass(frozen=True)
class Batch:
    """The staged lines of one run and the paths of any refused files."""

    lines: DataFrame
    counts: dict[str, int]
    kinds_with_rows: list[str]
    refused_files: DataFrame | None
    started: float
    scratch: ScratchSpace
    by_target: bool = False

    @property
    def suspect_lines(self) -> DataFrame:
        """Quarantine candidates: only the rejected lines if staging is partitioned by target, otherwise all lines."""
        return self.lines.filter("rejected") if self.by_target else self.lines

    @property
    def accepted_lines(self) -> DataFrame:
        if self.refused_files is None:
            return self.lines
        return lookup(
            self.lines, self.refused_files, ["path"], "left_anti", spread_by=["line_no"]
        )


class Loader:
    """Loads lines (``path``, ``line_no``, ``line``) into a warehouse, creating any missing tables."""

    def __init__(
        self,
        warehouse: Warehouse,
        allow_list: AllowList,
        options: LoadOptions | None = None,
    ):
        self.warehouse = warehouse
        self.allow_list = allow_list
        self.options = options or LoadOptions()
        self._kinds = [self.options.kind] if self.options.kind else list(FORMATS)
        for table in self.targets:
            table.create()

    @property
    def targets(self) -> list[Table | DatabaseTable]:
        keyed_tables = [self.warehouse.by_kind[kind] for kind in self._kinds]
        return (
            [*keyed_tables, self.warehouse.summary]
            if self.options.summary
            else keyed_tables
        )

    def load(self, lines: DataFrame) -> LoadReport:
        """Load all lines without reading or saving checkpoints."""
        with self.stage(lines) as batch:
            return self.write(batch)

    def resume(self, lines: DataFrame) -> LoadReport:
        """Load the lines not yet covered by the ledger, then save new checkpoints."""
        with self.stage(self.pending(lines), by_target=True) as batch:
            report = self.write(batch, resumed=True)
            ledger = self.warehouse.ledger.read()
            files = filter_by_kind(progress.last_line_numbers(lines), self.options.kind)
            line_ranges = progress.next_spans(
                files, ledger, self.options.max_lines_per_file
            )
            self.save_progress(
                batch, progress.advance_checkpoints(ledger, line_ranges, batch.lines)
            )
        self.warehouse.merge_small_writes()
        return report

    def pending(self, lines: DataFrame) -> DataFrame:
        """Return the lines to process in a resumed run."""
        return progress.pending_lines(
            lines, self.warehouse.ledger.read(), self.options.max_lines_per_file
        )

    @contextmanager
    def stage(self, lines: DataFrame, by_target: bool = False) -> Iterator[Batch]:
        """Validate, convert and stage the lines. The batch is readable until the ``with`` block exits.

        ``by_target`` partitions the staged data by target table, so each write scans only its own lines. This
        creates more files but pays off for non-empty tables, whose writes scan their lines several times.
        """
        start_time = time.monotonic()
        with ScratchSpace(self.warehouse.spark, "staged") as scratch:
            save = (
                partial(scratch.save_partitioned, by=_TARGET_COLUMNS)
                if by_target
                else scratch.save_measured
            )
            with reporting_tasks(
                self.warehouse.spark, "decoding", self.options.report_seconds
            ):
                staged, counts = save(
                    self._screened(lines),
                    processed=F.count("*"),
                    kept=F.count_if("loadable"),
                    rejected=F.count_if("rejected"),
                    kinds=F.collect_set(F.when(F.col("loadable"), F.col("kind"))),
                )
            kinds_with_rows, refused_files = counts.pop("kinds"), None
            if counts["rejected"] and self.options.on_error == "fail":
                first_error = (
                    quarantine_rows(staged)
                    .select(*LINEAGE_COLUMNS, "field", "reason")
                    .orderBy(*LINEAGE_COLUMNS, "field")
                    .first()
                )
                raise RejectedLinesError(
                    f"{counts['rejected']} lines are rejected; the first is {first_error.asDict()}"
                )
            if counts["rejected"] and self.options.on_error == "refuse_file":
                refused_files = scratch.save(
                    staged.filter("rejected").select("path").distinct()
                )
            yield Batch(
                staged,
                counts,
                kinds_with_rows,
                refused_files,
                start_time,
                scratch,
                by_target,
            )

    def write(
        self,
        batch: Batch,
        resumed: bool = False,
        order: Sequence[str] = LINEAGE_COLUMNS,
    ) -> LoadReport:
        """Write a batch to the target tables and the quarantine; ``order`` is the sort order for deduplicating ids.

        The summary table has no key. A ``resumed`` run skips lines that are already in it, because
        a previous run may have stopped between writing and checkpointing.
        """
        writes = {
            TABLE_SPEC_BY_KIND[kind].name: partial(self._write_kind, batch, kind, order)
            for kind in self._kinds
        }
        if self.options.summary:
            writes[SUMMARY.name] = partial(
                self.write_summary, batch.accepted_lines, resumed
            )
        if batch.counts["rejected"]:
            writes["quarantine"] = partial(
                self.warehouse.quarantine_lines, batch.suspect_lines
            )
        written = run_concurrently(self.warehouse.spark, writes)
        elapsed = time.monotonic() - batch.started
        log.info("lines %s gave rows %s in %.1f s", batch.counts, written, elapsed)
        return LoadReport(**batch.counts, written=written, elapsed_seconds=elapsed)

    def write_summary(self, staged: DataFrame, resumed: bool) -> int:
        """Append the staged summary rows; if ``resumed``, only those past each file's high-water mark."""
        summary = self.warehouse.summary
        rows = staged.filter("in_summary")
        if resumed:
            with_high_water_mark = lookup(
                rows, summary.last_lines(rows), ["path"], spread_by=["line_no"]
            )
            rows = with_high_water_mark.filter(
                "last_line_no IS NULL OR line_no > last_line_no"
            )
        return summary.append(rows)

    def save_progress(self, batch: Batch, checkpoints: DataFrame) -> None:
        """Append checkpoints for the written lines to the ledger. Refused files are not advanced."""
        if batch.refused_files is not None:
            checkpoints = checkpoints.join(batch.refused_files, "path", "left_anti")
        self.warehouse.ledger.append(checkpoints)

    def _screened(self, lines: DataFrame) -> DataFrame:
        """Return one row per line with its validation result, its id, and only the values a target table needs."""
        options = self.options
        validated = screen(
            lines,
            self.allow_list,
            options.kind,
            options.ignore_unknown_fields,
            options.keep_subreddit_id,
        )
        validated = validated.withColumn(
            "in_summary", belongs_in_summary() & F.lit(options.summary)
        )
        if self.warehouse.database:
            validated = self._reject_unfit(validated)
        columns = dict.fromkeys(
            name for kind in self._kinds for name in TABLE_SPEC_BY_KIND[kind].columns
        )
        conditions = {
            name: "loadable OR in_summary" if name in SUMMARY.columns else "loadable"
            for name in columns
        }
        conditions["id"] = "valid"
        return validated.select(
            *(name for name in lines.columns if name != "line"),
            *(
                "kind",
                "loadable",
                "rejected",
                "in_summary",
                F.octet_length("line").alias("n_bytes"),
                *evidence(),
            ),
            *(
                F.expr(f"IF({condition}, {name}, NULL) AS {name}")
                for name, condition in conditions.items()
            ),
        )

    def _reject_unfit(self, validated: DataFrame) -> DataFrame:
        """Reject rows the database cannot store, so they cannot displace a valid row during deduplication."""
        find_violations = self.warehouse.database.unfit_values
        table_violations = (
            F.when(
                F.col("loadable") & (F.col("kind") == kind),
                find_violations(TABLE_SPEC_BY_KIND[kind]),
            )
            for kind in self._kinds
        )
        summary_violations = F.when(
            F.col("in_summary"), find_violations(SUMMARY)
        ).otherwise(F.array())
        is_storable = F.size("unfit") == 0
        return validated.withColumn(
            "unfit", F.coalesce(*table_violations, summary_violations)
        ).withColumns(
            {
                "loadable": F.col("loadable") & is_storable,
                "rejected": F.col("rejected") | ~is_storable,
                "in_summary": F.col("in_summary") & (F.size(summary_violations) == 0),
                "violations": F.concat("violations", "unfit"),
            }
        )

    def _write_kind(self, batch: Batch, kind: str, order: Sequence[str]) -> int:
        if kind not in batch.kinds_with_rows:
            return 0
        table = self.warehouse.by_kind[kind]
        on_conflict = self.options.on_conflict
        key = table.layout.key
        rows = to_table_rows(batch.accepted_lines.filter("loadable"), kind, extra=order)
        if on_conflict == "update":
            return table.upsert(last_per_key(rows, key, order))
        if on_conflict == "newest":
            existing = table.read_near(rows, [*key, "retrieved_on"], batch.scratch)
            return table.upsert(_filter_newer_than_stored(rows, existing, order))
        deduplicated = first_per_key(rows, key, order)
        if self.options.receipts:
            existing_keys = table.read_near(rows, key, batch.scratch).withColumn(
                "inserted", F.lit(False)
            )
            deduplicated = batch.scratch.save(
                deduplicated.join(existing_keys, list(key), "left").fillna(
                    {"inserted": True}
                )
            )
            # A retried commit sees its own rows as existing, so keep the receipts from its first attempt.
            self.warehouse.receipts[kind].insert_new(deduplicated)
            deduplicated = deduplicated.filter("inserted")
        elif self.options.skip_existing:
            deduplicated = exclude_existing_keys(
                deduplicated, table.read_near(rows, key, batch.scratch), key
            )
        return table.insert_new(deduplicated)


def _filter_newer_than_stored(
    rows: DataFrame, existing: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return the latest record per id, unless the existing row is at least as recent.

    Records are compared by ``retrieved_on``, with null treated as the oldest.
    """
    retrieved_at = F.unix_seconds("retrieved_on")
    latest = first_per_key(rows, ["id"], [-retrieved_at, *order])
    candidate_matches, _ = split_by_incoming_keys(
        existing.select("id", retrieved_at.alias("stored_at")), rows, ["id"]
    )
    joined = latest.join(candidate_matches, "id", "left")
    return joined.filter(
        F.col("stored_at").isNull() | (retrieved_at > F.col("stored_at"))
    ).drop("stored_at")
