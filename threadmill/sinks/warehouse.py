"""All tables of a single deployment."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill import layouts
from threadmill.folders import Folder
from threadmill.operators.screen import quarantine_rows
from threadmill.records import COMMENT, SUBMISSION
from threadmill.sinks.database import Database, DatabaseTable
from threadmill.sinks.ledger import Ledger
from threadmill.sinks.table import Table
from threadmill.workspace import run_concurrently, new_folder

log = logging.getLogger(__name__)


class Warehouse:
    """The target, ledger and quarantine tables under one root folder.

    If ``database`` is given, submissions, comments and summary are stored there instead. If ``keep_versions``
    is set, the Parquet tables delete superseded versions written by this instance; see ``Table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: Database | None = None,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.database = database
        self.ledger = Ledger(self.root / layouts.LEDGER.name, keep_versions)
        self._keep_versions = keep_versions
        self._tables: dict[layouts.TableSpec, Table] = {layouts.LEDGER: self.ledger}
        get_target_table = database.table if database else self.table
        self.submissions = get_target_table(layouts.SUBMISSIONS)
        self.comments = get_target_table(layouts.COMMENTS)
        self.summary = get_target_table(layouts.SUMMARY)
        self.by_kind = {SUBMISSION: self.submissions, COMMENT: self.comments}
        self.receipts = {
            kind: self.table(replace(layouts.RECEIPTS, name=f"{kind}_receipts"))
            for kind in self.by_kind
        }
        self.quarantine = self.table(layouts.QUARANTINE)
        self.failed_files = self.table(layouts.FAILED_FILES)

    @classmethod
    def in_workspace(
        cls,
        spark: SparkSession,
        database: Database | None = None,
        keep_versions: int | None = None,
    ) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder."""
        root = new_folder(spark, "warehouse").uri
        log.info("writing tables to %s", root)
        return cls(spark, root, database, keep_versions)

    def table(self, layout: layouts.TableSpec) -> Table:
        return self._tables.setdefault(
            layout, Table(self.root / layout.name, layout, self._keep_versions)
        )

    def loaded_tables(self) -> list[Table]:
        """Return the Parquet tables that loads write to."""
        targets = (
            () if self.database else (self.submissions, self.comments, self.summary)
        )
        return [
            *targets,
            self.ledger,
            self.quarantine,
            self.failed_files,
            *self.receipts.values(),
        ]

    @contextmanager
    def as_only_writer(self) -> Iterator[None]:
        """Assume the loaded tables have no other writers in this context, so each table's folder is listed once."""
        with ExitStack() as stack:
            for table in self.loaded_tables():
                stack.enter_context(table.as_only_writer())
            yield

    def merge_small_writes(self) -> None:
        """Compact small writes so that commit cost does not grow with the number of previous commits."""
        run_concurrently(
            self.spark,
            {
                table.layout.name: table.merge_small_writes
                for table in self.loaded_tables()
            },
        )

    def sort_by_id(self) -> None:
        """Sort imported Parquet tables by key where needed. This one-time rewrite avoids a full scan on every load."""
        run_concurrently(
            self.spark,
            {table.layout.name: table.sort_by_key for table in self.loaded_tables()},
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived table with ``df`` and return a DataFrame that reads from it."""
        table = self.table(layouts.TableSpec.of(name, df.dtypes))
        table.replace(df)
        return table.read()

    def quarantine_lines(self, validated_df: DataFrame) -> int:
        """Quarantine the ``violations`` of these lines, skipping any recorded by an earlier run."""
        return self.quarantine.insert_new(quarantine_rows(validated_df))

    def quarantined_rows(self, target: layouts.TableSpec) -> Table:
        """Return the quarantine table for rows that could not be migrated from other tables into ``target``."""
        return self.table(
            replace(layouts.QUARANTINED_ROWS, name=f"quarantined_{target.name}")
        )

    def quarantine_table_rows(
        self, target: layouts.TableSpec, validated_df: DataFrame
    ) -> int:
        """Quarantine each row's ``violations`` with its ``id`` and ``row_json``, skipping any already recorded."""
        return self.quarantined_rows(target).insert_new(
            validated_df.select("id", F.inline("violations"), "row_json")
        )

    def record_failures(self, failures_df: DataFrame, count: int) -> None:
        """Warn about corrupt or unreadable entries, and record each distinct state of an entry once."""
        if count:
            self.failed_files.insert_new(failures_df)
            log.warning(
                "%d damaged or unreadable entries were left out; see %s",
                count,
                self.failed_files.folder.uri,
            )

    def prepare(self) -> None:
        """Create any missing target tables, and log each table's size and deviations from its spec.

        Deviations never fail a load.
        """
        targets = (self.submissions, self.comments, self.summary)
        run_concurrently(
            self.spark,
            {table.layout.name: partial(_prepare_table, table) for table in targets},
        )


def _prepare_table(table: Table | DatabaseTable) -> None:
    table.create()
    for difference in table.differences():
        log.warning("%s departs from its layout: %s", table.layout.name, difference)
    stats = table.stats()
    log.info(
        "%s holds %d rows in %.3f GiB", table.layout.name, stats.row_count, stats.gib
    )
