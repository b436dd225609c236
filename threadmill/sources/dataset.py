"""Input tables for the built-in jobs, resolved by name within one folder."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadmill import layouts
from threadmill.folders import Folder
from threadmill.operators.allow_list import AllowList
from threadmill.operators.skew import spread
from threadmill.records import COMMENT, SUBMISSION
from threadmill.sinks.ledger import Ledger
from threadmill.sinks.table import (
    Table,
    read_with_inferred_schema,
    read_with_declared_schema,
)
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.archive import Archive
from threadmill.workspace import new_folder

log = logging.getLogger(__name__)

# Names of the tables in a data folder that hold the output of previous loads.
STORED_NAMES = {
    layouts.SUBMISSIONS: "stored_submissions",
    layouts.COMMENTS: "stored_comments",
    layouts.SUMMARY: "stored_summary",
    layouts.LEDGER: "load_ledger",
}


class Dataset:
    """A read-only folder with one ``<name>.parquet`` file or folder per table.

    The folder may also be a ``Warehouse`` root, in which case its tables are used as the stored tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = Folder(spark, data_dir)

    def has(self, name: str) -> bool:
        return self._location(name).exists()

    def locations(self, layout: layouts.TableSpec) -> list[str]:
        """Return the Parquet locations of a stored table, or an empty list if it does not exist."""
        if self.has(STORED_NAMES[layout]):
            return [self._location(STORED_NAMES[layout]).uri]
        if not self._folder.exists():
            raise FileNotFoundError(self._folder.uri)
        table = Table(self._folder / layout.name, layout)
        if not table.folder.exists():
            log.warning(
                "%s has no table %s, which is taken to be empty",
                self._folder.uri,
                STORED_NAMES[layout],
            )
        return table.locations()

    def stored(self, layout: layouts.TableSpec) -> DataFrame:
        """Read a stored table with its declared schema. A missing table is read as empty."""
        return read_with_declared_schema(self.spark, self.locations(layout), layout)

    def as_found(self, layout: layouts.TableSpec) -> DataFrame:
        """Read a stored table with the schema inferred from its files."""
        return read_with_inferred_schema(self.spark, self.locations(layout), layout)

    @cached_property
    def submissions(self) -> DataFrame:
        return self.stored(layouts.SUBMISSIONS)

    @cached_property
    def comments(self) -> DataFrame:
        return self.stored(layouts.COMMENTS)

    @cached_property
    def summary(self) -> DataFrame:
        return self.stored(layouts.SUMMARY)

    @cached_property
    def ledger(self) -> DataFrame:
        ledger = Ledger(self._folder / layouts.LEDGER.name)
        return ledger.read() if ledger.folder.exists() else self.stored(layouts.LEDGER)

    @property
    def by_kind(self) -> dict[str, DataFrame]:
        return {SUBMISSION: self.submissions, COMMENT: self.comments}

    @cached_property
    def dump_lines(self) -> DataFrame:
        """Lines from dump files that are already decompressed."""
        return self._read("dump_lines", "path string, line_no bigint, line string")

    @cached_property
    def lines(self) -> DataFrame:
        """``dump_lines`` with enough partitions to decode in parallel."""
        return spread(self.dump_lines, *layouts.LINEAGE_COLUMNS)

    @cached_property
    def archive_files(self) -> DataFrame:
        """Compressed dump files, one per row."""
        return self._read(
            "archive_files", "path string, arrived_at timestamp, content binary"
        )

    @cached_property
    def allow_list_entries(self) -> DataFrame:
        return self._read("allow_list", "subreddit string")

    @cached_property
    def allow_list(self) -> AllowList:
        return AllowList(self.allow_list_entries)

    @cached_property
    def legacy_comments(self) -> DataFrame:
        """The comments table of a legacy deployment, read with its inferred schema."""
        return self.spark.read.parquet(self._location("legacy_comments").uri)

    def archive(self) -> Archive:
        """Write ``archive_files`` as individual files in the cluster's shared folder and return the archive."""
        archive = Archive(self.spark, new_folder(self.spark, "archive").uri)
        archive.restore(self.archive_files)
        return archive

    def working_copy(
        self, *tables: layouts.TableSpec, keep_versions: int | None = None
    ) -> Warehouse:
        """Create a writable warehouse with shallow clones of the given stored tables. No data is copied."""
        warehouse = Warehouse.in_workspace(self.spark, keep_versions=keep_versions)
        for layout in tables:
            if locations := self.locations(layout):
                warehouse.table(layout).clone(locations)
        return warehouse

    def _location(self, name: str) -> Folder:
        return self._folder / f"{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(name).uri)
