"""Schema definitions for every table that the library reads or writes."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from threadmill.records import COMMENT, SUBMISSION

# The source file and line of a row. Sorting by these columns gives file order.
LINEAGE_COLUMNS = ("path", "line_no")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key.

    ``preserved`` columns keep their stored value when a row is updated. A ``traced`` table records
    each row's source dump line for lineage. ``partition`` is a SQL expression for a row's partition
    number. It must have a bounded range and, in a keyed table, depend only on the key.
    Files are sorted by the ``order`` column, which defaults to the first key column.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    preserved: tuple[str, ...] = ()
    traced: bool = False
    partition: str | None = None
    order: str | None = None

    @classmethod
    def of(
        cls, name: str, dtypes: Iterable[tuple[str, str]], key: tuple[str, ...] = ()
    ) -> TableSpec:
        """Build a spec from (column name, type) pairs, as returned by ``DataFrame.dtypes``."""
        return cls(name, ", ".join(map(" ".join, dtypes)), key)

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of every column, in schema order."""
        return dict(column.split() for column in re.split(r",\s+", self.ddl))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def updatable(self) -> list[str]:
        """The columns that an upsert overwrites."""
        return [name for name in self.types if name not in self.key + self.preserved]

    @property
    def sorted_by(self) -> str | None:
        return self.order or next(iter(self.key), None)

    def only(self, columns: Iterable[str]) -> TableSpec:
        """Return a copy of the spec with only the given columns, which must include the key."""
        return replace(
            self, ddl=", ".join(f"{name} {self.types[name]}" for name in columns)
        )

    def of_type(self, sql_type: str) -> list[str]:
        return [name for name, dtype in self.types.items() if dtype == sql_type]


# Ids increase over time, so an ingested batch spans only a few id prefixes (all but the last five characters).
_ID_PREFIX_BUCKET = "pmod(xxhash64(left(id, length(id) - 5)), 4096)"

SUBMISSIONS = TableSpec(
    "submissions",
    """id string, author string, created_utc timestamp, domain string, edited timestamp, is_self boolean,
    num_comments int, permalink string, retrieved_on timestamp, score bigint, selftext string,
    stickied boolean, subreddit string, subreddit_id string, title string, url string""",
    key=("id",),
    preserved=("subreddit_id",),
    traced=True,
    partition=_ID_PREFIX_BUCKET,
)
COMMENTS = TableSpec(
    "comments",
    """id string, author string, body string, created_utc timestamp, edited timestamp, link_id string,
    parent_id string, permalink string, retrieved_on timestamp, score int, subreddit string""",
    key=("id",),
    traced=True,
    partition=_ID_PREFIX_BUCKET,
)
SUMMARY = TableSpec(
    "summary",
    "id string, author string, created_utc timestamp, subreddit string",
    traced=True,
)

TABLE_SPEC_BY_KIND = {SUBMISSION: SUBMISSIONS, COMMENT: COMMENTS}

# Line numbers may have gaps, so the resume position is stored alongside the number of lines read.
LEDGER = TableSpec(
    "ledger",
    "path string, total_lines bigint, total_read bigint, is_done boolean, last_line_no bigint",
    key=("path",),
)
# The ledger's storage schema. A reader can seek to the compressed byte offset frame_offset, skipping frame_line_no
# lines, as long as the file's size and modification time still give the same file_stamp.
LEDGER_CHECKPOINTS = TableSpec(
    LEDGER.name,
    f"{LEDGER.ddl}, frame_offset bigint, frame_line_no bigint, file_stamp bigint",
)
# The first source line for each id in a commit, and whether the id was newly inserted.
RECEIPTS = TableSpec(
    "receipts",
    "path string, line_no bigint, id string, inserted boolean",
    key=LINEAGE_COLUMNS,
)
# The per-file high-water mark of a keyless table, so that a resumed load does not write duplicate rows.
LINE_CHECKPOINTS = TableSpec(
    "last_lines", "path string, last_line_no bigint", key=("path",)
)
# A line that is not valid UTF-8 is stored in raw_bytes instead of line.
QUARANTINE = TableSpec(
    "quarantine",
    "path string, line_no bigint, field string, reason string, line string, raw_bytes binary",
    key=("path", "line_no", "field"),
)
QUARANTINED_ROWS = TableSpec(
    "quarantined_rows",
    "id string, field string, reason string, row_json string",
    key=("id", "field"),
)
FAILED_FILES = TableSpec(
    "failed_files",
    "path string, n_bytes bigint, modified_at timestamp, error string",
    key=("path", "n_bytes", "modified_at"),
)
