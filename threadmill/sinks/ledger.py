"""Persistent progress tracking for all loads. Each commit appends checkpoints only for the input it read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.folders import Folder
from threadmill.layouts import LEDGER, LEDGER_CHECKPOINTS
from threadmill.operators.keys import last_per_key
from threadmill.sinks.table import Table


class Ledger(Table):
    """A table of checkpoints, each cumulative from the start of its file. The furthest is the file's position."""

    def __init__(self, folder: Folder, keep_versions: int | None = None):
        super().__init__(folder, LEDGER_CHECKPOINTS, keep_versions)

    def marks(self) -> DataFrame:
        """Return all committed checkpoints."""
        return super().read()

    def positions(self) -> DataFrame:
        """Return the furthest checkpoint for each file, including the frame from which a reader can resume."""
        if not any(write.adds_rows for write in self._current_writes()):
            return self.marks()
        return last_per_key(
            self.marks(), LEDGER.key, ["is_done", "total_lines", "last_line_no"]
        )

    def read(self) -> DataFrame:
        """Return one row per file with the ``LEDGER`` schema."""
        return self.positions().select(*LEDGER.columns)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the ledger. The input must have the ``LEDGER`` schema and one row per file."""
        missing_columns = {
            name: F.lit(None)
            for name in LEDGER_CHECKPOINTS.columns
            if name not in rows.columns
        }
        return super().replace(rows.withColumns(missing_columns))
