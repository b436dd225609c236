"""Allow-list filtering for the subreddits to load."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.forum import community
from threadmill.layouts import LINEAGE_COLUMNS
from threadmill.operators.skew import lookup

# Tables with up to this many entries are inlined in the query plan as an IN predicate; larger ones are joined.
LONGEST_INLINE_LIST = 1000


class AllowList:
    """Allowed subreddit names, given as an iterable or a DataFrame with a ``subreddit`` column.

    Matching is case-insensitive and does not trim whitespace. Duplicates are ignored, and an empty list allows nothing.
    """

    def __init__(self, entries: DataFrame | Iterable[str]):
        if isinstance(entries, str):
            raise TypeError("give a list of subreddit names, not one string")
        self._table = None
        if isinstance(entries, DataFrame):
            head = entries.select("subreddit").take(LONGEST_INLINE_LIST + 1)
            if len(head) > LONGEST_INLINE_LIST:
                self._table = get_allowed_communities(entries).withColumn(
                    "listed", F.lit(True)
                )
                return
            entries = [row.subreddit for row in head]
        self._is_listed = F.col("community").isin(
            [F.lower(F.lit(name)) for name in dict.fromkeys(entries)]
        )

    def mark(
        self, rows: DataFrame, row_key: Sequence[str] = LINEAGE_COLUMNS
    ) -> DataFrame:
        """Add a non-null ``listed`` flag indicating whether each row's ``community`` is allowed."""
        if self._table is None:
            return rows.withColumn("listed", F.coalesce(self._is_listed, F.lit(False)))
        if rows.isStreaming:
            joined = rows.join(self._table, "community", "left")
        else:
            joined = lookup(rows, self._table, ["community"], spread_by=row_key)
        return joined.fillna({"listed": False})

    def keep(
        self, rows: DataFrame, row_key: Sequence[str] = LINEAGE_COLUMNS
    ) -> DataFrame:
        """Filter to rows from allowed communities."""
        return self.mark(rows, row_key).filter("listed").drop("listed")


def get_allowed_communities(entries: DataFrame) -> DataFrame:
    """Return one row per distinct ``community`` in a table of allow-list entries."""
    return entries.select(community()).distinct()
