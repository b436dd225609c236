"""Sessionize a stream of comments by author."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.forum import is_named
from threadmill.functions.times import DAY, is_plausible_time
from threadmill.layouts import TableSpec
from threadmill.operators.keys import union_all
from threadmill.operators.skew import lookup
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.streaming.live_table import LiveTable, partition_by_time
from threadmill.streaming.runner import ReplayFeed, replay_feeds, start
from threadmill.workspace import ScratchSpace

# One row per session, day and thread. A row with zero comments is a tombstone for one merged into another session.
_SESSION_THREADS = TableSpec(
    "author_sessions",
    "author string, session_start bigint, link_id string, last_comment bigint, n_comments bigint",
    key=("author", "session_start", "link_id"),
)
_SLOT_KEY = ["author", "day", "slot"]


class AuthorSessions:
    """Tracks sessions that end after more than ``gap_seconds`` of inactivity. Late comments can extend or merge them.

    Spark's session windows require a watermark, which would drop late comments, and send all of an
    author's rows to one task. Instead, each batch is merged into a table, rewriting only the affected
    sessions. Comments are pre-aggregated into gap-sized time slots, which cannot span two sessions,
    so even a continuously active account has few rows to sort.

    Stored sessions are split at midnight, so a batch reads only its own days. ``read`` merges them again.
    """

    def __init__(
        self, comments: DataFrame, warehouse: Warehouse, gap_seconds: int = 1800
    ):
        self._comments = comments.filter(is_plausible_time() & is_named())
        self._warehouse = warehouse
        self._gap = gap_seconds
        self._table = LiveTable(
            warehouse, partition_by_time(_SESSION_THREADS, "session_start")
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start(
            self._comments.writeStream.foreachBatch(self.add),
            self._warehouse,
            _SESSION_THREADS.name,
            interval,
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        fragments = (
            self._table.read()
            .filter("n_comments > 0")
            .withColumnRenamed("session_start", "first")
        )
        intervals = fragments.groupBy("author", "first").agg(
            F.max("last_comment").alias("last")
        )
        session_starts = self._with_merged_start(
            intervals, Window.partitionBy("author").orderBy("first")
        )
        cross_day_starts = session_starts.filter("merged_start < first").select(
            "author", "first", "merged_start"
        )
        joined = lookup(
            fragments, cross_day_starts, ["author", "first"], spread_by=["link_id"]
        )
        return joined.groupBy(
            "author", F.coalesce("merged_start", "first").alias("session_start")
        ).agg(
            F.max("last_comment").alias("session_end"),
            F.sum("n_comments").alias("n_comments"),
            F.count_distinct("link_id").alias("n_threads"),
        )

    def add(self, comments: DataFrame, batch_id: int) -> None:
        """Idempotently merge a batch into the sessions from earlier batches."""
        with ScratchSpace(self._warehouse.spark) as scratch:
            fragments = scratch.save(self._pieces(comments, batch_id))
            affected = lookup(
                fragments,
                self._touched_slots(fragments),
                _SLOT_KEY,
                "inner",
                spread_by=["link_id"],
            )
            upsert_and_tombstone_expr = """inline(array(
                (merged_start AS session_start, n_comments),
                (IF(is_new, merged_start, session_start) AS session_start, 0L AS n_comments)))"""
            updates = affected.selectExpr(
                "author", "link_id", "last_comment", upsert_and_tombstone_expr
            )
            changes = updates.groupBy(*_SESSION_THREADS.key).agg(
                F.max("last_comment").alias("last_comment"),
                F.sum("n_comments").alias("n_comments"),
            )
            self._table.upsert(changes, batch_id)

    def _pieces(self, comments: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate the batch by author, slot and thread, and union it with stored sessions for its authors and days."""
        created = F.unix_seconds("created_utc")
        comments = comments.withColumns(
            {"day": F.floor(created / DAY), "slot": F.floor(created / self._gap)}
        )
        incoming = comments.groupBy(*_SLOT_KEY, "link_id").agg(
            F.min(created).alias("session_start"),
            F.max(created).alias("last_comment"),
            F.count("*").alias("n_comments"),
        )
        days = {day for (day,) in comments.select("day").distinct().collect()}
        versions = self._table.versions(batch_id, days).withColumn(
            "day", F.floor(F.col("session_start") / DAY)
        )
        author_days = comments.select("author", "day").distinct()
        matched_versions = lookup(
            versions,
            author_days,
            author_days.columns,
            "left_semi",
            spread_by=_SESSION_THREADS.key,
        )
        existing = self._table.latest(matched_versions).filter("n_comments > 0")
        fragments = union_all(
            [
                existing.withColumn(
                    "slot", F.floor(F.col("session_start") / self._gap)
                ),
                incoming,
            ]
        )
        return fragments.withColumn("is_new", F.col("batch_id").isNull())

    def _touched_slots(self, fragments: DataFrame) -> DataFrame:
        """Return the ``merged_start`` of every slot that belongs to a session with new comments."""
        slots = fragments.groupBy(*_SLOT_KEY).agg(
            F.min("session_start").alias("first"),
            F.max("last_comment").alias("last"),
            F.bool_or("is_new").alias("is_new"),
        )
        return (
            self._with_merged_start(
                slots, Window.partitionBy("author", "day").orderBy("slot")
            )
            .withColumn(
                "is_touched",
                F.bool_or("is_new").over(
                    Window.partitionBy("author", "day", "merged_start")
                ),
            )
            .filter("is_touched")
            .select(*_SLOT_KEY, "merged_start")
        )

    def _with_merged_start(self, intervals: DataFrame, window: WindowSpec) -> DataFrame:
        """Add ``merged_start``, the start of the enclosing session, to each ``first`` to ``last`` activity interval."""
        idle_seconds = F.col("first") - F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_starts = intervals.withColumn(
            "opening", F.when(idle_seconds <= self._gap, None).otherwise(F.col("first"))
        )
        return with_starts.withColumn("merged_start", F.max("opening").over(window))


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored comments as a stream, with restarts, and sessionize them by author."""
    comments = Dataset(spark, data_dir).comments.select(
        "id", "author", "link_id", "created_utc"
    )
    with ScratchSpace(spark) as scratch:
        feed = ReplayFeed(comments, ["id"], scratch)
        sessions = AuthorSessions(feed.stream, Warehouse.in_workspace(spark))
        replay_feeds([feed], sessions.start)
    return sessions.read()
