"""Join the submission and comment streams to find the comments posted in each thread's first hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.forum import SUBMISSION_PREFIX, community, extract_linked_id
from threadmill.functions.times import DAY, HOUR, is_plausible_time
from threadmill.layouts import TableSpec
from threadmill.operators.keys import union_all
from threadmill.operators.skew import lookup
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.streaming.live_table import (
    BATCHES_PER_COMPACTION,
    BatchLog,
    partition_by_time,
)
from threadmill.streaming.runner import ReplayFeed, replay_feeds, start
from threadmill.workspace import ScratchSpace

# Rows with a null comment_id are submissions.
_ARRIVALS = TableSpec(
    "early_comment_arrivals",
    "submission_id string, community string, comment_id string, author string, created bigint",
)
_MATCHES = TableSpec(
    "early_comments",
    "comment_id string, submission_id string, community string, author string, delay_seconds bigint",
    partition=f"batch_id div {BATCHES_PER_COMPACTION}",
)


class EarlyComments:
    """Writes each comment posted within ``seconds`` of its submission exactly once, after both have arrived.

    Either side can arrive arbitrarily late, so state can never be evicted. Spark's stream-stream
    join would keep all of it in the state store, with an entire thread under one key. Instead, a
    narrow row per record is appended to a Parquet table partitioned by creation time. Each batch
    is joined only to the days it can match, with hot threads salted to mitigate skew.
    """

    def __init__(
        self,
        submissions: DataFrame,
        comments: DataFrame,
        warehouse: Warehouse,
        seconds: int = HOUR,
    ):
        created = F.unix_seconds("created_utc").alias("created")
        threads = submissions.filter(is_plausible_time()).select(
            F.col("id").alias("submission_id"), community(), created
        )
        comment_rows = comments.filter(is_plausible_time()).select(
            extract_linked_id("link_id", SUBMISSION_PREFIX).alias("submission_id"),
            F.col("id").alias("comment_id"),
            "author",
            created,
        )
        self._both = union_all(
            [threads, comment_rows.filter("submission_id IS NOT NULL")]
        )
        self._warehouse = warehouse
        self._seconds = seconds
        self._arrivals = BatchLog(warehouse, partition_by_time(_ARRIVALS, "created"))
        self._matches = BatchLog(warehouse, _MATCHES)

    def start(self, interval: str | None = None) -> StreamingQuery:
        return start(
            self._both.writeStream.foreachBatch(self._add),
            self._warehouse,
            _MATCHES.name,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the matches from all completed batches."""
        return self._matches.read().drop("batch_id")

    def _add(self, posts: DataFrame, batch_id: int) -> None:
        self._arrivals.append(posts, batch_id)
        new_posts = self._arrivals.last_batch()
        is_new = F.col("batch_id") == batch_id
        time_bound = F.col("created") + F.when(
            F.col("comment_id").isNull(), self._seconds
        ).otherwise(-self._seconds)
        days = new_posts.select(
            F.explode(
                F.sequence(F.floor(F.col("created") / DAY), F.floor(time_bound / DAY))
            )
        ).distinct()
        candidates = self._arrivals.read({day for (day,) in days.collect()})
        matches = [
            self._match(new_posts, threads=candidates),
            self._match(candidates.filter(~is_new), threads=new_posts),
        ]
        self._matches.append(union_all(matches), batch_id)

    def _match(self, comments: DataFrame, threads: DataFrame) -> DataFrame:
        comments = comments.filter("comment_id IS NOT NULL").drop("community")
        threads = threads.filter("comment_id IS NULL").selectExpr(
            "submission_id", "community", "created AS opened"
        )
        joined = lookup(
            comments, threads, ["submission_id"], "inner", spread_by=["comment_id"]
        )
        with_delay = joined.withColumn(
            "delay_seconds", F.col("created") - F.col("opened")
        )
        return with_delay.filter(F.col("delay_seconds").between(0, self._seconds))


def stream_early_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both stored tables as streams, with restarts, and join each submission to its first-hour comments."""
    dataset = Dataset(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        submission_feed = ReplayFeed(
            dataset.submissions.select("id", "subreddit", "created_utc"),
            ["id"],
            scratch,
        )
        comment_feed = ReplayFeed(
            dataset.comments.select("id", "link_id", "author", "created_utc"),
            ["id"],
            scratch,
        )
        early_comments = EarlyComments(
            submission_feed.stream, comment_feed.stream, Warehouse.in_workspace(spark)
        )
        replay_feeds([submission_feed, comment_feed], early_comments.start)
    return early_comments.read()
