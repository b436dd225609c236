"""Tables updated incrementally from a stream of dump lines, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.times import HOUR, is_plausible_time, timestamps_to_seconds
from threadmill.layouts import LINEAGE_COLUMNS, TableSpec
from threadmill.operators.allow_list import AllowList
from threadmill.operators.keys import last_per_key
from threadmill.operators.normalize import to_table_rows
from threadmill.operators.screen import loadable_records, screen
from threadmill.records import COMMENT, SUBMISSION
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.streaming.live_table import BatchLog, LiveAggregate
from threadmill.streaming.runner import ReplayFeed, replay_feeds, start
from threadmill.workspace import ScratchSpace


def latest_submissions(
    lines: DataFrame, allow_list: AllowList, warehouse: Warehouse
) -> LiveAggregate:
    """Track the most recently retrieved version of each submission. Ties go to the last line in file order."""
    rows = to_table_rows(loadable_records(lines, allow_list, SUBMISSION), SUBMISSION)
    latest = last_per_key(rows, ["id"], ["retrieved_on", *LINEAGE_COLUMNS]).drop(
        *LINEAGE_COLUMNS
    )
    return LiveAggregate(latest, ("id",), warehouse, "latest_submissions")


def load_monitor(
    lines: DataFrame, allow_list: AllowList, warehouse: Warehouse
) -> LiveAggregate:
    """Track running per-file counts of lines and bytes read, and of lines kept and rejected."""
    counts = (
        screen(lines, allow_list)
        .groupBy("path")
        .agg(
            F.count("*").alias("total_lines"),
            F.sum(F.octet_length("line")).alias("total_read"),
            F.count_if("loadable").alias("kept"),
            F.count_if("rejected").alias("rejected"),
            (F.count_if("rejected") / F.count("*")).alias("reject_share"),
            F.min(F.when(F.col("rejected"), F.col("line_no"))).alias(
                "first_rejected_line"
            ),
        )
    )
    return LiveAggregate(counts, ("path",), warehouse, "load_monitor")


class HourlyActivity:
    """Counts distinct submissions and comments per community and creation hour.

    Records are deduplicated with an aggregation, which unlike ``dropDuplicates`` combines duplicates
    before the shuffle. Each batch increments the stored counts only for previously unseen records.
    """

    _LAYOUT = TableSpec(
        "hourly_activity",
        "community string, hour_start bigint, submissions bigint, comments bigint",
    )

    def __init__(self, lines: DataFrame, allow_list: AllowList, warehouse: Warehouse):
        hour_start = (F.floor(F.unix_seconds("created_utc") / HOUR) * HOUR).alias(
            "hour_start"
        )
        # In a streaming query this is the batch timestamp, which is stable across retries.
        batch_time = F.current_timestamp()
        records = (
            loadable_records(lines, allow_list)
            .filter(is_plausible_time())
            .withColumn("seen", batch_time)
        )
        grouped_records = records.groupBy("community", hour_start, "kind", "id")
        self._sightings = grouped_records.agg(
            (F.min("seen") == F.max("seen")).alias("is_new")
        )
        self._warehouse, self._increments = warehouse, BatchLog(warehouse, self._LAYOUT)

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self._sightings.writeStream.outputMode("update").foreachBatch(
            self._add
        )
        return start(writer, self._warehouse, self._LAYOUT.name, interval)

    def read(self) -> DataFrame:
        """Return the counts across all batches so far."""
        return self._summed(self._increments.read()).drop("batch_id")

    def _add(self, records: DataFrame, batch_id: int) -> None:
        counts = (
            F.count_if(F.col("kind") == kind).alias(f"{kind}s")
            for kind in (SUBMISSION, COMMENT)
        )
        increments = (
            records.filter("is_new").groupBy("community", "hour_start").agg(*counts)
        )
        self._increments.append(increments, batch_id, fold=self._summed)

    @staticmethod
    def _summed(increments: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("submissions", "comments"))
        return increments.groupBy("community", "hour_start").agg(
            *totals, F.max("batch_id").alias("batch_id")
        )


def _replay_dump_lines(
    spark: SparkSession, data_dir: str, build_stream: Callable
) -> DataFrame:
    """Replay all dump lines through the stream returned by ``build_stream(lines, allow_list, warehouse)``."""
    dataset = Dataset(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        feed = ReplayFeed(dataset.lines, LINEAGE_COLUMNS, scratch)
        stream = build_stream(
            feed.stream, dataset.allow_list, Warehouse.in_workspace(spark)
        )
        replay_feeds([feed], stream.start)
    return stream.read()


def stream_latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dump lines, with restarts, into a table of each submission's most recently crawled version."""
    return timestamps_to_seconds(
        _replay_dump_lines(spark, data_dir, latest_submissions)
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dump lines, with restarts, into running per-file counts of lines read, kept and rejected."""
    return _replay_dump_lines(spark, data_dir, load_monitor)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dump lines, with restarts, into hourly counts per subreddit, including late-arriving records."""
    return _replay_dump_lines(spark, data_dir, HourlyActivity)
