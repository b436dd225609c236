"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    JULY,
    SUBMISSION_FILE,
    make_arrow_table,
    comment,
    make_df,
    packed,
    collect_sorted_rows,
    submission,
    write_files,
)
from threadmill import AllowList, Archive, ArchiveWatch, Loader, LoadOptions
from threadmill.layouts import COMMENTS, SUBMISSIONS, TableSpec
from threadmill.streaming import live_table
from threadmill.streaming.early_comments import EarlyComments
from threadmill.streaming.line_streams import (
    HourlyActivity,
    latest_submissions,
    load_monitor,
)
from threadmill.streaming.sessions import AuthorSessions

LINES_SPEC = TableSpec("lines", "path string, line_no bigint, line string")


class Inbox:
    """A streaming file source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, base_dir: Path, spec: TableSpec):
        self._folder = base_dir / f"incoming_{spec.name}"
        self._layout = spec
        self._folder.mkdir()
        self.stream = spark.readStream.schema(spec.ddl).parquet(str(self._folder))

    def land(self, *rows) -> None:
        pq.write_table(
            make_arrow_table(self._layout, rows),
            self._folder / f"{len(os.listdir(self._folder))}.parquet",
        )


def fail_once_after(monkeypatch, target, method_name: str) -> None:
    """Patch a method to raise after its first call completes, simulating a crash before the stream commits."""
    original_method = getattr(target, method_name)
    results = []

    def call_then_fail_once(*args, **kwargs):
        results.append(original_method(*args, **kwargs))
        if len(results) == 1:
            raise OSError("stopped")
        return results[-1]

    monkeypatch.setattr(target, method_name, call_then_fail_once)


@pytest.fixture
def days_read(monkeypatch) -> set[int]:
    """Record the days that batches read back, as offsets from JULY, and assert that each filter is pushed down."""
    day_offsets = set()
    original_read = live_table.BatchLog.read

    def spy_read(log, days=None):
        df = original_read(log, days)
        if days is not None and df.inputFiles():
            time_col = log._table.layout.order
            partition_dirs = {Path(file).parent.name for file in df.inputFiles()}
            assert partition_dirs <= {
                f"part={day // live_table.DAYS_PER_FOLDER}" for day in days
            }
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            assert f"GreaterThanOrEqual({time_col}," in scan.metadata().apply(
                "PushedFilters"
            )
            day_offsets.update((row[time_col] - JULY) // 86400 for row in df.collect())
        return df

    monkeypatch.setattr(live_table.BatchLog, "read", spy_read)
    return day_offsets


def test_late_arriving_older_crawl_does_not_overwrite_latest(
    spark, tmp_path, warehouse
):
    source = Inbox(spark, tmp_path, LINES_SPEC)
    latest = latest_submissions(source.stream, AllowList(["science"]), warehouse)
    for line_no, retrieved_on, expected_score in [
        (2, JULY + 5, 2),
        (3, JULY, 2),
        (1, JULY + 5, 2),
        (4, JULY + 5, 4),
    ]:
        source.land(
            (
                SUBMISSION_FILE,
                line_no,
                submission(score=line_no, retrieved_on=retrieved_on),
            )
        )
        latest.start().awaitTermination()
        assert collect_sorted_rows(latest.read(), "score") == [(expected_score,)]


def test_hourly_counts_include_late_records_and_ignore_duplicates(
    spark, tmp_path, warehouse, monkeypatch
):
    source = Inbox(spark, tmp_path, LINES_SPEC)
    later_ts = JULY + 200 * 86400
    activity = HourlyActivity(source.stream, AllowList(["science"]), warehouse)
    source.land(
        ("c", 1, comment(id="a", created_utc=JULY)),
        ("c", 2, comment(id="z", created_utc=later_ts)),
    )
    activity.start().awaitTermination()
    assert collect_sorted_rows(activity.read(), "hour_start", "comments") == [
        (JULY, 1),
        (later_ts, 1),
    ]
    source.land(
        ("c", 3, comment(id="a", created_utc=JULY + 1)),
        ("c", 4, comment(id="b", created_utc=JULY + 3599)),
    )
    fail_once_after(monkeypatch, live_table.BatchLog, "append")
    with pytest.raises(Exception, match="stopped"):
        activity.start().awaitTermination()
    source.land(("c", 5, comment(id="b", created_utc=JULY)))
    activity.start().awaitTermination()
    assert collect_sorted_rows(activity.read(), "hour_start", "comments") == [
        (JULY, 2),
        (later_ts, 1),
    ]


def test_retried_batch_does_not_double_count(spark, tmp_path, warehouse, monkeypatch):
    fail_once_after(monkeypatch, live_table.LiveTable, "upsert")
    source = Inbox(spark, tmp_path, LINES_SPEC)
    monitor = load_monitor(source.stream, AllowList(["science"]), warehouse)
    source.land(("c", 1, comment()), ("c", 3, "{"))
    with pytest.raises(Exception, match="stopped"):
        monitor.start().awaitTermination()
    source.land(("c", 2, ""))
    monitor.start().awaitTermination()
    assert collect_sorted_rows(
        monitor.read(), "total_lines", "kept", "rejected", "first_rejected_line"
    ) == [(3, 1, 2, 2)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_live_table_compaction_removes_superseded_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(live_table, "BATCHES_PER_COMPACTION", 3)
    spec = TableSpec("counts", "name string, n int", key=("name",))
    table = live_table.LiveTable(warehouse, spec)
    for batch_id in (0, 1, 2, 3, 3):
        table.upsert(
            make_df(spark, spec, [("every", batch_id), (f"only {batch_id}", 0)]),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [
        ("every", 3),
        *((f"only {i}", 0) for i in range(4)),
    ]
    assert table.versions(before_batch=3).count() == 4


def test_comments_are_buffered_until_submission_arrives(spark, tmp_path, warehouse):
    submission_source = Inbox(spark, tmp_path, SUBMISSIONS)
    comment_source = Inbox(spark, tmp_path, COMMENTS)
    early_comments = EarlyComments(
        submission_source.stream, comment_source.stream, warehouse
    )
    query = early_comments.start(interval="0 seconds")
    try:
        delays = (-1, 0, 3600, 3601, 10**8)
        comment_source.land(
            *(
                {"id": str(delay), "link_id": "t3_s", "created_utc": JULY + delay}
                for delay in delays
            )
        )
        query.processAllAvailable()
        assert early_comments.read().count() == 0
        submission_source.land({"id": "s", "created_utc": JULY})
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(early_comments.read(), "delay_seconds") == [
        (0,),
        (3600,),
    ]


def test_late_comment_merges_two_sessions(spark, warehouse):
    def make_batch(*comments):
        return make_df(
            spark,
            COMMENTS,
            [
                {"author": "ann", "created_utc": JULY + offset, "link_id": link_id}
                for offset, link_id in comments
            ],
        )

    sessions = AuthorSessions(make_batch(), warehouse)
    sessions.add(make_batch((10, "x"), (10, None), (3610, "x"), (5411, "y")), 0)
    assert sessions.read().count() == 3
    for _ in range(2):
        sessions.add(make_batch((1810, "z"), (-5, "x")), 1)
        assert collect_sorted_rows(sessions.read()) == [
            ("ann", JULY - 5, JULY + 3610, 5, 2),
            ("ann", JULY + 5411, JULY + 5411, 1, 1),
        ]


def test_batch_reads_only_affected_days_and_sessions_span_midnight(
    spark, warehouse, days_read, monkeypatch
):
    def make_batch(*offsets):
        return make_df(
            spark,
            COMMENTS,
            [
                {"author": "ann", "created_utc": JULY + offset, "link_id": "x"}
                for offset in offsets
            ],
        )

    monkeypatch.setattr(live_table, "BATCHES_PER_COMPACTION", 2)
    sessions = AuthorSessions(make_batch(), warehouse)
    sessions.add(make_batch(-900, 2000, 40 * 86400), 0)
    sessions.add(make_batch(900), 1)
    assert days_read == {0}
    sessions.add(make_batch(-2700), 2)
    assert [row[1:] for row in collect_sorted_rows(sessions.read())] == [
        (JULY - 2700, JULY + 2000, 4, 1),
        (JULY + 40 * 86400, JULY + 40 * 86400, 1, 1),
    ]


def test_batch_reads_only_days_within_join_window(
    spark, tmp_path, warehouse, days_read
):
    submission_source = Inbox(spark, tmp_path, SUBMISSIONS)
    comment_source = Inbox(spark, tmp_path, COMMENTS)
    early_comments = EarlyComments(
        submission_source.stream, comment_source.stream, warehouse
    )
    submission_source.land(
        *(
            {"id": str(day), "created_utc": JULY + day * 86400 - 60}
            for day in (-5, 0, 2)
        )
    )
    early_comments.start().awaitTermination()
    days_read.clear()
    comment_source.land({"id": "c", "link_id": "t3_0", "created_utc": JULY + 60})
    early_comments.start().awaitTermination()
    assert days_read == {-1, 0}
    assert collect_sorted_rows(early_comments.read(), "delay_seconds") == [(120,)]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_hidden_files_load_in_order_and_uploads_load_only_after_rename(
    spark, tmp_path, warehouse, files_per_batch
):
    root = tmp_path / "archive"
    loader = Loader(warehouse, AllowList(["science"]), LoadOptions(summary=True))

    def write_and_ingest(mtime_offsets: dict[str, int]) -> None:
        for path, offset in mtime_offsets.items():
            write_files(
                root,
                {
                    path: packed(
                        [
                            submission(id=str(offset)),
                            submission(id=f"pair {offset // 2}"),
                            "{",
                        ]
                    )
                },
            )
            os.utime(root / path, (JULY + offset, JULY + offset))
        ArchiveWatch(Archive(spark, str(root)), loader).start(
            files_per_batch=files_per_batch
        ).awaitTermination()

    write_and_ingest({"a/RS_1": 1, "a/RS_2": 2, "a/_RS_3": 3, "a/RS_4._COPYING_": 4})
    (root / "a/RS_4._COPYING_").rename(root / "a/.RS_4")
    write_and_ingest({"a/_RS_5": 5})

    source_paths = collect_sorted_rows(
        warehouse.submissions.read(with_origin=True).filter("id > 'p'"), "path"
    )
    assert source_paths == [("a/.RS_4",), ("a/RS_1",), ("a/RS_2",)]
    assert (warehouse.summary.read().count(), warehouse.quarantine.read().count()) == (
        10,
        5,
    )


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_deduplication_keeps_first_arrival_across_batches_and_restarts(
    spark, tmp_path, warehouse, monkeypatch, files_per_batch
):
    root = tmp_path / "archive"

    def write_archive_file(path: str, mtime: int, content: bytes) -> None:
        write_files(root, {path: content})
        os.utime(root / path, (mtime, mtime))

    write_archive_file("d/z", JULY, packed([comment(id="a"), "{"]))
    for name in "dcbe":
        write_archive_file(
            f"d/{name}", JULY + 1, packed([comment(id="a"), comment(id="b")])
        )
    write_archive_file("d/uploading", JULY + 1, packed([comment(id="c")])[:-5])
    fail_once_after(monkeypatch, Loader, "write")
    watcher = ArchiveWatch(
        Archive(spark, str(root)), Loader(warehouse, AllowList(["science"]))
    )
    with pytest.raises(Exception, match="stopped"):
        watcher.start(files_per_batch=files_per_batch).awaitTermination()
    watcher.start(files_per_batch=files_per_batch).awaitTermination()

    write_archive_file("d/uploading", JULY + 2, packed([comment(id="c")]))
    write_archive_file(
        "a/years old", JULY - 10**8, packed([comment(id="a"), comment(id="d")])
    )
    write_archive_file("d/last", JULY + 3, packed([comment(id="c")]))
    watcher.start(files_per_batch=files_per_batch).awaitTermination()

    origins = collect_sorted_rows(
        warehouse.comments.read(with_origin=True), "id", "path"
    )
    assert origins == [
        ("a", "d/z"),
        ("b", "d/b"),
        ("c", "d/uploading"),
        ("d", "a/years old"),
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "path", "line_no") == [
        ("d/z", 2)
    ]
    assert collect_sorted_rows(warehouse.failed_files.read(), "path") == [
        ("d/uploading",)
    ]
