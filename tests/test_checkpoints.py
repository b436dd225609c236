"""Tests for mid-file checkpoints, resuming from saved frame offsets, prefetching, and task progress reporting.

The corrupt files are synthetic.
"""

import io
import itertools
import logging
import re
import threading
import time
from collections import Counter
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from tests import awkward, plain_python
from tests.helpers import (
    JULY,
    assert_same_rows,
    make_df,
    packed,
    collect_sorted_rows,
    write_files,
)
from threadmill import Archive
from threadmill.plans.checkpoints import ingest_checkpoints, resume_points
from threadmill.sources import archive as archive_module
from threadmill.sources.archive import COMPRESSED_TASK_BYTES, MaterializedListing
from threadmill.sources.file_tasks import (
    ProgressStore,
    ReadOptions,
    ArchiveRoot,
    unpack_files,
)
from threadmill.workspace import ScratchSpace, iter_with_prefetch

SCIENCE = ["science"]


@pytest.mark.parametrize(
    ("folder", "lines_per_mark"), [("sample_dir", 100), ("awkward_dir", 20)]
)
def test_checkpoints_record_cumulative_counts(spark, request, folder, lines_per_mark):
    data_dir = request.getfixturevalue(folder)
    files = plain_python.read_dump_files(data_dir)
    lines = [line for file in files for line in file.lines]
    inserted, rejected = (
        {(row["path"], row["line_no"]) for row in select_rows(data_dir, lines)}
        for select_rows in (plain_python.added_rows, plain_python.rejected_lines)
    )
    expected = []
    for file in (file for file in files if file.raw_lines is not None):
        n_lines = len(file.raw_lines)
        mid_file_checkpoints = [
            (end, False) for end in range(lines_per_mark, n_lines + 1, lines_per_mark)
        ]
        for end, is_done in [*mid_file_checkpoints, (n_lines, True)]:
            line_keys = {(file.path, line_no) for line_no in range(end + 1)}
            n_bytes = sum(map(len, file.raw_lines[:end]))
            expected.append(
                (
                    file.path,
                    end,
                    is_done,
                    n_bytes,
                    len(line_keys & inserted),
                    len(line_keys & rejected),
                )
            )
    result_df = ingest_checkpoints(spark, data_dir, lines_per_mark)
    assert result_df.columns == [
        "path",
        "total_lines",
        "is_done",
        "total_read",
        "inserted",
        "quarantined",
    ]
    assert_same_rows(result_df.collect(), expected)


class SingleFileSystem:
    """An in-memory file system stub with a single file."""

    def __init__(self, content: bytes):
        self._content = content

    def open_input_stream(self, _path, compression):
        return io.BytesIO(self._content)

    def open_input_file(self, _path):
        return io.BytesIO(self._content)


def read_span(content: bytes, **span) -> tuple[list[bytes], dict]:
    batch = pa.RecordBatch.from_pylist([{"path": "d/f", "error": None} | span])
    rows = pa.Table.from_batches(
        unpack_files(ArchiveRoot(SingleFileSystem(content), ""), [batch])
    ).to_pylist()
    return [row["line"] for row in rows if row["line_no"]], rows[-1]


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(b"a\r\n\n"), max_size=9).map(bytes), min_size=1),
    st.integers(1, 4),
)
def test_resuming_from_saved_frames_matches_single_pass(frames, max_lines):
    content, lines, checkpoint = (
        b"".join(map(packed, frames)),
        [],
        {"last_line_no": 0, "is_done": False},
    )
    while not checkpoint["is_done"]:
        state = {
            name: checkpoint.get(name)
            for name in ("total_lines", "total_read", "frame_offset", "frame_line_no")
        }
        position = checkpoint["last_line_no"]
        new_lines, checkpoint = read_span(
            content, after_line_no=position, last_line_no=position + max_lines, **state
        )
        lines += new_lines
    assert lines == plain_python.split_lines(b"".join(frames))
    assert (checkpoint["total_lines"], checkpoint["total_read"]) == (
        len(lines),
        sum(map(len, lines)),
    )


def test_resume_does_not_decompress_frames_outside_requested_span():
    frames = [packed([f"{number}" * 999] * 1_500) for number in range(4)]
    _, checkpoint = read_span(b"".join(frames), last_line_no=1_600)
    resume_point = {
        "frame_offset": checkpoint["frame_offset"],
        "frame_line_no": checkpoint["frame_line_no"],
    }
    assert resume_point == {"frame_offset": len(frames[0]), "frame_line_no": 1_500}

    one_valid_frame = (
        bytes(len(frames[0])) + frames[1] + bytes(len(frames[2] + frames[3]))
    )
    lines, checkpoint = read_span(
        one_valid_frame, after_line_no=1_600, last_line_no=1_700, **resume_point
    )
    assert (lines, checkpoint["is_done"], checkpoint["error"]) == (
        [b"1" * 999] * 100,
        False,
        None,
    )
    assert read_span(b"".join(frames)[:-1], last_line_no=1)[1]["error"]


def test_resume_points_handle_lines_spanning_frames(spark, tmp_path):
    first = packed(b"1\n2\n")
    second = packed(b"3\n4\n5 begins")
    third = packed(b" and ends\n6\n7")
    files = [
        ("d/f", JULY, first + second + third),
        ("d/cut", JULY, first + second[:-1]),
    ]
    assert collect_sorted_rows(
        resume_points(
            spark, awkward.write_tables(tmp_path, {"archive_files": files}), 2
        )
    ) == [
        ("d/f", 2, len(first), 2),
        ("d/f", 4, len(first), 2),
        ("d/f", 6, len(first + second), 4),
    ]


def get_file_partition_ids(spark, sizes: list[int]) -> list[int]:
    """Return the ID of the partition that would decompress each file, given the file sizes."""
    files_df = make_df(
        spark,
        "path string, n_bytes bigint",
        [(f"d/{n:05d}", size) for n, size in enumerate(sizes)],
    )
    with ScratchSpace(spark) as scratch:
        partitioned_df = MaterializedListing.of(
            files_df.repartition(8), scratch
        ).placed(cores=8)
        return [
            partition_id
            for _, partition_id in collect_sorted_rows(
                partitioned_df.select("path", F.spark_partition_id())
            )
        ]


def test_large_files_get_dedicated_partitions_and_are_scheduled_first(spark):
    assert get_file_partition_ids(spark, [10 * COMPRESSED_TASK_BYTES] * 400) == list(
        range(400)
    )
    *small, large, largest = get_file_partition_ids(
        spark, [COMPRESSED_TASK_BYTES // 101] * 1_000 + [2 << 30, 30 << 30]
    )
    assert (largest, large, min(small)) == (0, 1, 2)
    assert len(set(small)) == 10 and max(Counter(small).values()) <= 101


def test_large_listings_are_bin_packed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(archive_module, "FILES_PER_LOT", 1_000)
    files_per_partition = Counter(
        get_file_partition_ids(spark, [COMPRESSED_TASK_BYTES // 10] * 3_000)
    )
    assert len(files_per_partition) > 280 and max(files_per_partition.values()) <= 30


def test_prefetched_step_raises_when_consumed_and_is_cancelled_on_close(spark):
    def run_until_cancelled(scratch: ScratchSpace):
        scratch_dirs.append(Path(scratch.subfolder().make().uri))
        started.set()
        return spark.range(1 << 60, numPartitions=1).filter("xxhash64(id) = 0").count()

    scratch_dirs, started = [], threading.Event()
    with closing(
        iter_with_prefetch(spark, [lambda _: "first", run_until_cancelled])
    ) as results:
        assert next(results) == "first" and started.wait(60)
    assert not scratch_dirs[0].exists()

    results = iter_with_prefetch(spark, [lambda _: "first", lambda _: 1 / 0])
    assert next(results) == "first"
    with pytest.raises(ZeroDivisionError):
        next(results)


def test_running_task_reports_progress(spark, tmp_path, caplog):
    class SlowFileSystem:
        def get_file_info(self, selector):
            return fs.LocalFileSystem().get_file_info(selector)

        def open_input_stream(self, path, compression):
            class ThrottledFile(io.FileIO):
                def read(self, _size):
                    time.sleep(0.2)
                    return super().read(len(frame_of_2_mib))

            return ThrottledFile(path)

    frame_of_2_mib = packed(["x" * 1023] * 2048)
    archive = Archive(
        spark, write_files(tmp_path, {"d/huge": frame_of_2_mib * 8}), SlowFileSystem()
    )
    with ScratchSpace(spark) as scratch, caplog.at_level(logging.INFO, "threadmill"):
        archive.unpack(
            MaterializedListing.of(archive.listing(), scratch),
            scratch,
            ReadOptions(report_seconds=0.1),
        )
    pattern = (
        r"unpacked (\d+) lines .* finished 0 of 1 files in [\d.]+ s, \d+ lines a second"
    )
    assert (
        len({n for n in map(int, re.findall(pattern, caplog.text)) if 0 < n < 8 * 2048})
        >= 3
    )


def test_retried_task_is_counted_once(tmp_path):
    write_files(
        tmp_path, dict.fromkeys(["0-1-900-9000-7", "0-0-50-500-9", "1-0-10-100-8"], b"")
    )
    assert ProgressStore(
        ArchiveRoot(fs.LocalFileSystem(), str(tmp_path)), 1
    ).totals() == [1, 910, 9100]
