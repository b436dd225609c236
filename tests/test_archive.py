"""Tests for listing, decompressing and loading directories of zstd files. The corrupt files are synthetic."""

import io
import logging
import tracemalloc
import uuid
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from tests import plain_python
from tests.helpers import (
    assert_matches,
    assert_same_rows,
    packed,
    collect_sorted_rows,
    write_files,
)
from threadmill import AllowList, Archive
from threadmill.operators.screen import screen
from threadmill.plans.archive_files import archive_scan, file_progress
from threadmill.sources import file_tasks
from threadmill.sources.archive import MaterializedListing
from threadmill.sources.file_tasks import iter_line_blocks, unpack
from threadmill.streaming.archive_watch import ingest_stream, refresh_stream
from threadmill.workspace import ScratchSpace

SCIENCE = ["science"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def make_instrumented_archive(
    spark, root: str, log_dir, denied_paths: tuple[str, ...] = ()
) -> Archive:
    """Return an archive whose tasks log each file they open and raise PermissionError for ``denied_paths``."""

    def check_access(path: str) -> None:
        if path.endswith(denied_paths):
            raise PermissionError(path)

    class InstrumentedFileSystem:
        def get_file_info(self, selector):
            check_access(selector.base_dir)
            return fs.LocalFileSystem().get_file_info(selector)

        def open_input_stream(self, path, compression):
            check_access(path)
            (log_dir / f"{uuid.uuid4().hex}.opened").write_text(
                path.removeprefix(f"{root}/")
            )
            return fs.LocalFileSystem().open_input_stream(path, compression)

    return Archive(spark, root, InstrumentedFileSystem())


def count_file_opens(log_dir) -> Counter:
    return Counter(log_file.read_text() for log_file in log_dir.glob("*.opened"))


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(b"a\r\n\0\xff")).map(bytes), min_size=1),
    st.integers(1, 9),
)
def test_line_splitting_is_independent_of_frame_and_block_boundaries(
    frames, block_bytes
):
    blocks = list(
        iter_line_blocks(unpack(io.BytesIO(b"".join(map(packed, frames)))), block_bytes)
    )
    assert [
        line for block in blocks for line in block.split(b"\n")[:-1]
    ] == plain_python.split_lines(b"".join(frames))


def test_file_truncated_mid_frame_raises_zstd_error():
    frame = packed(["some", "lines"])
    for length in set(range(2 * len(frame))) - {len(frame)}:
        with pytest.raises(zstandard.ZstdError):
            list(unpack(io.BytesIO((frame * 2)[:length])))


def test_skippable_frames_are_ignored():
    skippable = b"\x50\x2a\x4d\x18" + (3).to_bytes(4, "little") + b"abc"
    assert b"".join(unpack(io.BytesIO(skippable + packed(["x"]) + skippable))) == b"x\n"


def test_memory_does_not_grow_with_decompressed_size():
    compressor = zstandard.ZstdCompressor().compressobj()
    one_mib = (b"x" * 1023 + b"\n") * 1024
    compressed_gib = (
        b"".join(compressor.compress(one_mib) for _ in range(1024)) + compressor.flush()
    )
    tracemalloc.start()
    n_lines = sum(
        block.count(b"\n")
        for block in iter_line_blocks(unpack(io.BytesIO(compressed_gib)))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_lines == 2**20
    assert peak < 2**28


def test_out_of_memory_is_not_treated_as_corruption(tmp_path):
    write_files(tmp_path, {"d/long": packed(["x"], window_log=31)})
    allocation_error = zstandard.ZstdError(
        "zstd decompressor error: Allocation error : not enough memory"
    )
    with patch.object(
        file_tasks, "unpack", side_effect=allocation_error
    ), pytest.raises(MemoryError):
        batch = pa.record_batch(
            {
                "path": ["d/long"],
                "after_line_no": [0],
                "last_line_no": [9],
                "error": [None],
            }
        )
        list(
            file_tasks.unpack_files(
                file_tasks.ArchiveRoot(fs.LocalFileSystem(), str(tmp_path)), [batch]
            )
        )


def test_scan(spark, data_dir):
    lines = [
        line for file in plain_python.read_dump_files(data_dir) for line in file.lines
    ]
    assert_matches(
        archive_scan(spark, data_dir),
        [line | {"line": line["line"] and line["line"].lstrip("\0")} for line in lines],
    )


def test_file_progress(spark, data_dir):
    expected = [
        (
            file.path,
            len(file.lines),
            sum(line["n_bytes"] for line in file.lines),
            0.0,
            file.raw_lines is not None,
        )
        for file in plain_python.read_dump_files(data_dir)
    ]
    assert_same_rows(file_progress(spark, data_dir).collect(), expected)


def test_stream_ingests_files_in_arrival_order(spark, data_dir):
    files = sorted(
        plain_python.read_dump_files(data_dir),
        key=lambda file: (file.arrived_at, file.path),
    )
    expected = plain_python.added_rows(
        data_dir, [line for file in files for line in file.lines]
    )
    assert_matches(ingest_stream(spark, data_dir), expected)


def test_refresh_stream_keeps_latest_crawl(spark, data_dir, monkeypatch):
    monkeypatch.setattr("threadmill.sinks.table.MOST_SMALL_WRITES", 1)
    files = sorted(
        plain_python.read_dump_files(data_dir),
        key=lambda file: (file.arrived_at, file.path),
    )
    posts = {
        (row["kind"], row["id"]): row
        for row in plain_python.read_stored_posts(data_dir)
    }
    for row in plain_python.get_loadable_rows(
        data_dir, [line for file in files for line in file.lines]
    ):
        existing = posts.get((row["kind"], row["id"]), {})
        if (
            existing.get("retrieved_on") is None
            or row["retrieved_on"] > existing["retrieved_on"]
        ):
            posts[row["kind"], row["id"]] = row | {
                "subreddit_id": existing.get("subreddit_id")
            }
    assert_matches(refresh_stream(spark, data_dir, waves=3), list(posts.values()))


def test_large_file_is_decompressed_once_and_decoded_in_parallel_without_shuffle(
    spark, tmp_path, configure
):
    configure("parquet.block.size", "100000")
    configure("spark.sql.files.maxPartitionBytes", "100000")
    texts = [f"line {number}" * 10 for number in range(1, 30_002)]
    files = {"d/big": packed(texts, window_log=31), "d/cut off": packed(texts)[:-9]}
    archive = make_instrumented_archive(
        spark, write_files(tmp_path / "a root (1)", files), tmp_path
    )
    with ScratchSpace(spark) as scratch:
        lines_df = archive.unpack(
            MaterializedListing.of(archive.listing(), scratch), scratch
        ).lines
        assert collect_sorted_rows(lines_df, "line_no", "line") == list(
            enumerate(texts, 1)
        )
        assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 1
        loadable_df = screen(
            lines_df.select("path", "line_no", "line"), AllowList(SCIENCE)
        ).filter("loadable")
        assert (
            "Exchange"
            not in loadable_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .replace("BroadcastExchange", "")
        )
    assert count_file_opens(tmp_path) == {"d/big": 1, "d/cut off": 1}


def test_restore_rejects_path_traversal(spark, tmp_path):
    files_df = spark.sql("SELECT '../outside' AS path, X'00' AS content")
    with pytest.raises(Exception, match="not a path inside the archive"):
        Archive(spark, str(tmp_path / "root")).restore(files_df)
    assert not (tmp_path / "outside").exists()
