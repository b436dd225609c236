"""Tests that reading a file in parallel splits matches a single-task read. The corrupt files are synthetic."""

import io
import json
import random
from itertools import accumulate
from pathlib import Path

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_python
from tests.helpers import (
    assert_matches,
    make_df,
    packed,
    collect_sorted_rows,
    read_table_rows,
    write_files,
)
from tests.test_checkpoints import read_span
from threadmill import Archive
from threadmill.cli import main
from threadmill.plans.large_files import archive_reframe, ingest_split_files
from threadmill.sources import frame_tasks
from threadmill.sources.archive import MaterializedListing
from threadmill.sources.file_tasks import ReadOptions, LineSpan
from threadmill.sources.frame_tasks import find_segment_bounds, write_seekable
from threadmill.workspace import ScratchSpace

SKIPPABLE_FRAME = bytes.fromhex("502a4d18 03000000") + b"abc"


class ReadCountingStream(io.BytesIO):
    n_reads = 0

    def read(self, size):
        self.n_reads += 1
        return super().read(size)


def compress_seekable(*blocks: bytes) -> bytes:
    write_seekable(stream := io.BytesIO(), blocks)
    return stream.getvalue()


def get_split_bounds(content: bytes, part_bytes: int = 1) -> list[int]:
    return find_segment_bounds(io.BytesIO(content), 0, len(content), part_bytes)


def test_finds_frame_bounds_for_all_block_types_without_decompressing():
    incompressible = random.Random(1).randbytes(300_000)
    repeated_bytes = b"x" * 300_000
    frames = [
        packed(incompressible),
        SKIPPABLE_FRAME,
        zstandard.compress(repeated_bytes),
        packed(b""),
        packed(["a b"] * 99_000),
    ]
    end_offsets = list(accumulate(map(len, frames)))
    assert get_split_bounds(b"".join(frames)) == [0, *end_offsets]
    assert get_split_bounds(frames[0] * 4 + SKIPPABLE_FRAME, 2 * end_offsets[0]) == [
        0,
        2 * end_offsets[0],
        4 * end_offsets[0] + len(SKIPPABLE_FRAME),
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([packed(b"a"), SKIPPABLE_FRAME, compress_seekable(b"a", b"b")])
        | st.binary(max_size=9)
    ),
    st.data(),
)
def test_split_bounds_are_sorted_and_cover_arbitrary_input(chunks, data):
    content = b"".join(
        chunk[: data.draw(st.sampled_from([None, None, -1, 5]))] for chunk in chunks
    )
    bounds = get_split_bounds(content)
    assert bounds == sorted(bounds) and (bounds[0], bounds[-1]) == (0, len(content))


def test_frame_scan_is_skipped_with_seek_table_and_stops_at_oversized_frame(
    monkeypatch,
):
    content = compress_seekable(*[b"line\n"] * 500)
    seek_table_bounds = find_segment_bounds(
        stream := ReadCountingStream(content), 0, len(content), 1
    )
    assert stream.n_reads == 2 and len(seek_table_bounds) == 502
    assert get_split_bounds(content + content)[:502] == seek_table_bounds

    monkeypatch.setattr(frame_tasks, "LONGEST_WALK", 200_000)
    content = (
        packed(b"a") + packed(random.Random(2).randbytes(3_000_000)) + packed(b"b")
    )
    assert find_segment_bounds(
        stream := ReadCountingStream(content), 0, len(content), 1
    ) == [0, len(packed(b"a")), len(content)]
    assert stream.n_reads < 8


def random_file(rng: random.Random) -> tuple[bytes, dict]:
    """Return random file content and a line span to resume from. Frames may be empty, corrupt or end mid-line."""
    payloads = [
        bytes(rng.choices(b"ab\r\n\n", k=rng.choice([0, 1, 3, 20])))
        for _ in range(rng.randint(1, 9))
    ]
    frames = [
        packed(payload) + SKIPPABLE_FRAME * (rng.random() < 0.2) for payload in payloads
    ]
    content = rng.choice([b"".join(frames), compress_seekable(*payloads)])
    after_line_no = rng.randint(0, 12)
    _, checkpoint = read_span(content, last_line_no=after_line_no)
    imported_checkpoint = {
        "after_line_no": after_line_no,
        "total_lines": 1_000,
        "total_read": 70_000,
    }
    span = rng.choice(
        [
            {},
            {},
            imported_checkpoint,
            checkpoint
            | {"after_line_no": checkpoint["last_line_no"], "last_line_no": None},
        ]
    )
    if rng.random() < 0.1:
        span = {"last_line_no": 5}
    if rng.random() < 0.2:
        corrupt_index = rng.randrange(len(frames))
        frames[corrupt_index] = rng.choice(
            [frames[corrupt_index][:9], packed(payloads[corrupt_index])[:-4] + b"flip"]
        )
        return b"".join(frames), {}
    return content, span


def test_split_reads_match_whole_file_lines_and_checkpoints(spark, tmp_path):
    rng = random.Random(3)
    files = {f"d/{i}": random_file(rng) for i in range(250)}
    archive = Archive(
        spark,
        write_files(tmp_path, {path: content for path, (content, _) in files.items()}),
    )
    schema = ", ".join(
        ["path string", *(f"{name} bigint" for name in LineSpan._fields)]
    )
    spans_df = make_df(
        spark, schema, [span | {"path": path} for path, (_, span) in files.items()]
    )
    columns = [
        "path",
        "n_bytes",
        "last_line_no",
        "total_lines",
        "total_read",
        "is_done",
        "is_last",
        "error",
    ]
    with ScratchSpace(spark) as scratch:
        listing = MaterializedListing.of(
            archive.listing().join(spans_df, "path"), scratch
        )
        unsplit, split = (
            archive.unpack(listing, scratch, ReadOptions(3, part_bytes=size))
            for size in (1 << 20, 20)
        )
        assert split.lines.columns == unsplit.lines.columns and collect_sorted_rows(
            split.lines
        ) == collect_sorted_rows(unsplit.lines)
        assert collect_sorted_rows(split.marks, *columns) == collect_sorted_rows(
            unsplit.marks, *columns
        )
        assert collect_sorted_rows(split.files, *columns) == collect_sorted_rows(
            unsplit.files, *columns
        )
        assert (split.n_intact, split.n_inner_marks) == (
            unsplit.n_intact,
            unsplit.n_inner_marks,
        ) and split.n_damaged > 20
        checkpoints = collect_sorted_rows(
            split.marks, "path", "last_line_no", "frame_offset", "frame_line_no"
        )
    for path, after_line_no, frame_offset, frame_line_no in checkpoints:
        content = files[path][0]
        resumed_lines, _ = read_span(
            content,
            after_line_no=after_line_no,
            frame_offset=frame_offset,
            frame_line_no=frame_line_no,
        )
        assert resumed_lines == read_span(content, after_line_no=after_line_no)[0]


def test_reframe_preserves_content_skips_corrupt_files_and_resumes(
    spark, tmp_path, capsys
):
    payloads = {"d/long": b"\0a\r\n\xff" * 999, "d/empty": b"", "e/_even": b"x" * 200}
    root = write_files(
        tmp_path / "root", {path: packed(payload) for path, payload in payloads.items()}
    )
    write_files(
        tmp_path / "root", {"d/cut": packed(random.Random(5).randbytes(300_000))[:-1]}
    )
    command = ["reframe", root, str(tmp_path / "copy"), "--frame-bytes", "100"]
    main(command)
    payloads["d/new"] = b"new"
    write_files(tmp_path / "root", {"d/new": packed(b"new")})
    main(command)
    assert [*map(json.loads, capsys.readouterr().out.splitlines())] == [
        {"copied": 3, "failed": 1},
        {"copied": 1, "failed": 1},
    ]

    def decompress(file: Path) -> bytes:
        return (
            zstandard.ZstdDecompressor()
            .stream_reader(file.read_bytes(), read_across_frames=True)
            .read()
        )

    copies = [file for file in (tmp_path / "copy").rglob("*") if file.is_file()]
    assert {
        f"{file.parent.name}/{file.name}": decompress(file) for file in copies
    } == payloads


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_reframe_copies_all_lines_of_intact_dumps(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (
            (file.path, True, None, None)
            if file.raw_lines is None
            else (file.path, False, len(file.raw_lines), sum(map(len, file.raw_lines)))
        )
        for file in plain_python.read_dump_files(data_dir)
    ]
    copies_df = archive_reframe(spark, data_dir)
    assert collect_sorted_rows(
        copies_df.selectExpr("path", "error IS NOT NULL", "total_lines", "total_read")
    ) == sorted(expected)
    assert copies_df.agg(F.max("n_frames")).first()[0] > 8


def test_split_ingest_inserts_first_unread_record_per_new_id(spark, sample_dir, caplog):
    ledger = {row["path"]: row for row in read_table_rows(sample_dir, "load_ledger")}
    unread_lines = []
    for file in plain_python.read_dump_files(sample_dir):
        checkpoint = ledger.get(file.path, {"total_lines": 0, "is_done": False})
        unread_lines += (
            [] if checkpoint["is_done"] else file.lines[checkpoint["total_lines"] :]
        )
    with caplog.at_level("INFO", "threadmill.sources.archive"):
        assert_matches(
            ingest_split_files(spark, sample_dir),
            plain_python.added_rows(sample_dir, unread_lines),
        )
    assert "files are unpacked in" in caplog.text
