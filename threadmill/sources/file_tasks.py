"""Executor-side functions that read and write an archive using Arrow batches.

Spark's text source rejects the dumps' 2 GiB zstd windows, provides no line numbers, and cannot write
zstd. Files are streamed, so only one window and one block are in memory regardless of file size. This
module is pickled by value for the executors and must not import the rest of the package.
"""

from __future__ import annotations

import posixpath
import sys
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_WINDOW_BYTES = 2**31
BLOCK_BYTES = 1 << 20
SPLIT_BYTES = 64 << 20

_READ_BYTES = 4 << 20
# zstd can expand its input 32,768-fold, so small chunks keep the output of each call bounded.
_CHUNK_BYTES = 4 << 10

# Prefix for I/O errors, which do not imply corrupt content and may be resolved by a retry.
UNREADABLE_PREFIX = "unreadable: "

# Column holding the number of splits that follow this one, when files are read in splits.
PARTS_LEFT = "parts_left"

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "n_bytes": pa.int64(),
        "modified_ms": pa.int64(),
        "error": pa.string(),
    }
)
_LINE_SCHEMA = pa.schema({"line_no": pa.int64(), "line": pa.binary()})
_CHECKPOINT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["last_line_no", "total_lines", "total_read", "frame_offset", "frame_line_no"],
        pa.int64(),
    )
    | {"is_done": pa.bool_(), "is_last": pa.bool_(), "error": pa.string()}
)
DECOMPRESSED_SCHEMA = pa.unify_schemas([_LINE_SCHEMA, _CHECKPOINT_SCHEMA])

Batches = Iterable[pa.RecordBatch]


class ArchiveRoot(NamedTuple):
    """An archive's file system and its root path on that file system."""

    file_system: fs.FileSystem
    base: str


class LineSpan(NamedTuple):
    """The range of lines to read from a file, with the line and byte totals from previous runs.

    If ``frame_offset`` is set, the file is known to be intact and has a frame at that compressed byte offset,
    after ``frame_line_no`` complete lines. Decompression then starts there and stops at the end of the span.
    """

    after_line_no: int = 0
    last_line_no: int = sys.maxsize
    total_lines: int = 0
    total_read: int = 0
    frame_offset: int | None = None
    frame_line_no: int = 0


class ReadOptions(NamedTuple):
    """The checkpoint interval, whether lines are returned or only counted, and the progress logging interval.

    A large multi-frame file is read in parallel, in splits of about ``part_bytes`` compressed bytes.
    """

    lines_per_mark: int = sys.maxsize
    keep_lines: bool = True
    report_seconds: float = 30.0
    part_bytes: int = SPLIT_BYTES


class ProgressStore(NamedTuple):
    """A shared folder where tasks encode their counts in the names of empty marker files, so one listing reads all."""

    root: ArchiveRoot
    seconds: float

    def totals(self) -> list[int]:
        """Sum the completed files, lines and bytes across tasks, using each task's most advanced attempt."""
        markers = self.root.file_system.get_file_info(
            fs.FileSelector(self.root.base, allow_not_found=True)
        )
        counts_by_task = {
            task_id: counts
            for task_id, *counts in sorted(
                [*map(int, marker.base_name.split("-"))] for marker in markers
            )
        }
        return [sum(column) for column in zip((0, 0, 0), *counts_by_task.values())]


class _ProgressReporter:
    """Tracks one task's counts and periodically publishes them to the progress store."""

    def __init__(self, board: ProgressStore | None):
        self._board = board
        self._counts = np.zeros(3, np.int64)
        self._own_note = None
        self._posted_at = time.monotonic()

    def add(self, n_files: int, n_lines: int, n_bytes: int) -> None:
        self._counts += (n_files, n_lines, n_bytes)
        if (
            self._board
            and time.monotonic() - self._posted_at >= self._board.seconds / 2
        ):
            self.post()

    def post(self) -> None:
        """Publish the current counts on a best-effort basis; I/O errors do not fail the task."""
        if not self._board:
            return
        (file_system, base), task_context, self._posted_at = (
            self._board.root,
            TaskContext.get(),
            time.monotonic(),
        )
        marker = f"{base}/{'-'.join(map(str, [task_context.partitionId(), *self._counts, task_context.taskAttemptId()]))}"
        with suppress(OSError):
            file_system.open_output_stream(marker, compression=None).close()
            previous_marker, self._own_note = self._own_note, marker
            if previous_marker not in (None, marker):
                file_system.delete_file(previous_marker)


def list_files(root: ArchiveRoot, folders: Batches) -> Iterator[pa.RecordBatch]:
    """List the files directly in each ``folder`` using only metadata. An unreadable folder yields one ``error`` row."""
    for row in iter_rows(folders):
        try:
            entries = root.file_system.get_file_info(
                fs.FileSelector(f"{root.base}/{row['folder']}")
            )
        except OSError as error:
            listing = [("", 0, 0, f"{UNREADABLE_PREFIX}{error}")]
        else:
            listing = [
                (entry.base_name, entry.size, entry.mtime_ns // 10**6, None)
                for entry in entries
                if entry.is_file
            ]
        rows = [
            dict(zip(_LISTING_SCHEMA.names, (f"{row['folder']}/{name}", *rest)))
            for name, *rest in listing
        ]
        yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def unpack_files(
    root: ArchiveRoot,
    files: Batches,
    reading: ReadOptions = ReadOptions(),
    board: ProgressStore | None = None,
) -> Iterator[pa.RecordBatch]:
    """Decompress each ``path`` once, yielding one row per line in its ``LineSpan`` and one per checkpoint.

    A file's final checkpoint has ``is_last`` set and holds its ``error``, if any. Corruption is only reported at
    the end of a file, so its other rows are valid only if there is no error. Extra input columns are copied to every row.
    """
    reporter = _ProgressReporter(board)
    for batch in files:
        passthrough = batch.select(
            [
                name
                for name in batch.column_names
                if name not in (*LineSpan._fields, "error")
            ]
        )
        for row_index, file in enumerate(batch.to_pylist()):
            for output in _read_file(root, file, reading, reporter):
                rows = passthrough.take(np.full(len(output), row_index))
                for field in DECOMPRESSED_SCHEMA:
                    values = (
                        output[field.name]
                        if field.name in output.column_names
                        else pa.nulls(len(output), field.type)
                    )
                    rows = rows.append_column(field, values)
                yield rows
            reporter.add(0 if file.get(PARTS_LEFT) else 1, 0, 0)
    reporter.post()


def write_files(root: ArchiveRoot, files: Batches) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``path``."""
    for batch in files:
        for path, content in zip(
            batch.column("path").to_pylist(), batch.column("content")
        ):
            with landing(*root, path) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["path"])


def pack_lines(root: ArchiveRoot, lines: Batches) -> Iterator[pa.RecordBatch]:
    """Compress newline-terminated ``line`` bytes into one file per ``path``. Input must be sorted by path."""
    for path, runs in groupby(_group_consecutive_by_path(lines), key=itemgetter(0)):
        with landing(*root, path) as stream:
            compressor = zstandard.ZstdCompressor(write_checksum=True).compressobj()
            for _, run in runs:
                stream.write(compressor.compress(b"".join(run.to_pylist())))
            stream.write(compressor.flush())
        yield pa.record_batch({"path": [path]})


def _group_consecutive_by_path(lines: Batches) -> Iterator[tuple[str, pa.Array]]:
    for batch in lines:
        paths = pc.run_end_encode(batch.column("path"))
        for path, (start, end) in zip(
            paths.values.to_pylist(), pairwise([0, *paths.run_ends.to_pylist()])
        ):
            yield path, batch.column("line")[start:end]


@contextmanager
def landing(file_system: fs.FileSystem, base: str, path: str) -> Iterator[BinaryIO]:
    """Open an output stream that writes a file atomically, even if the task is retried."""
    if path.startswith("/") or ".." in path.split("/"):
        raise ValueError(f"{path!r} is not a path inside the archive")
    file_system.create_dir(posixpath.dirname(f"{base}/{path}"))
    temp_path = f"{base}/.landing-{uuid.uuid4().hex}"
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
    except Exception:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{base}/{path}")


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def describe_file_error(path: str, error: zstandard.ZstdError) -> str:
    """Return the file's error message. Out-of-memory errors do not imply corruption, so they fail the task instead."""
    if "not enough memory" in str(error):
        raise MemoryError(f"no room for the zstd window of {path}") from error
    return str(error)


def _read_file(
    root: ArchiveRoot, file: dict, reading: ReadOptions, reporter: _ProgressReporter
) -> Iterator[pa.RecordBatch]:
    span = LineSpan(
        **{name: file[name] for name in LineSpan._fields if file.get(name) is not None}
    )
    error_message = file["error"]
    try:
        if not error_message:
            with _open_at_offset(root, file["path"], span.frame_offset) as stream:
                yield from _FileReader(span, reading, reporter).read(stream)
    except zstandard.ZstdError as error:
        error_message = describe_file_error(file["path"], error)
    except OSError as error:
        error_message = f"{UNREADABLE_PREFIX}{error}"
    if error_message:
        failure = {
            "total_lines": 0,
            "total_read": 0,
            "last_line_no": 0,
            "is_done": False,
            "is_last": True,
        }
        yield pa.RecordBatch.from_pylist(
            [failure | {"error": error_message}], _CHECKPOINT_SCHEMA
        )


def _open_at_offset(root: ArchiveRoot, path: str, offset: int | None) -> BinaryIO:
    if not offset:
        return root.file_system.open_input_stream(
            f"{root.base}/{path}", compression=None
        )
    stream = root.file_system.open_input_file(f"{root.base}/{path}")
    stream.seek(offset)
    return stream


class _FileReader:
    """Reads a line span from one file, tracking the latest frame from which each checkpoint can be resumed."""

    def __init__(
        self, span: LineSpan, reading: ReadOptions, reporter: _ProgressReporter
    ):
        self._span = span
        self._reading = reading
        self._meter = reporter
        # Per frame: (last line started before the frame, byte offset, number of preceding line feeds).
        self._frames = deque([(0, span.frame_offset or 0, span.frame_line_no)])

    def read(self, packed: BinaryIO) -> Iterator[pa.RecordBatch]:
        span = self._span
        checkpoint_interval = self._reading.lines_per_mark
        n_scanned = span.frame_line_no
        position = span.after_line_no
        total_read = span.total_read
        for block in iter_line_blocks(self._pieces(packed)):
            line_ends = _find_line_ends(block)
            first, last = position + 1, min(
                span.last_line_no, n_scanned + len(line_ends)
            )
            if first <= last:
                span_slice = slice(position - n_scanned, last - n_scanned)
                if self._reading.keep_lines:
                    yield pa.record_batch(
                        [
                            np.arange(first, last + 1),
                            _split_lines(block, line_ends)[span_slice],
                        ],
                        schema=_LINE_SCHEMA,
                    )
                cumulative_bytes = total_read + np.cumsum(
                    np.diff(line_ends, prepend=0)[span_slice] - 1
                )
                if checkpoint_lines := range(
                    first + -first % checkpoint_interval, last + 1, checkpoint_interval
                ):
                    yield pa.RecordBatch.from_pylist(
                        [
                            self._mark(line_no, cumulative_bytes[line_no - first])
                            for line_no in checkpoint_lines
                        ],
                        _CHECKPOINT_SCHEMA,
                    )
                position, total_read = last, cumulative_bytes[-1]
            n_scanned += len(line_ends)
            self._meter.add(0, len(line_ends), len(block))
            self._leave_frames_before(position)
            if n_scanned > span.last_line_no and span.frame_offset is not None:
                break
        final_flags = {"is_done": n_scanned <= span.last_line_no, "is_last": True}
        yield pa.RecordBatch.from_pylist(
            [self._mark(position, total_read) | final_flags], _CHECKPOINT_SCHEMA
        )

    def _pieces(self, packed: BinaryIO) -> Iterator[bytes]:
        (_, start, n_line_feeds), is_mid_line = self._frames[0], bool(
            self._span.frame_offset
        )

        def record_frame(offset: int) -> None:
            if n_line_feeds <= self._span.last_line_no:
                self._frames.append(
                    (n_line_feeds + is_mid_line, start + offset, n_line_feeds)
                )

        for chunk in filter(None, unpack(packed, record_frame)):
            n_line_feeds, is_mid_line = n_line_feeds + chunk.count(
                b"\n"
            ), not chunk.endswith(b"\n")
            yield chunk

    def _leave_frames_before(self, line_no: int) -> None:
        while len(self._frames) > 1 and self._frames[1][0] <= line_no:
            self._frames.popleft()

    def _mark(self, line_no: int, total_read: int) -> dict:
        self._leave_frames_before(line_no)
        total_lines = self._span.total_lines + line_no - self._span.after_line_no
        return dict(
            zip(
                _CHECKPOINT_SCHEMA.names,
                (line_no, total_lines, total_read, *self._frames[0][1:], False, False),
            )
        )


def _split_lines(block: bytes, line_ends: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.append(0, line_ends).astype(np.int32)),
        pa.py_buffer(block),
    ]
    return pc.binary_slice(
        pa.Array.from_buffers(pa.binary(), len(line_ends), buffers), 0, -1
    )


def unpack(
    packed: BinaryIO, on_frame: Callable[[int], None] = lambda offset: None
) -> Iterator[bytes]:
    """Yield decompressed chunks. Raises ``ZstdError`` unless the stream consists of one or more complete frames.

    Calls ``on_frame`` with the compressed byte offset of each frame after the first.
    """
    decompressor = zstandard.ZstdDecompressor(max_window_size=MAX_WINDOW_BYTES)
    frame_decoder = decompressor.decompressobj()
    bytes_consumed = 0
    while buffer := memoryview(packed.read(_READ_BYTES)):
        for start in range(0, len(buffer), _CHUNK_BYTES):
            chunk = buffer[start : start + _CHUNK_BYTES]
            bytes_consumed += len(chunk)
            while chunk:
                if frame_decoder.eof:
                    on_frame(bytes_consumed - len(chunk))
                    frame_decoder = decompressor.decompressobj()
                yield frame_decoder.decompress(chunk)
                chunk = frame_decoder.unused_data if frame_decoder.eof else b""
    if not frame_decoder.eof:
        raise zstandard.ZstdError("the file does not end with a complete frame")


def iter_line_blocks(
    chunks: Iterable[bytes], block_bytes: int = BLOCK_BYTES
) -> Iterator[bytes]:
    """Regroup byte chunks into blocks of complete lines, with every line terminated by a single LF."""
    pending, n_bytes = [], 0
    for chunk in chunks:
        n_bytes += len(chunk)
        if n_bytes >= block_bytes and (end := chunk.rfind(b"\n") + 1):
            yield _normalize_line_endings([*pending, chunk[:end]])
            pending, n_bytes = [chunk[end:]], len(chunk) - end
        else:
            pending.append(chunk)
    if remainder := _normalize_line_endings(pending):
        yield remainder if remainder.endswith(b"\n") else remainder + b"\n"


def _normalize_line_endings(chunks: list[bytes]) -> bytes:
    block = b"".join(chunks)
    # Check for CR first: a single-byte search is much faster than searching for CRLF.
    return block.replace(b"\r\n", b"\n") if b"\r" in block else block


def _find_line_ends(block: bytes) -> np.ndarray:
    """Return the offset just past each LF."""
    return np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n")) + 1
