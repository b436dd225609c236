"""Locate, count and rewrite the zstd frames of dump files inside Spark tasks.

A frame can be decompressed independently, but does not store its compressed size. Its end offset is derived
from its block headers (RFC 8878), or from the seek table at the end of a file in the seekable format.
Like ``file_tasks``, this module is pickled by value when sent to the executors.
"""

from __future__ import annotations

import io
import struct
import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import accumulate, pairwise
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark import cloudpickle

from threadmill.sources.file_tasks import (
    Batches,
    ArchiveRoot,
    describe_file_error,
    iter_rows,
    landing,
    unpack,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum compressed bytes to scan per frame, so that a file with a single huge frame is not read twice.
LONGEST_WALK = 64 << 20
_SCAN_BUFFER_BYTES = 4 << 20

# Constants defined by the zstd format and its seekable extension.
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8
_SEEK_ENTRY = "<II"
_SEEK_ENTRY_WITH_CHECKSUM = "<III"
_SEEK_FOOTER, _SEEK_FOOTER_BYTES = "<IBI", 9
_MAX_FRAME_HEADER_BYTES = 18
_BLOCK_HEADER_BYTES = 3
_CHECKSUM_BYTES = 4
_RLE_BLOCK_TYPE = 1

SEGMENT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "frame_offset": pa.int64(),
        "n_bytes": pa.int64(),
        "is_last": pa.bool_(),
    }
)
SEGMENT_COUNTS_SCHEMA = pa.unify_schemas(
    [
        SEGMENT_SCHEMA,
        pa.schema(
            {
                "n_line_feeds": pa.int64(),
                "ends_inside_line": pa.bool_(),
                "is_intact": pa.bool_(),
            }
        ),
    ]
)
COPY_RESULT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "n_frames": pa.int64(),
        "unpacked_bytes": pa.int64(),
        "error": pa.string(),
    }
)


def cut_files(
    root: ArchiveRoot, files: Batches, part_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each ``path``, starting at its ``frame_offset``, into frame-aligned segments of about ``part_bytes``.

    Files that are unreadable or have fewer than two segments produce no rows.
    """
    for file in iter_rows(files):
        bounds = []
        with suppress(OSError), root.file_system.open_input_file(
            f"{root.base}/{file['path']}"
        ) as packed:
            buffered = io.BufferedReader(packed, _SCAN_BUFFER_BYTES)
            bounds = find_segment_bounds(
                buffered, file["frame_offset"] or 0, packed.size(), part_bytes
            )
        if len(bounds) > 2:
            segments = [
                (file["path"], start, end - start, end == bounds[-1])
                for start, end in pairwise(bounds)
            ]
            yield pa.record_batch(list(zip(*segments)), schema=SEGMENT_SCHEMA)


def count_line_feeds(root: ArchiveRoot, stretches: Batches) -> Iterator[pa.RecordBatch]:
    """Add ``n_line_feeds``, ``ends_inside_line`` (null if empty) and ``is_intact`` to each segment.

    A file's last segment is not read, because no line number depends on its count.
    """
    for segment in iter_rows(stretches):
        counts = (
            {"is_intact": True}
            if segment["is_last"]
            else _count_segment_lines(root, segment)
        )
        yield pa.RecordBatch.from_pylist([segment | counts], SEGMENT_COUNTS_SCHEMA)


def reframe_files(
    source: ArchiveRoot, target: ArchiveRoot, files: Batches, frame_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Copy each ``path`` as frames of ``frame_bytes`` uncompressed bytes. Skip corrupt files and set their ``error``."""
    for file in iter_rows(files):
        path = file["path"]
        try:
            with source.file_system.open_input_stream(
                f"{source.base}/{path}", compression=None
            ) as packed:
                with landing(*target, path) as stream:
                    sizes = write_seekable(
                        stream, _iter_fixed_size_blocks(unpack(packed), frame_bytes)
                    )
            result = {"n_frames": len(sizes), "unpacked_bytes": sum(sizes)}
        except zstandard.ZstdError as error:
            result = {"error": describe_file_error(path, error)}
        yield pa.RecordBatch.from_pylist([{"path": path} | result], COPY_RESULT_SCHEMA)


def find_segment_bounds(
    packed: BinaryIO, start: int, n_bytes: int, part_bytes: int
) -> list[int]:
    """Return frame-aligned offsets from ``start`` to ``n_bytes``, about ``part_bytes`` apart, avoiding a short tail.

    Nothing is decompressed, so the bounds of a corrupt file may be wrong. Counting the segments' lines detects this.
    """
    bounds = [start]
    for end in _read_seek_table_ends(packed, n_bytes) or _scan_frame_ends(
        packed, start, n_bytes
    ):
        if end - bounds[-1] >= part_bytes and 2 * (n_bytes - end) >= part_bytes:
            bounds.append(end)
    return [*bounds, n_bytes]


def write_seekable(stream: BinaryIO, blocks: Iterable[bytes]) -> list[int]:
    """Write one frame per block, then the seek table as a skippable frame. Return the uncompressed block sizes."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    sizes = [(stream.write(compressor.compress(block)), len(block)) for block in blocks]
    entries = b"".join(struct.pack(_SEEK_ENTRY, *entry) for entry in sizes)
    seek_table = entries + struct.pack(_SEEK_FOOTER, len(sizes), 0, _SEEKABLE_MAGIC)
    stream.write(
        struct.pack(_SKIPPABLE_HEADER, _SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
    )
    return [uncompressed_size for _, uncompressed_size in sizes]


def _read_seek_table_ends(packed: BinaryIO, n_bytes: int) -> list[int]:
    """Return frame end offsets from the seek table, or ``[]`` if it is missing or does not cover the whole file."""
    footer_start = max(n_bytes - _SEEK_FOOTER_BYTES, 0)
    n_frames, flags, magic = struct.unpack(
        _SEEK_FOOTER, _read_at(packed, footer_start, _SEEK_FOOTER_BYTES)
    )
    entry_format = _SEEK_ENTRY_WITH_CHECKSUM if flags >> 7 else _SEEK_ENTRY
    entries_start = footer_start - n_frames * struct.calcsize(entry_format)
    if magic != _SEEKABLE_MAGIC or entries_start < _SKIPPABLE_HEADER_BYTES:
        return []
    entries = struct.iter_unpack(
        entry_format, _read_at(packed, entries_start, footer_start - entries_start)
    )
    end_offsets = list(accumulate(compressed_size for compressed_size, *_ in entries))
    return (
        end_offsets
        if end_offsets[-1:] == [entries_start - _SKIPPABLE_HEADER_BYTES]
        else []
    )


def _scan_frame_ends(packed: BinaryIO, start: int, n_bytes: int) -> Iterator[int]:
    while start < n_bytes and (
        start := _find_frame_end(packed, start, min(start + LONGEST_WALK, n_bytes))
    ):
        yield start


def _find_frame_end(packed: BinaryIO, start: int, limit: int) -> int | None:
    """Return the frame's end offset, or None if no frame is at ``start`` or its last block starts at or after ``limit``."""
    frame_header = _read_at(packed, start, _MAX_FRAME_HEADER_BYTES)
    magic, skippable_size = struct.unpack_from(_SKIPPABLE_HEADER, frame_header)
    if magic in _SKIPPABLE_MAGICS:
        return start + _SKIPPABLE_HEADER_BYTES + skippable_size
    try:
        has_checksum = zstandard.get_frame_parameters(frame_header).has_checksum
    except zstandard.ZstdError:
        return None
    position = start + zstandard.frame_header_size(frame_header)
    while position < limit:
        block_header = int.from_bytes(
            _read_at(packed, position, _BLOCK_HEADER_BYTES), "little"
        )
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        size = block_header >> 3
        position += _BLOCK_HEADER_BYTES + (1 if block_type == _RLE_BLOCK_TYPE else size)
        if is_last:
            return position + _CHECKSUM_BYTES * has_checksum
    return None


def _read_at(packed: BinaryIO, offset: int, n_bytes: int) -> bytes:
    """Read ``n_bytes`` at ``offset``, padding with zeros past the end of the file."""
    packed.seek(offset)
    return packed.read(n_bytes).ljust(n_bytes, b"\0")


def _count_segment_lines(root: ArchiveRoot, segment: dict) -> dict:
    n_line_feeds, ends_inside_line = 0, None
    try:
        with root.file_system.open_input_file(
            f"{root.base}/{segment['path']}"
        ) as packed:
            for chunk in filter(
                None,
                unpack(packed.get_stream(segment["frame_offset"], segment["n_bytes"])),
            ):
                n_line_feeds, ends_inside_line = n_line_feeds + chunk.count(
                    b"\n"
                ), not chunk.endswith(b"\n")
    except (zstandard.ZstdError, OSError):
        return {"is_intact": False}
    return {
        "n_line_feeds": n_line_feeds,
        "ends_inside_line": ends_inside_line,
        "is_intact": True,
    }


def _iter_fixed_size_blocks(
    chunks: Iterable[bytes], block_bytes: int
) -> Iterator[bytes]:
    """Yield blocks of ``block_bytes``. The last block may be shorter, and is empty only if the input is empty."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) > block_bytes:
            yield bytes(buffer[:block_bytes])
            del buffer[:block_bytes]
    yield bytes(buffer)
