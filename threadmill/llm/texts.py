"""Store a batch of texts in one buffer so that tasks can split and hash words without a Python loop."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadmill.llm.arrays import (
    sizes_to_bounds,
    hash_spans,
    group_indices,
    is_run_start,
    sum_by_group,
)

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, not counting its last value."""
    for batch in batches:
        byte_offsets = sizes_to_bounds(pc.binary_length(batch[column]).to_numpy())[:-1]
        starts = np.flatnonzero(is_run_start(byte_offsets // max_bytes))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def to_buffer(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the bounds of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def binary_column(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and its bounds. Inverse of ``to_buffer``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a buffer. The slice ``bounds[i]:bounds[i + 1]`` selects the spans of text i."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        return group_indices(self.per_text)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


class Texts:
    """Non-null texts concatenated into one UTF-8 buffer, each followed by a newline."""

    def __init__(self, strings: pa.Array | pa.ChunkedArray):
        strings = (
            strings.combine_chunks()
            if isinstance(strings, pa.ChunkedArray)
            else strings
        )
        self.strings = strings.cast(pa.string())

    def __len__(self) -> int:
        return len(self.strings)

    @cached_property
    def _buffer(self) -> tuple[bytes, np.ndarray]:
        return to_buffer(pc.binary_join_element_wise(self.strings, "", "\n"))

    @property
    def data(self) -> bytes:
        return self._buffer[0]

    @property
    def bounds(self) -> np.ndarray:
        return self._buffer[1]

    def ascii_lower(self) -> Texts:
        return Texts(pc.ascii_lower(self.strings))

    def is_among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer bytes that are in ``byte_set``."""
        return np.frombuffer(
            self.data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text, including its trailing newline, that are in ``byte_set``."""
        return sum_by_group(self.is_among(byte_set), self.bounds)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def split(self, is_delimiter: np.ndarray) -> Spans:
        """Return the maximal runs of non-delimiter bytes. The mask must mark newlines as delimiters."""
        edges = np.flatnonzero(np.diff(is_delimiter, prepend=True))
        return self.spans(edges[::2].copy(), edges[1::2].copy())

    @cached_property
    def words(self) -> Spans:
        """Word spans, delimited by ASCII whitespace."""
        return self.split(self.is_among(WHITE_SPACE))

    @cached_property
    def lines(self) -> Spans:
        """Spans of the lines that contain at least one word."""
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        starts = np.concatenate([[0], ends + 1])[:-1]
        has_word = np.diff(np.searchsorted(self.words.starts, ends), prepend=0) > 0
        return self.spans(starts[has_word], ends[has_word])
