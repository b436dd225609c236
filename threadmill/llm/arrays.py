"""Hashing and ragged-array helpers for the NumPy code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CACHE_BLOCK_SIZE = 1 << 13
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def cache_sized_slices(size: int) -> list[slice]:
    """Return slices small enough for chained array operations on each to stay in the CPU cache."""
    return [
        slice(start, start + _CACHE_BLOCK_SIZE)
        for start in range(0, size, _CACHE_BLOCK_SIZE)
    ]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all 64 input bits."""
    return _mix_in_place(values.view(np.uint64).copy())


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across equal-length columns of 64-bit integers."""
    hashes = GOLDEN_GAMMA
    for column in columns:
        hashes = _mix_in_place(np.add(hashes, column.view(np.uint64), order="C"))
    return hashes


def _mix_in_place(values: np.ndarray) -> np.ndarray:
    for chunk_slice in cache_sized_slices(values.size):
        chunk = values.reshape(-1)[chunk_slice]
        chunk ^= chunk >> 30
        chunk *= _MULTIPLIERS[0]
        chunk ^= chunk >> 27
        chunk *= _MULTIPLIERS[1]
        chunk ^= chunk >> 31
    return values


def sliding_64bit_view(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return a view whose element i is the 64-bit integer at byte offset i, zero-padded past the end."""
    return np.ndarray(len(data) + 1, dtype, data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``."""
    chunk_view = sliding_64bit_view(data)
    lengths = ends - starts
    hashes = mix(
        (chunk_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_chunks = (lengths[long_spans] - 1) >> 3
        offsets = 8 * (positions_in_group(n_extra_chunks) + 1)
        chunks = chunk_view[np.repeat(starts[long_spans], n_extra_chunks) + offsets]
        chunks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(lengths[long_spans], n_extra_chunks) - offsets, 8)
        ]
        hashes[long_spans] += np.add.reduceat(
            mix(chunks - offsets.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_bounds(n_extra_chunks)[:-1],
        )
    return hashes


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to offsets: the start of each group, then the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of consecutive groups."""
    return ranges(0, sizes)


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values in each group. An empty group sums to 0."""
    totals = np.zeros(
        len(bounds) - 1,
        values.dtype if values.itemsize == 8 else np.result_type(values, np.int64),
    )
    non_empty = np.flatnonzero(bounds[1:] > bounds[:-1])
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=totals.dtype)
    return totals


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def argsort_high_bits(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of unsigned keys, ignoring the low bits needed to store an index.

    Sorting plain integers is many times faster than a hash table or ``argsort``, so the index is packed into each key.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    keys = keys & ~index_mask
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    return keys.view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted hashes."""
    hashes = hashes.view(np.uint64)
    order = argsort_high_bits(hashes)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes.take(order)
    return order, sorted_hashes


def factorize(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode hashes as integer codes in order of appearance, returning the codes and each code's first index."""
    order, sorted_hashes = sort_hashes(hashes)
    run_starts = np.flatnonzero(is_run_start(sorted_hashes))
    first_by_hash = order[run_starts]
    first_indices = np.sort(first_by_hash)
    codes = np.empty(len(order), np.int32)
    codes[first_indices] = np.arange(len(first_indices))
    codes[order] = np.repeat(
        codes[first_by_hash], np.diff(run_starts, append=len(order))
    )
    return codes.astype(np.int64), first_indices


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per group of values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, width)
