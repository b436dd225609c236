"""Executor-side steps of the depth-limited radix sort: computing the leading digit and refining by bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from threadmill.llm.arrays import GOLDEN_GAMMA, sliding_64bit_view, mix, is_run_start

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor, with each run's ``row``, buffer ``start`` and window count."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    signature: np.ndarray


def signature_runs(data: bytes, bounds: np.ndarray, window: int, gram: int) -> Runs:
    """Compute each window's minimizer signature and group consecutive windows into runs.

    The signature is the minimum hash of any ``gram``-byte substring in the window, and the anchor is its position.
    Equal windows have equal signatures, and adjacent windows usually share an anchor, so one run represents
    about (window - gram) / 2 suffixes. Every row must be at least one window long.
    """
    hashes = _gram_hashes(data, gram)
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width, n_grams = 1, window - gram + 1
    while width < n_grams:
        step = min(width, n_grams - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    stops = bounds[1:] - window + 1
    run_bounds = np.sort(
        np.concatenate(
            [np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, bounds[:-1], stops]
        )
    )
    rows = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    is_valid = (run_bounds[:-1] < stops[rows]) & (run_bounds[:-1] < run_bounds[1:])
    starts = run_bounds[:-1][is_valid]
    anchors = (minimizers[starts] & _POSITION_MASK).view(np.int64)
    return Runs(
        rows[is_valid],
        starts,
        np.diff(run_bounds)[is_valid],
        anchors - starts,
        hashes[anchors].view(np.int64),
    )


def _gram_hashes(data: bytes, gram: int) -> np.ndarray:
    width = min(gram, 8)
    hashes = mix(
        sliding_64bit_view(data)[: len(data) - width + 1] << np.uint64(64 - 8 * width)
    )
    while width < gram:
        step = min(width, gram - width)
        hashes = hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * width)) + hashes[step:]
        width = width + step
    return hashes


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes that share their first ``depth`` bytes with another suffix in the same bucket.

    Each pass sorts every group by its next eight bytes and splits it where they differ. Singleton
    groups are dropped, and groups whose next bytes are all equal skip the sort.
    """
    order = np.argsort(buckets)
    suffixes = suffixes[order]
    is_group_start = is_run_start(buckets[order])
    digit_view = sliding_64bit_view(data, ">u8")
    for offset in range(0, depth, 8):
        suffixes, is_group_start = _drop_singletons(suffixes, is_group_start)
        digits = digit_view[suffixes + offset] >> np.uint64(
            8 * max(offset + 8 - depth, 0)
        )
        is_mismatch = is_run_start(digits) & ~is_group_start
        if is_mismatch.any():
            group_ids = np.cumsum(is_group_start)
            rows = np.flatnonzero(
                np.bincount(group_ids[is_mismatch], minlength=group_ids[-1] + 1)[
                    group_ids
                ]
            )
            order = rows[np.lexsort((digits[rows], group_ids[rows]))]
            suffixes[rows], digits[rows] = suffixes[order], digits[order]
            is_group_start |= is_run_start(digits)
    return _drop_singletons(suffixes, is_group_start)[0]


def _drop_singletons(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~(is_group_start & np.append(is_group_start, True)[1:])
    return suffixes[is_tied], is_group_start[is_tied]
