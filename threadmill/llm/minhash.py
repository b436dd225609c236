"""Task-level building blocks for near-duplicate detection: shingling, tensored MinHash and exact verification."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from threadmill.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    factorize,
    hash_columns,
    mix,
    group_indices,
    ranges,
    sum_by_group,
)
from threadmill.llm.texts import Texts

_BLOCK_VALUES = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters.

    Texts are near-duplicates if their ``shingle_words``-word shingles have a Jaccard index of at least ``percent``.

    A *half* is a hash of ``hashes_per_half`` minhashes, and each pair of halves forms the key of one LSH table.
    So m halves give m (m - 1) / 2 tables: by default, 60 minhashes cover 190 tables of 6 each, where
    independent bands would need 1,140. The number of halves is chosen so that the false negative rate
    at the threshold is at most ``miss_rate``; the rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 3
    miss_rate: float = 2e-5

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.miss_rate > 0
            and min(self.shingle_words, self.hashes_per_half) > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def n_halves(self) -> int:
        match_prob = (self.percent / 100) ** self.hashes_per_half
        miss_probs = (
            (n, (1 - match_prob) ** (n - 1) * (1 + (n - 1) * match_prob))
            for n in itertools.count(2)
        )
        return next(n for n, miss_prob in miss_probs if miss_prob <= self.miss_rate)


class ShingleSets:
    """The 64-bit ``hashes`` of each text's distinct shingles, grouped by ``bounds``.

    ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle of all its words.
    """

    def __init__(self, texts: Texts, width: int):
        words = texts.ascii_lower().words
        shingle_counts = np.minimum(
            words.per_text, np.maximum(words.per_text - width + 1, 1)
        )
        padded_bounds = sizes_to_bounds(words.per_text + width)
        padded = np.zeros(padded_bounds[-1], np.uint64)
        padded[ranges(padded_bounds[:-1], words.per_text)] = words.hashes
        shingles = hash_columns(
            padded[offset:][: len(padded) - width] for offset in range(width)
        )
        shingles = shingles[ranges(padded_bounds[:-1], shingle_counts)]
        _, first_idx = factorize(
            shingles + GOLDEN_GAMMA * group_indices(shingle_counts).view(np.uint64)
        )
        self.hashes = shingles[first_idx]
        self.bounds = np.searchsorted(first_idx, sizes_to_bounds(shingle_counts))
        self.sizes = np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set. Equal sets have equal checksums."""
        return np.column_stack(
            [
                sum_by_group(self.hashes, self.bounds),
                sum_by_group(mix(self.hashes), self.bounds),
            ]
        ).view(np.int64)

    def bitmaps(self, n_longs: int) -> np.ndarray:
        """Return a bitmap of ``n_longs`` 64-bit integers per set, in which each shingle toggles one bit."""
        bitmaps = np.zeros((len(self.sizes), n_longs), np.uint64)
        np.bitwise_xor.at(
            bitmaps,
            (group_indices(self.sizes), (self.hashes >> 6) % n_longs),
            1 << (self.hashes & 63),
        )
        return bitmaps.view(np.int64)

    def halves(self, similarity: SimilarityConfig) -> np.ndarray:
        """Return a row of LSH key halves per set, each salted with its index so different positions do not match."""
        n_halves = similarity.n_halves
        nonempty = np.flatnonzero(self.sizes)
        multipliers = (
            mix(np.arange(1, n_halves * similarity.hashes_per_half + 1)).astype(
                np.uint32
            )
            | 1
        )
        values = (self.hashes >> 32).astype(np.uint32)
        minhashes = np.zeros((len(multipliers), len(self.sizes)), np.uint64)
        batch_size = max(_BLOCK_VALUES // max(len(values), 1), 1)
        for i in range(0, len(multipliers), batch_size):
            permuted = multipliers[i : i + batch_size, None] * values
            minhashes[i : i + batch_size, nonempty] = np.minimum.reduceat(
                permuted, self.bounds[nonempty], axis=1
            )
        grouped_minhashes = minhashes.reshape(similarity.hashes_per_half, n_halves, -1)
        return np.ascontiguousarray(
            hash_columns([np.arange(n_halves)[:, None], *grouped_minhashes]).T
        ).view(np.int64)


def find_spanning_edges(
    sets: ShingleSets,
    components: np.ndarray,
    similarity: SimilarityConfig,
    first_half: int | None = None,
) -> list[tuple[int, int]]:
    """Return enough verified edges between rows to span the connected components of the near-duplicate graph.

    Two sets are candidates if they share at least two halves. Rows already connected by ``components`` or
    earlier edges are not compared, so a group of duplicates costs one pass rather than one per pair. If
    ``first_half`` is given, pairs that share a half with a smaller value are skipped.
    """
    halves = sets.halves(similarity)
    sizes = sets.sizes
    edges = []
    (shingles, distinct), labels = factorize(sets.hashes), components.copy()
    in_row = np.zeros(len(distinct), bool)
    for row in range(len(sizes) - 1):
        others = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        matches = halves[others] == halves[row]
        smaller = np.minimum(sizes[others], sizes[row])
        larger = np.maximum(sizes[others], sizes[row])
        is_candidate = (
            (matches.sum(axis=1) >= 2)
            & (smaller > 0)
            & (100 * smaller >= similarity.percent * larger)
        )
        if first_half is not None:
            is_candidate &= ~matches[:, halves[row] < first_half].any(axis=1)
        if not len(others := others[is_candidate]):
            continue

        row_shingles = shingles[sets.bounds[row] : sets.bounds[row + 1]]
        in_row[row_shingles] = True
        n_shared = sum_by_group(
            in_row[shingles[ranges(sets.bounds[others], sizes[others])]],
            sizes_to_bounds(sizes[others]),
        )
        in_row[row_shingles] = False
        duplicates = others[
            100 * n_shared
            >= similarity.percent * (sizes[row] + sizes[others] - n_shared)
        ]
        merged_labels, first_idx = np.unique(labels[duplicates], return_index=True)
        edges += [(row, other) for other in duplicates[first_idx].tolist()]
        labels[np.isin(labels, merged_labels)] = labels[row]
    return edges
