"""Discounts, backoff weights and recursive scoring for the Katz backoff model (Katz, 1987).

Masses are fixed-point integers in units of ``1 / MASS_SCALE`` of a count, so their sums and the
normalization are exact and independent of summation order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MASS_SCALE = 1 << 12

# Counts above this are considered reliable. They still get a minimal discount so that no word has zero probability.
MAX_DISCOUNTED = 5
_MIN_RESERVED_MASS = MASS_SCALE // 16

# Special token ids, reserved outside the word vocabulary.
UNKNOWN, START, END = range(3)
FIRST_WORD_ID = 3

# A block's lookup result for one order: the row index of the n-gram ending at each token, and the rows' columns. These
# are the count and, for the n-gram as a context, its continuations' discounted mass and their mass one order lower.
LookupResult = tuple[np.ndarray, list[np.ndarray]]


def good_turing_discounts(count_of_counts: Sequence[int]) -> tuple[int, ...]:
    """Compute the Good-Turing discount, in mass units, for each count from 0 to ``MAX_DISCOUNTED`` + 1.

    ``count_of_counts[r]`` is the number of n-grams seen r times. If an adjusted count is not between
    zero and the raw count, as happens in tiny corpora, only the minimum discount applies.
    """
    discounts = [0] + [_MIN_RESERVED_MASS] * (MAX_DISCOUNTED + 1)
    correction = (
        (MAX_DISCOUNTED + 1)
        * count_of_counts[MAX_DISCOUNTED + 1]
        / max(count_of_counts[1], 1)
    )
    for r in range(1, MAX_DISCOUNTED + 1):
        if count_of_counts[r] and correction < 1:
            ratio = (
                (r + 1) * count_of_counts[r + 1] / (r * count_of_counts[r]) - correction
            ) / (1 - correction)
            if 0 < ratio < 1:
                discounts[r] = min(
                    max(round(MASS_SCALE * r * (1 - ratio)), _MIN_RESERVED_MASS),
                    MASS_SCALE * r - 1,
                )
    return tuple(discounts)


def grams(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as columns. Each text begins with ``START``, also used as padding."""
    columns = [tokens]
    while len(columns) < order:
        columns.insert(0, np.where(columns[0] == START, START, np.roll(columns[0], 1)))
    return columns


def counts_at(lookup: LookupResult, positions: np.ndarray) -> np.ndarray:
    rows, columns = lookup
    return columns[0].take(rows[positions])


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: total and distinct training token counts, and the ``discounts`` for each order from 1."""

    n_tokens: int
    n_types: int
    unknown_mass: int
    discounts: Sequence[Sequence[int]]

    def kept_mass(self, counts: np.ndarray, order: int) -> np.ndarray:
        return MASS_SCALE * counts - np.take(
            self.discounts[order - 1], counts, mode="clip"
        )

    def log_probabilities(
        self, lookups: list[LookupResult], positions: np.ndarray, order: int
    ) -> np.ndarray:
        """Return the log10 probability of the token at each position, given the preceding ``order`` - 1 tokens."""
        counts = counts_at(lookups[order - 1], positions)
        is_seen = counts > 0
        if order == 1:
            mass = np.where(is_seen, self.kept_mass(counts, 1), self.unknown_mass)
            return (
                np.log10(mass / (MASS_SCALE * self.n_tokens))
                if self.n_tokens
                else np.zeros(len(positions))
            )

        log_probs = np.empty(len(positions))
        context_counts = counts_at(lookups[order - 2], positions[is_seen] - 1)
        log_probs[is_seen] = np.log10(
            self.kept_mass(counts[is_seen], order) / (MASS_SCALE * context_counts)
        )

        unseen, (rows, columns) = positions[~is_seen], lookups[order - 2]
        context_counts, seen_mass, lower_mass = (
            column.take(rows[unseen - 1]) for column in columns
        )
        lower_counts = (
            counts_at(lookups[order - 3], unseen - 1) if order > 2 else self.n_tokens
        )
        weights = _remaining_mass_fraction(
            seen_mass, context_counts
        ) / _remaining_mass_fraction(lower_mass, lower_counts)
        log_probs[~is_seen] = np.log10(weights) + self.log_probabilities(
            lookups, unseen, order - 1
        )
        return log_probs


def _remaining_mass_fraction(mass: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    total_mass = MASS_SCALE * np.maximum(counts, 1)
    return (total_mass - mass) / total_mass
