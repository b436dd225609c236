"""Per-text statistics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np

from threadmill.llm.arrays import (
    range_coverage_mask,
    factorize,
    hash_columns,
    sum_by_group,
)
from threadmill.llm.texts import CONTINUATION_BYTES, WHITE_SPACE, Spans, Texts

SYMBOLS = b"#*$%&|<>"
UPPER_CASE = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()

# Every non-ASCII character counts as a letter and is identified by its UTF-8 lead byte.
LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the ``BASE_COUNTS`` for each text."""
    return {
        "n_words": texts.words.per_text,
        "word_chars": np.diff(texts.bounds)
        - texts.count(WHITE_SPACE + CONTINUATION_BYTES),
        "n_symbols": texts.count(SYMBOLS),
        "n_dup_lines": texts.lines.per_text - n_distinct(texts.lines),
        "n_repeat_words": n_in_repeated_windows(texts.words, 3),
    }


def n_distinct(spans: Spans) -> np.ndarray:
    """Count the distinct words or lines in each text."""
    _, first_indices = factorize(hash_columns([spans.text_numbers, spans.hashes]))
    return np.diff(np.searchsorted(first_indices, spans.bounds))


def n_most_frequent(spans: Spans) -> np.ndarray:
    """Count the occurrences of the most frequent word or line in each text."""
    codes, first_indices = factorize(hash_columns([spans.text_numbers, spans.hashes]))
    max_counts = np.zeros(len(spans.per_text), np.int64)
    np.maximum.at(max_counts, spans.text_numbers[first_indices], np.bincount(codes))
    return max_counts


def n_in_repeated_windows(words: Spans, width: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram of ``width`` words that repeats within that text."""
    n_windows = max(len(words) - width + 1, 0)
    text_indices = words.text_numbers[:n_windows]
    starts = np.flatnonzero(text_indices == words.text_numbers[width - 1 :])
    window_hashes = hash_columns(
        [text_indices, *(words.hashes[i : i + n_windows] for i in range(width))]
    )
    codes, _ = factorize(window_hashes[starts])
    repeated_starts = starts[np.bincount(codes)[codes] > 1]
    return sum_by_group(
        range_coverage_mask(repeated_starts, repeated_starts + width, len(words)),
        words.bounds,
    )


def n_words_with_letter(texts: Texts) -> np.ndarray:
    words = texts.words
    return sum_by_group(
        np.logical_or.reduceat(texts.is_among(LETTERS), words.starts), words.bounds
    )


def n_ending_in(spans: Spans, byte_set: bytes) -> np.ndarray:
    """Count the words or lines in each text whose last byte is in ``byte_set``."""
    return sum_by_group(
        np.isin(np.frombuffer(spans.data, np.uint8)[spans.ends - 1], list(byte_set)),
        spans.bounds,
    )


def share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, treating a denominator of 0 as 1."""
    return numerator / np.maximum(denominator, 1)
