"""Unicode script ranges, word tokenization and character n-grams for language identification."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from threadmill.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    factorize,
    hash_spans,
    mix,
    ranges,
    is_run_start,
)
from threadmill.llm.texts import Spans, Texts

# Unicode blocks of the major scripts, as inclusive code point ranges. All other letters share a fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Scripts that do not separate words with spaces.
UNSPACED_SCRIPTS = ("Thai", "Lao", "Tibetan", "Myanmar", "Khmer", "Kana", "Han")
UNSPACED = [block for script in UNSPACED_SCRIPTS for block in SCRIPT_RANGES[script]]

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = _OTHER_SCRIPT + 1

# Exclusive upper bound on the code points of letters.
_MAX_CODE_POINT = 0x323B0

GRAM_LENGTHS = 4
GRAM_BITS = 17


class Alphabet:
    """Script and lowercase lookup tables by code point. Combining marks in a script's ranges count as its letters."""

    def __init__(self):
        characters = [chr(code) for code in range(_MAX_CODE_POINT + 1)]
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        self.lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self.scripts = np.where(categories == "L", _OTHER_SCRIPT, _NO_LETTER).astype(
            np.uint8
        )
        for script, blocks in enumerate(SCRIPT_RANGES.values(), 1):
            for first, last in blocks:
                self.scripts[first : last + 1][
                    np.isin(categories[first : last + 1], ["L", "M"])
                ] = script


class WideCharacters:
    """Code points (``codes``) and start and end byte offsets of a batch's characters at or above U+0800."""

    def __init__(self, texts: Texts):
        data = np.frombuffer(texts.data, np.uint8)
        self.starts = np.flatnonzero(data >= 0xE0)
        self.ends = self.starts + 3 + (data[self.starts] >= 0xF0)
        decoded = data[ranges(self.starts, self.ends - self.starts)].tobytes().decode()
        self.codes = np.frombuffer(decoded.encode("utf-32-le"), np.uint32)

    def are_in(self, blocks: list[tuple[int, int]]) -> np.ndarray:
        return np.any(
            [(first <= self.codes) & (self.codes <= last) for first, last in blocks],
            axis=0,
        )

    def follow(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each character immediately follows one selected by ``mask``."""
        return np.roll(mask, 1) & (np.roll(self.ends, 1) == self.starts)

    def bytes_of(self, mask: np.ndarray) -> np.ndarray:
        return ranges(self.starts[mask], (self.ends - self.starts)[mask])


def interleave_spans(
    texts: Texts, spans: Spans, starts: np.ndarray, ends: np.ndarray
) -> Spans:
    """Merge ``spans`` with additional spans in offset order. No span may be nested inside another."""
    if not len(starts):
        return spans
    return texts.spans(
        np.sort(np.append(spans.starts, starts)), np.sort(np.append(spans.ends, ends))
    )


class Words:
    """The words in a batch of texts, defined as maximal runs of letters from the same script.

    ``starts`` (within the text) and ``lengths`` are in code points, and ``bounds`` groups the words by
    text. ``forms`` maps each word to the id of its spelling, so each distinct form is processed only once.
    """

    def __init__(self, texts: Texts, alphabet: Alphabet):
        utf32_bytes = texts.data.decode().encode("utf-32-le")
        codes = np.frombuffer(utf32_bytes, np.uint32)
        scripts = alphabet.scripts.take(codes, mode="clip")
        run_starts = np.flatnonzero(is_run_start(scripts))
        letter_runs = np.flatnonzero(scripts[run_starts] != _NO_LETTER)
        starts = run_starts[letter_runs]
        ends = run_starts[letter_runs + 1]
        text_bounds = sizes_to_bounds(pc.utf8_length(texts.strings).to_numpy() + 1)

        self.bounds = np.searchsorted(starts, text_bounds)
        self.starts = starts - np.repeat(text_bounds[:-1], np.diff(self.bounds))
        self.lengths = ends - starts
        self.forms, first_idx = factorize(hash_spans(utf32_bytes, 4 * starts, 4 * ends))
        self.form_scripts, self.form_lengths = (
            scripts[starts[first_idx]],
            self.lengths[first_idx],
        )
        self._letters = alphabet.lower[
            codes[ranges(starts[first_idx], self.form_lengths)]
        ]

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the n-gram hashes of all forms in order and the count per form (at least one).

        Each form is lowercased and padded with one blank on each side.
        """
        padded_bounds = sizes_to_bounds(self.form_lengths + 2)
        padded = np.zeros(padded_bounds[-1] + GRAM_LENGTHS, np.uint64)
        padded[ranges(padded_bounds[:-1] + 1, self.form_lengths)] = self._letters
        hashes = np.full(padded_bounds[-1], GOLDEN_GAMMA)
        for length in range(1, GRAM_LENGTHS + 1):
            hashes = mix(hashes + padded[length - 1 :][: padded_bounds[-1]])
            gram_counts = np.maximum(self.form_lengths + 3 - length, 1)
            yield (
                hashes[ranges(padded_bounds[:-1], gram_counts)] >> (64 - GRAM_BITS)
            ).view(np.int64), gram_counts
