"""Executor-side computation of token boundaries for aligning two tokenizers.

The character offsets reported by the tokenizers give coarse boundaries. Tokens that share a character, such as
fragments of a multibyte character and byte fallbacks, are then positioned using their decoded byte lengths.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from threadmill.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    ranges,
    is_run_start,
    sum_by_group,
)
from threadmill.llm.texts import binary_column, to_buffer

PIECE_SPACE = "▁"

# Non-ASCII Unicode whitespace, plus the SentencePiece space marker.
_WIDE_SPACES = [
    *map(chr, range(0x2000, 0x200B)),
    *"\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000",
    PIECE_SPACE,
]

# A byte-level vocabulary maps these bytes to the same code points, and the rest, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

REMEMBERED_BYTES = 8 << 20
_RUN_BYTES = 512


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), with the decoded bytes of every token ID."""

    a_json: str
    b_model: bytes
    a_bytes: pa.Array
    b_bytes: pa.Array
    spans_words: bool

    @classmethod
    def read(
        cls, bpe_path: str | Path, sentencepiece_path: str | Path
    ) -> TokenizerPair:
        """Load both files on the driver so that executors do not need access to them."""
        a_json = Path(bpe_path).read_text(encoding="utf-8")
        b_model = Path(sentencepiece_path).read_bytes()
        a_bytes = _bpe_vocab_bytes(Tokenizer.from_str(a_json))
        b_bytes = _sentencepiece_vocab_bytes(b_model)
        spans_words = any(
            re.search(r"\S ", token.decode(errors="replace"))
            for token in a_bytes + b_bytes
        )
        return cls(a_json, b_model, pa.array(a_bytes), pa.array(b_bytes), spans_words)


def _bpe_vocab_bytes(tokenizer: Tokenizer) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    code_point_pairs = chain(
        zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES), enumerate(non_printable, 0x100)
    )
    char_to_byte = {
        chr(code_point): bytes([byte]) for code_point, byte in code_point_pairs
    }
    vocab = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return [
        b"".join(char_to_byte.get(char) or char.encode() for char in token)
        for token in vocab
    ]


def _sentencepiece_vocab_bytes(model: bytes) -> list[bytes]:
    processor = SentencePieceProcessor(model_proto=model)
    return [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(PIECE_SPACE, " ").encode()
        )
        for token_id, piece in enumerate(
            map(processor.id_to_piece, range(processor.get_piece_size()))
        )
    ]


@dataclass(frozen=True)
class Tokens:
    """One tokenizer's output, split into texts by ``bounds``. Each code is ``2 * id``, plus 1 if it ends a group."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_column(cls, column: pa.Array) -> Tokens:
        data, bounds = to_buffer(column)
        return cls(np.frombuffer(data, np.int32), bounds // 4)

    def column(self) -> pa.Array:
        return binary_column(self.codes, 4 * self.bounds)

    @property
    def ids(self) -> np.ndarray:
        return self.codes >> 1

    @property
    def group_bounds(self) -> np.ndarray:
        return np.append(0, np.flatnonzero(self.codes & 1) + 1)

    def take(self, texts: np.ndarray, bounds: np.ndarray) -> Tokens:
        """Gather the tokens for the indices in ``texts`` and regroup them into longer texts by ``bounds``."""
        sizes = self.bounds[texts + 1] - self.bounds[texts]
        return Tokens(
            self.codes.take(ranges(self.bounds[texts], sizes)),
            sizes_to_bounds(sizes)[bounds],
        )

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(
            np.append(self.codes, other.codes),
            np.append(self.bounds, other.bounds[1:] + len(self.codes)),
        )


class Aligner:
    """Encodes texts with both tokenizers and marks the token boundaries they share.

    Unless a token spans multiple words, a word with its leading space is encoded the same way in any context.
    Each distinct word is therefore aligned once and cached, until the cache exceeds ``REMEMBERED_BYTES``.
    """

    def __init__(self, pair: TokenizerPair):
        self._pair = pair
        self._a = Tokenizer.from_str(pair.a_json)
        self._b = SentencePieceProcessor(model_proto=pair.b_model)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._forget()

    def align(self, strings: pa.Array) -> tuple[Tokens, Tokens]:
        """Tokenize and align each text with a space prepended.

        A text yields no tokens if it is empty or does not round-trip exactly through both tokenizers.
        """
        is_empty = np.asarray(pc.equal(strings, ""))
        # SentencePiece adds no leading space to an empty text, so use "." as a placeholder.
        prefixed = pc.binary_join_element_wise(
            "", pc.if_else(is_empty, ".", strings.cast(pa.string())), " "
        )
        data, text_bounds = to_buffer(prefixed)
        space_offsets = np.setdiff1d(
            np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20), text_bounds - 1, True
        )
        word_bounds = np.sort(
            np.append(space_offsets[self._ends_word(data, space_offsets)], text_bounds)
        )
        word_bounds = word_bounds[is_run_start(word_bounds)]
        word_ids = self._numbers_of(binary_column(data, word_bounds))
        bounds = np.searchsorted(word_bounds, text_bounds)
        is_valid = (sum_by_group(~self._is_spelled[word_ids], bounds) == 0) & ~is_empty
        word_ids = word_ids[np.repeat(is_valid, np.diff(bounds))]
        bounds = sizes_to_bounds(np.diff(bounds) * is_valid)
        return self._a_tokens.take(word_ids, bounds), self._b_tokens.take(
            word_ids, bounds
        )

    def _forget(self) -> None:
        self._numbers, self._n_bytes, self._is_spelled = {}, 0, np.zeros(0, bool)
        self._a_tokens = self._b_tokens = Tokens(
            np.zeros(0, np.int32), np.zeros(1, np.int64)
        )

    def _ends_word(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return whether both tokenizers are guaranteed to split at each offset when a space follows it."""
        preceding = np.ndarray(len(data) + 1, ">u4", bytes(4) + data, strides=(1,))[
            offsets
        ]
        wide_spaces = [int.from_bytes(space.encode()) for space in _WIDE_SPACES]
        follows_space = (
            (preceding & 0xFF <= 0x20)
            | np.isin(preceding & 0xFFFF, wide_spaces)
            | np.isin(preceding & 0xFFFFFF, wide_spaces)
        )
        return ~(follows_space | self._pair.spans_words)

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, aligning and caching any new words."""
        if self._n_bytes > REMEMBERED_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        cache = self._numbers
        n_cached = len(self._numbers)
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        word_ids = np.array(
            [cache.setdefault(word, len(cache)) for word in distinct_words], np.int64
        )
        if len(new_words := dict_encoded.dictionary.filter(word_ids >= n_cached)):
            a_tokens, b_tokens = self._align_words(new_words)
            is_lossless = _decodes_to_texts(
                a_tokens, self._pair.a_bytes, new_words
            ) & _decodes_to_texts(b_tokens, self._pair.b_bytes, new_words)
            self._a_tokens, self._b_tokens = (
                self._a_tokens + a_tokens,
                self._b_tokens + b_tokens,
            )
            self._is_spelled, self._n_bytes = (
                np.append(self._is_spelled, is_lossless),
                self._n_bytes + new_words.nbytes,
            )
        return word_ids[dict_encoded.indices.to_numpy()]

    def _align_words(self, words: pa.Array) -> tuple[Tokens, Tokens]:
        """Align words in concatenated runs, since per-call overhead exceeds the cost of encoding a short word."""
        data, bounds = to_buffer(words)
        run_bounds = bounds[
            is_run_start(bounds // _RUN_BYTES)
            | ~self._ends_word(data, bounds)
            | (bounds == len(data))
        ]
        runs = [
            data[start:end].decode() for start, end in pairwise(run_bounds.tolist())
        ]
        char_bounds = np.append(
            np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 0b10), len(data)
        )
        run_char_starts = np.searchsorted(char_bounds, run_bounds[:-1])

        a_encoded = [
            (enc.ids, enc.offsets)
            for enc in (self._a.encode(run, add_special_tokens=False) for run in runs)
        ]
        a_ids, a_ends = _byte_end_offsets(
            a_encoded, run_char_starts, char_bounds, self._pair.a_bytes
        )
        # SentencePiece adds the leading space itself.
        mappings = self._b.encode(
            [run[1:] for run in runs], return_type="offset_mapping", num_threads=1
        )
        b_encoded = [(mapping["ids"], mapping["offsets"]) for mapping in mappings]
        b_ids, b_ends = _byte_end_offsets(
            b_encoded, run_char_starts + 1, char_bounds, self._pair.b_bytes
        )

        def mark_shared_boundaries(
            ids: np.ndarray, ends: np.ndarray, other_ends: np.ndarray
        ) -> Tokens:
            return Tokens(
                ids << 1 | np.isin(ends, other_ends),
                np.searchsorted(ends, bounds, "right"),
            )

        return mark_shared_boundaries(a_ids, a_ends, b_ends), mark_shared_boundaries(
            b_ids, b_ends, a_ends
        )


def _byte_end_offsets(
    encoded: Sequence[tuple[list, list]],
    run_char_starts: np.ndarray,
    char_bounds: np.ndarray,
    token_bytes: pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token IDs of all runs and their end byte offsets, given character spans relative to each run."""
    ids = np.fromiter(chain.from_iterable(ids for ids, _ in encoded), np.int32)
    spans = np.fromiter(
        chain.from_iterable(chain.from_iterable(spans for _, spans in encoded)),
        np.int64,
    )
    starts, ends = spans.reshape(-1, 2).T + np.repeat(
        run_char_starts, [len(ids) for ids, _ in encoded]
    )
    # A token that ends mid-character has either an empty span or one that overlaps the next token's.
    is_char_boundary = (starts < ends) & (
        ends <= np.append(starts[1:], len(char_bounds))
    )
    decoded_ends = np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids])
    last_boundary = np.maximum.accumulate(is_char_boundary * np.arange(1, len(ids) + 1))
    return (
        ids,
        decoded_ends + np.append(0, char_bounds[ends] - decoded_ends)[last_boundary],
    )


def _decodes_to_texts(
    tokens: Tokens, token_bytes: pa.Array, texts: pa.Array
) -> np.ndarray:
    return np.asarray(
        pc.equal(
            pc.binary_join(
                to_list_array(tokens.bounds, token_bytes.take(tokens.ids)), b""
            ),
            texts,
        )
    )
