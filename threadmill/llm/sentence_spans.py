"""Deduplicate passages using sliding spans of sentences, keeping the first occurrence of each.

A span starts at every sentence. Only span hashes are shuffled and joined to find duplicates; the
results are joined back to the texts once, at the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.arrays import (
    sizes_to_bounds,
    range_coverage_mask,
    hash_columns,
    group_indices,
    positions_in_group,
    ranges,
    sum_by_group,
)
from threadmill.llm.frames import (
    ROW_KEY,
    StepScratch,
    keep,
    map_batches,
    row_key,
    sanitize_text,
)
from threadmill.llm.scripts import UNSPACED, WideCharacters, interleave_spans
from threadmill.llm.texts import WHITE_SPACE, Texts
from threadmill.operators.skew import lookup

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")
_WIDE_SENTENCE_TERMINATORS = list(map(ord, "。！？"))
_WIDE_CLOSING_PUNCTUATION = list(map(ord, "」』）”’"))


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings. A span covers ``sentences`` sentences and is extended until it has ``min_words`` words.

    The minimum prevents matches on short stock phrases that recur by chance. A span ends early once it
    reaches ``enough_words``, so passages of one or two long sentences are still detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30


def remove_repeated_spans(
    documents: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence covered by a span that already occurred in the same or an earlier document.

    A sentence ends at the end of a line, or at a word ending in ``.``, ``!`` or ``?`` plus at most one
    closing quote or bracket. ``。``, ``！`` and ``？`` need no trailing space, and in scripts
    without spaces each character is a word. Spans are compared by a 64-bit hash of their words, ignoring
    ASCII case. Occurrences are ordered by ``doc_id`` (nulls last), then by position. Ties between
    different texts are broken by text hash, and rows with the same id and text count as one.

    Returns one row per input row: ``doc_id``, ``n_sentences``, ``n_removed`` (sentences),
    ``n_removed_words``, and the ``text`` without the removed sentences and their trailing whitespace.
    Text with nothing to remove is unchanged, including text that is null, empty or too short for a span.
    Texts may have any length. Empty input produces empty output.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"),
        *row_key(),
        F.isnull("text").alias("absent"),
        sanitize_text(),
    )
    schema = "row_id bigint, row_hash int, first int, last int, span bigint"
    with StepScratch(documents.sparkSession) as steps:
        spans = steps.save(
            map_batches(
                rows.select(*ROW_KEY, "text"), partial(_hash_spans, shape=shape), schema
            )
        )
        duplicates = keep(_find_duplicate_spans(spans, steps))
    joined = rows.join(duplicates, ROW_KEY, "left").drop(*ROW_KEY)
    return map_batches(
        joined,
        _remove_repeats_batch,
        "doc_id bigint, n_sentences bigint, n_removed bigint, n_removed_words bigint, text string",
    )


def _find_duplicate_spans(spans: DataFrame, steps: StepScratch) -> DataFrame:
    """Return each document's ``repeats``: the ``first`` and ``last`` sentence of every span that occurred earlier.

    Most spans occur once, so a count, which needs no sort, filters them out before positions are compared.
    """
    position = F.struct(*ROW_KEY, "first")
    duplicate_hashes = steps.save(
        spans.groupBy("span").count().filter("count > 1").select("span")
    )
    occurrences = steps.save(
        lookup(
            spans, duplicate_hashes, ["span"], "inner", spread_by=[*ROW_KEY, "first"]
        )
    )
    first_occurrences = steps.save(
        occurrences.groupBy("span").agg(F.min(position).alias("earliest"))
    )
    joined = lookup(
        occurrences, first_occurrences, ["span"], "inner", spread_by=[*ROW_KEY, "first"]
    )
    duplicates = joined.filter(position != F.col("earliest"))
    return duplicates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("first", "last")).alias("repeats")
    )


class _Sentences:
    """A batch's sentence segmentation: ``word_bounds`` groups ``words`` by sentence, ``bounds`` sentences by text."""

    def __init__(self, texts: Texts):
        wide = WideCharacters(texts)
        words = texts.words
        data = np.frombuffer(texts.data, np.uint8)
        is_terminator = np.isin(wide.codes, _WIDE_SENTENCE_TERMINATORS)
        is_closing = np.isin(wide.codes, _WIDE_CLOSING_PUNCTUATION) & wide.follow(
            is_terminator
        )
        if (is_char_token := wide.are_in(UNSPACED) | is_terminator | is_closing).any():
            is_separator = texts.is_among(WHITE_SPACE).copy()
            is_separator[wide.bytes_of(is_char_token)] = True
            words = interleave_spans(
                texts,
                texts.split(is_separator),
                wide.starts[is_char_token],
                wide.ends[is_char_token],
            )
        self.words = words
        last_bytes = data[words.ends - 1]
        ends_sentence = np.isin(
            np.where(
                np.isin(last_bytes, _CLOSING_PUNCTUATION),
                data[words.ends - 2],
                last_bytes,
            ),
            _SENTENCE_TERMINATORS,
        )
        ends_sentence[
            np.searchsorted(
                words.starts,
                wide.starts[is_terminator & ~np.roll(is_closing, -1) | is_closing],
            )
        ] = True
        ends_sentence[np.searchsorted(words.starts, texts.lines.ends) - 1] = True
        self.word_bounds = np.concatenate([[0], np.flatnonzero(ends_sentence) + 1])
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)
        self.n_words = np.diff(self.word_bounds)


def _hash_sequences(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Combine each consecutive group of hashes into one order-sensitive hash."""
    return sum_by_group(
        hash_columns([positions_in_group(sizes), hashes]), sizes_to_bounds(sizes)
    )


def _hash_spans(batch: pa.RecordBatch, shape: SpanConfig) -> pa.RecordBatch:
    texts = Texts(batch["text"]).ascii_lower()
    sentences = _Sentences(texts)
    text_idx, starts = group_indices(np.diff(sentences.bounds)), np.arange(
        len(sentences.n_words)
    )

    def find_ends(n_words: int) -> np.ndarray:
        return np.searchsorted(
            sentences.word_bounds, sentences.word_bounds[:-1] + n_words
        )

    ends = np.minimum(
        np.maximum(starts + shape.sentences, find_ends(shape.min_words)),
        find_ends(shape.enough_words),
    )
    in_bounds = ends <= sentences.bounds[text_idx + 1]
    text_idx, starts, sizes = (
        text_idx[in_bounds],
        starts[in_bounds],
        (ends - starts)[in_bounds],
    )
    hashes = _hash_sequences(
        _hash_sequences(sentences.words.hashes, sentences.n_words)[
            ranges(starts, sizes)
        ],
        sizes,
    )
    first = starts - sentences.bounds[text_idx]
    columns = {
        "first": first.astype(np.int32),
        "last": (first + sizes - 1).astype(np.int32),
        "span": hashes.view(np.int64),
    }
    return pa.record_batch(
        {name: batch[name].take(text_idx) for name in ROW_KEY} | columns
    )


def _remove_repeats_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts(batch["text"])
    sentences = _Sentences(texts)
    duplicates = batch["repeats"].flatten()
    offsets = np.repeat(
        sentences.bounds[:-1], batch["repeats"].value_lengths().fill_null(0).to_numpy()
    )
    first, last = (
        offsets + duplicates.field(name).to_numpy() for name in ("first", "last")
    )
    is_removed = range_coverage_mask(first, last + 1, len(sentences.n_words))

    starts = sentences.words.starts[sentences.word_bounds[:-1]]
    text_ends = np.repeat(texts.bounds[1:] - 1, np.diff(sentences.bounds))
    removed_sizes = is_removed * (
        np.minimum(np.append(starts, len(texts.data))[1:], text_ends) - starts
    )
    removed_idx = np.concatenate([ranges(starts, removed_sizes), texts.bounds[1:] - 1])
    output_bounds = sizes_to_bounds(
        np.diff(texts.bounds) - 1 - sum_by_group(removed_sizes, sentences.bounds)
    ).astype(np.int32)
    output_bytes = np.delete(np.frombuffer(texts.data, np.uint8), removed_idx)
    deduped_texts = pa.StringArray.from_buffers(
        len(batch), pa.py_buffer(output_bounds), pa.py_buffer(output_bytes)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_sentences": np.diff(sentences.bounds),
            "n_removed": sum_by_group(is_removed, sentences.bounds),
            "n_removed_words": sum_by_group(
                is_removed * sentences.n_words, sentences.bounds
            ),
            "text": pc.if_else(batch["absent"], None, deduped_texts),
        }
    )
