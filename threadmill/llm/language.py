"""Language identification that labels the spans of mixed-language text.

A word's script narrows its candidates to the languages that use that script. Naive Bayes over
character n-grams scores the candidates, and the Viterbi algorithm finds the best label sequence for the
whole text, with a penalty for each language switch. Text is never shuffled during training or inference.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.llm.arrays import (
    to_list_array,
    group_indices,
    positions_in_group,
    is_run_start,
    sum_by_group,
)
from threadmill.llm.frames import map_batches, sanitize_text
from threadmill.llm.scripts import GRAM_BITS, GRAM_LENGTHS, N_SCRIPTS, Alphabet, Words
from threadmill.llm.texts import Texts, split_batches_by_bytes

UNDETERMINED = "und"

# Number of words per chunk in the Viterbi pass.
CHUNK_WORDS = 256

# Minimum fraction of a language's letters that must be in a script for the language to count as using it.
_MIN_SCRIPT_SHARE = 0.05
_SMOOTHING = 0.5

# In natural log units. A single word's evidence against a candidate is capped below the switch penalty.
_MAX_WORD_SCORE = 6.0
SWITCH_PENALTY = 12.0

_N_NGRAM_BUCKETS = 1 << GRAM_BITS
_BATCH_BYTES = 4 << 20
_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihoods`` has a row per hashed n-gram and ``written_in`` one per script; columns are ``languages``."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    written_in: np.ndarray
    alphabet: Alphabet


def fit_language_model(
    training_df: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Fit a model from the n-gram and script counts of ``text`` per ``lang``. Rows missing either are ignored.

    The model takes 512 KB per language and is sent to the tasks, so exceeding ``max_languages`` raises ``ValueError``.
    """
    alphabet = Alphabet()
    labelled_df = training_df.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text()
    )
    if (
        len(labelled_df.select("lang").distinct().take(max_languages + 1))
        > max_languages
    ):
        raise ValueError(f"there are more than {max_languages} languages")
    partial_counts = labelled_df.mapInArrow(
        partial(_count_ngrams_and_scripts, alphabet=alphabet),
        "lang string, cell bigint, n double",
    )
    total_counts = partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    counts_by_lang = (
        total_counts.groupBy("lang")
        .agg(F.collect_list(F.struct("cell", "n")).alias("cells"))
        .toArrow()
        .sort_by("lang")
    )

    languages = counts_by_lang["lang"].to_pylist()
    counts = np.zeros((_N_NGRAM_BUCKETS + N_SCRIPTS, len(languages)))
    for lang_index, buckets in enumerate(counts_by_lang["cells"]):
        counts[buckets.values.field("cell").to_numpy(), lang_index] = (
            buckets.values.field("n").to_numpy()
        )
    ngram_counts = counts[:_N_NGRAM_BUCKETS]
    letter_counts = counts[_N_NGRAM_BUCKETS:]
    totals = ngram_counts.sum(axis=0)
    # Use the same smoothing floor for all languages so that an unseen n-gram does not favour any of them.
    likelihoods = ngram_counts / totals + _SMOOTHING / totals.min(initial=np.inf)
    written_in = letter_counts >= _MIN_SCRIPT_SHARE * letter_counts.sum(axis=0)
    return LanguageModel(
        tuple(languages), np.log(likelihoods).astype(np.float32), written_in, alphabet
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Identify the languages in each document, using only its full text.

    Returns one row per input row, including duplicates and null IDs: ``doc_id``; ``spans`` of ``start``,
    exclusive ``end`` (in code points) and ``lang``; the ``lang`` that covers the most letters, with ties
    broken by code point order; and ``score``, the mean probability of that language over all letters.
    Letters in a script that no language uses contribute 0. The result is ``und`` with score 0 and no
    spans if the text is null or has no letters, or if the model is empty. Texts may have any length,
    and empty input returns no rows.
    """
    return _predict_languages(
        documents, F.col("doc_id").cast("long"), model, switch_penalty
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the unchanged rows whose text is in one of the model's languages and scores at least ``min_score``."""
    predictions = _predict_languages(
        documents, F.struct("*").alias("row"), model, SWITCH_PENALTY
    )
    return predictions.filter(
        (F.size("spans") > 0) & (F.col("score") >= min_score)
    ).select("row.*")


def _predict_languages(
    documents: DataFrame,
    passthrough_col: Column,
    model: LanguageModel,
    switch_penalty: float,
) -> DataFrame:
    input_df = documents.select(passthrough_col, sanitize_text())
    label_batch = partial(_label_batch, model=model, penalty=switch_penalty)
    schema = StructType([input_df.schema[0], *StructType.fromDDL(_RESULT_SCHEMA)])
    return map_batches(
        input_df,
        label_batch,
        schema,
        batch_bytes=4 * _BATCH_BYTES // max(len(model.languages), 4),
    )


def _count_ngrams_and_scripts(
    batches: Iterable[pa.RecordBatch], alphabet: Alphabet
) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial counts per language. The n-gram buckets are followed by one bucket per script."""
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_N_NGRAM_BUCKETS + N_SCRIPTS)
    )
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        for language in batch["lang"].unique():
            words = Words(
                Texts(batch["text"].filter(pc.equal(batch["lang"], language))), alphabet
            )
            buckets = counts[language.as_py()]
            form_counts = np.bincount(words.forms)
            for ngrams, per_form in words.grams():
                buckets[:_N_NGRAM_BUCKETS] += np.bincount(
                    ngrams, np.repeat(form_counts, per_form), _N_NGRAM_BUCKETS
                )
            buckets[_N_NGRAM_BUCKETS:] += np.bincount(
                words.form_scripts, form_counts * words.form_lengths, N_SCRIPTS
            )
    for language, buckets in counts.items():
        nonzero = np.flatnonzero(buckets)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "cell": nonzero,
                "n": buckets[nonzero],
            }
        )


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Return the word labels that maximise each text's total score minus ``penalty`` per label switch.

    ``scores`` has a row per word and a column per label, and ``bounds`` groups the rows by text.
    """

    def forward(prev_state: np.ndarray, words: np.ndarray) -> np.ndarray:
        state = np.maximum(prev_state, -penalty) + scores[words]
        return state - state.max(axis=1, keepdims=True)

    def backtrack(next_labels: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.where(
            keeps_label[words, next_labels], next_labels, best_labels[words]
        )

    reversed_states = _segmented_scan(
        scores - scores.max(axis=1, keepdims=True), bounds, forward
    )[::-1]
    best_labels = reversed_states.argmax(axis=1)
    keeps_label = reversed_states >= -penalty
    return _segmented_scan(best_labels.copy(), len(scores) - bounds[::-1], backtrack)[
        ::-1
    ]


def _segmented_scan(
    values: np.ndarray, bounds: np.ndarray, step_fn: Callable
) -> np.ndarray:
    """Scan each text in place, replacing every value after the first with ``step_fn`` of the previous value.

    All chunks are processed in lockstep, each starting from an estimate of the preceding value. A chunk is
    recomputed if that estimate changes. The effect of earlier states decays quickly, so the scan converges
    to the exact result in a few passes.
    """
    n_chunks = -(-np.maximum(np.diff(bounds) - 1, 0) // CHUNK_WORDS)
    starts = (
        np.repeat(bounds[:-1] + 1, n_chunks)
        + positions_in_group(n_chunks) * CHUNK_WORDS
    )
    remaining = np.repeat(bounds[1:], n_chunks) - starts
    lengths = np.minimum(remaining, CHUNK_WORDS)
    pending = np.arange(len(starts))
    while len(pending):
        pending = pending[np.argsort(-lengths[pending], kind="stable")]
        first_indices = starts[pending]
        last_indices = starts[pending] + lengths[pending] - 1
        estimates = values[last_indices]
        state = values[first_indices - 1]
        for step, n_active in enumerate(
            np.searchsorted(-lengths[pending], -np.arange(lengths[pending[0]])).tolist()
        ):
            words = first_indices[:n_active] + step
            values[words] = state = step_fn(state[:n_active], words)
        changed = (
            (values[last_indices] != estimates).reshape(len(pending), -1).any(axis=1)
        )
        pending = pending[changed & (remaining[pending] > CHUNK_WORDS)] + 1
    return values


def _score_word_forms(
    words: Words, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Viterbi emission score and the context-independent probability for each word form and language."""
    log_odds = sum(
        np.add.reduceat(
            model.log_likelihoods.take(ngrams, axis=0), np.cumsum(per_form) - per_form
        )
        for ngrams, per_form in words.grams()
    )
    is_known_script = model.written_in.any(axis=1, keepdims=True)
    is_candidate = (model.written_in | ~is_known_script)[words.form_scripts]
    log_odds = np.where(is_candidate, log_odds / GRAM_LENGTHS, -np.inf)
    log_odds -= log_odds.max(axis=1, keepdims=True)
    odds = np.exp(log_odds)
    scores = np.where(is_candidate, np.maximum(log_odds, -_MAX_WORD_SCORE), -np.inf)
    return scores, is_known_script[words.form_scripts] * odds / odds.sum(
        axis=1, keepdims=True
    )


def _label_batch(
    batch: pa.RecordBatch, model: LanguageModel, penalty: float
) -> pa.RecordBatch:
    lang_names = pa.array([*model.languages, UNDETERMINED])
    n_texts = len(batch)
    is_classifiable = pc.and_(
        pc.match_substring_regex(batch["text"], r"\pL"), bool(model.languages)
    )
    words = Words(Texts(pc.if_else(is_classifiable, batch["text"], "")), model.alphabet)
    text_indices = group_indices(np.diff(words.bounds))

    primary_lang = np.full(n_texts, len(model.languages))
    score = np.zeros(n_texts)
    labels = text_indices
    if len(text_indices):
        scores, probabilities = _score_word_forms(words, model)
        labels = viterbi(scores.take(words.forms, axis=0), words.bounds, penalty)
        letter_counts = np.bincount(
            text_indices * len(lang_names) + labels,
            words.lengths,
            n_texts * len(lang_names),
        ).reshape(n_texts, -1)
        primary_lang = np.where(
            letter_counts.any(axis=1), letter_counts.argmax(axis=1), primary_lang
        )
        weighted_sums = sum_by_group(
            probabilities[words.forms, primary_lang[text_indices]] * words.lengths,
            words.bounds,
        )
        score = np.minimum(
            weighted_sums / np.maximum(letter_counts.sum(axis=1), 1), 1.0
        )

    first_word = np.flatnonzero(is_run_start(text_indices, labels))
    last_word = np.append(first_word, len(labels))[1:] - 1
    fields = [
        words.starts[first_word],
        words.starts[last_word] + words.lengths[last_word],
        lang_names.take(labels[first_word]),
    ]
    spans = to_list_array(
        np.searchsorted(first_word, words.bounds),
        pa.StructArray.from_arrays(fields, ["start", "end", "lang"]),
    )
    return pa.record_batch(
        [batch[0], lang_names.take(primary_lang), score, spans],
        [batch.schema[0].name, "lang", "score", "spans"],
    )
