"""Heuristic quality rules, run as a short-circuit cascade.

A document is rejected by the first rule that fires, and later rules are skipped. Rule order therefore affects
the cost but not which documents are kept. The order is planned greedily on a sample: the rule that rejects
the most documents per second runs first, and the selection is repeated on the remaining documents.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm import text_statistics as statistics
from threadmill.llm.frames import BATCH_BYTES, select_id_and_text, map_batches
from threadmill.llm.text_statistics import BASE_COUNTS, base_counts, share
from threadmill.llm.texts import Texts, split_batches_by_bytes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

Counts = dict[str, np.ndarray]


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` takes a batch of texts and their base counts and returns a rejection mask."""

    name: str
    rejects: Callable[[Texts, Counts], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's CPU seconds per sampled document and its rejection rate among documents that pass earlier rules."""

    rule: Rule
    cost: float
    selectivity: float


def _has_abnormal_word_length(_texts: Texts, counts: Counts) -> np.ndarray:
    mean_length = share(counts["word_chars"], counts["n_words"])
    return (mean_length < 3) | (mean_length > 12)


def _has_many_symbols(_texts: Texts, counts: Counts) -> np.ndarray:
    return share(counts["n_symbols"], counts["n_words"]) > 0.1


def _has_repeated_lines(texts: Texts, counts: Counts) -> np.ndarray:
    return share(counts["n_dup_lines"], texts.lines.per_text) > 0.5


def _is_mostly_uppercase(texts: Texts, _counts: Counts) -> np.ndarray:
    return (
        share(texts.count(statistics.UPPER_CASE), texts.count(statistics.LETTERS)) > 0.5
    )


def _has_few_alphabetic_words(texts: Texts, counts: Counts) -> np.ndarray:
    return share(statistics.n_words_with_letter(texts), counts["n_words"]) < 0.8


def _has_dominant_word(texts: Texts, counts: Counts) -> np.ndarray:
    return (
        share(statistics.n_most_frequent(texts.ascii_lower().words), counts["n_words"])
        > 0.3
    )


def _has_many_matching_lines(
    pattern: str, most: float, texts: Texts, _counts: Counts
) -> np.ndarray:
    return (
        share(
            pc.count_substring_regex(texts.strings, pattern).to_numpy(),
            texts.lines.per_text,
        )
        > most
    )


def _is_highly_compressible(texts: Texts, _counts: Counts) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(level=1)
    data = memoryview(texts.data)
    compressed_sizes = [
        len(compressor.compress(data[start:end]))
        for start, end in zip(texts.bounds, texts.bounds[1:])
    ]
    return share(np.array(compressed_sizes), np.diff(texts.bounds)) < 0.12


RULES = (
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("many_symbols", _has_many_symbols),
    Rule("repeated_lines", _has_repeated_lines),
    Rule("shouting", _is_mostly_uppercase),
    Rule("few_letters", _has_few_alphabetic_words),
    Rule("one_word_prevails", _has_dominant_word),
    Rule(
        "bullet_lines",
        partial(_has_many_matching_lines, r"(?m)^[ \t]*[-*•‣◦][ \t].*", 0.9),
    ),
    Rule(
        "trailing_ellipses",
        partial(_has_many_matching_lines, r"(?m)(?:\.\.\.|…)[ \t\r]*$", 0.3),
    ),
    Rule("compresses_too_well", _is_highly_compressible),
)


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000
) -> list[RuleEstimate]:
    """Order the rules by rejections per unit cost, measured on about ``sample_rows`` documents.

    Tasks run every rule on the sampled documents that pass the base test, and only the totals for
    each combination of rule results are collected. Rules that reject nothing come last, ordered by cost.
    An empty sample preserves the input order.
    """
    sample = select_id_and_text(documents).sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    profiles = sample.mapInArrow(
        partial(_profile_rules, rules=tuple(rules)),
        "verdicts array<boolean>, seconds array<double>",
    )
    seconds = F.array(*(F.sum(F.col("seconds")[index]) for index in range(len(rules))))
    outcomes = (
        profiles.groupBy("verdicts")
        .agg(F.count("*").alias("n"), seconds.alias("seconds"))
        .collect()
    )

    shape = (len(outcomes), len(rules))
    rejection_masks = np.array(
        [outcome.verdicts for outcome in outcomes], bool
    ).reshape(shape)
    remaining_counts = np.array([outcome.n for outcome in outcomes], float)
    costs = share(
        np.array([outcome.seconds for outcome in outcomes]).reshape(shape).sum(axis=0),
        remaining_counts.sum(),
    )
    estimates, pending = [], list(range(len(rules)))
    while pending:
        selectivities = share(
            remaining_counts @ rejection_masks, remaining_counts.sum()
        )
        best_index = max(
            pending,
            key=lambda index: (
                selectivities[index] / max(costs[index], 1e-12),
                -costs[index],
            ),
        )
        estimates.append(
            RuleEstimate(
                rules[best_index],
                float(costs[best_index]),
                float(selectivities[best_index]),
            )
        )
        pending.remove(best_index)
        remaining_counts = remaining_counts * ~rejection_masks[:, best_index]
    return estimates


def apply_cascade(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the rules in the given order against the full text of each document.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and duplicate an earlier line),
    ``n_repeat_words`` (words in repeated trigrams), ``base_failed`` (under 50
    words, or over half of them repeated), ``kept``, and ``rejected_by``: ``base``, the first rule that
    fired, or null. A null text is treated as empty, so its counts are 0 and it fails the base test.
    """
    count_fields = ", ".join(f"{name} bigint" for name in BASE_COUNTS)
    schema = f"doc_id bigint, {count_fields}, base_failed boolean, kept boolean, rejected_by string"
    return map_batches(
        select_id_and_text(documents),
        partial(_evaluate_batch, rules=tuple(rules)),
        schema,
    )


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000
) -> DataFrame:
    """Run ``apply_cascade`` in the order chosen by ``plan_cascade``. Only ``rejected_by`` depends on that order."""
    return apply_cascade(
        documents,
        [estimate.rule for estimate in plan_cascade(documents, rules, sample_rows)],
    )


def _fails_base_test(counts: Counts) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _filter_texts(
    texts: Texts, counts: Counts, keep_mask: np.ndarray
) -> tuple[Texts, Counts]:
    if keep_mask.all():
        return texts, counts
    return Texts(texts.strings.filter(keep_mask)), {
        name: values[keep_mask] for name, values in counts.items()
    }


def _profile_rules(
    batches: Iterable[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        counts = base_counts(texts := Texts(batch["text"]))
        texts, counts = _filter_texts(texts, counts, ~_fails_base_test(counts))
        if not len(texts) or not rules:
            continue
        rejection_masks, seconds = [], []
        for rule in rules:
            start_time = time.thread_time()
            rejection_masks.append(rule.rejects(Texts(texts.strings), counts))
            seconds.append((time.thread_time() - start_time) / len(texts))
        yield pa.record_batch(
            {
                "verdicts": np.transpose(rejection_masks).tolist(),
                "seconds": [seconds] * len(texts),
            }
        )


def _evaluate_batch(batch: pa.RecordBatch, rules: Sequence[Rule]) -> pa.RecordBatch:
    all_counts = base_counts(texts := Texts(batch["text"]))
    base_failed = _fails_base_test(all_counts)
    rejected_by = np.where(base_failed, "base", None)
    remaining_indices = np.flatnonzero(~base_failed)
    texts, counts = _filter_texts(texts, all_counts, ~base_failed)
    for rule in rules:
        if not len(remaining_indices):
            break
        is_rejected = rule.rejects(texts, counts)
        rejected_by[remaining_indices[is_rejected]] = rule.name
        remaining_indices, (texts, counts) = remaining_indices[
            ~is_rejected
        ], _filter_texts(texts, counts, ~is_rejected)
    reasons = pa.array(rejected_by, pa.string())
    result_cols = {
        "base_failed": base_failed,
        "kept": reasons.is_null(),
        "rejected_by": reasons,
    }
    return pa.record_batch({"doc_id": batch["doc_id"], **all_counts, **result_cols})
