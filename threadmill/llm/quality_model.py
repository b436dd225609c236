"""A quality classifier: histogram gradient-boosted trees over document-level text statistics.

Each text is read once to extract a few numeric features. The trees are fitted on a bounded sample of the
labelled rows and sent to the tasks as flat, fixed-size arrays.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm import text_statistics as statistics
from threadmill.llm.arrays import list_array_to_matrix, matrix_to_list_array
from threadmill.llm.boosting import BoostingOptions, Forest, fit_forest
from threadmill.llm.frames import StepScratch, select_id_and_text, map_batches
from threadmill.llm.text_statistics import share
from threadmill.llm.texts import Texts


def _features(texts: Texts) -> dict[str, np.ndarray]:
    counts = statistics.base_counts(texts)
    n_words = counts["n_words"]
    n_chars = counts["word_chars"]
    n_lines = texts.lines.per_text
    n_letters = texts.count(statistics.LETTERS)
    return {
        "words": n_words,
        "chars_per_word": share(n_chars, n_words),
        "words_per_line": share(n_words, n_lines),
        "symbols_per_word": share(counts["n_symbols"], n_words),
        "exclamations_per_word": share(texts.count(b"!?"), n_words),
        "letter_share": share(n_letters, n_chars),
        "digit_share": share(texts.count(statistics.DIGITS), n_chars),
        "upper_case_share": share(texts.count(statistics.UPPER_CASE), n_letters),
        "distinct_word_share": share(statistics.n_distinct(texts.words), n_words),
        "repeated_word_share": share(counts["n_repeat_words"], n_words),
        "lettered_word_share": share(statistics.n_words_with_letter(texts), n_words),
        "punctuated_word_share": share(
            statistics.n_ending_in(texts.words, b".,;:"), n_words
        ),
        "repeated_line_share": share(counts["n_dup_lines"], n_lines),
        "finished_line_share": share(
            statistics.n_ending_in(texts.lines, b'.!?"'), n_lines
        ),
    }


FEATURES = tuple(_features(Texts(pa.array([""]))))


def extract_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` vector, ordered as in ``FEATURES``, for each input row.

    A null text is treated as empty, and all features of an empty text are 0.
    """
    return map_batches(
        select_id_and_text(documents),
        _extract_features_batch,
        "doc_id bigint, features array<float>",
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 100_000,
    options: BoostingOptions = BoostingOptions(),
) -> Forest:
    """Train the classifier on document features and ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``max_rows`` labelled rows, sampled by a hash of id and features, are collected. Null ids and
    other labels are ignored, rows are deduplicated, and an id with both labels is labelled 0. With a single
    class the forest predicts approximately that class for all inputs, and with no rows it predicts 0.5.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    ).filter("label IN (0, 1)")
    labelled = features.join(
        valid_labels.groupBy("doc_id").agg(F.min("label").alias("label")), "doc_id"
    )
    with StepScratch(features.sparkSession) as steps:
        labelled, metrics = steps.save_measured(labelled.distinct(), n=F.count("*"))
        sample = (
            presample_rows(labelled, metrics["n"], max_rows)
            .orderBy("lot")
            .limit(max_rows)
            .toArrow()
        )
    return fit_forest(
        list_array_to_matrix(sample["features"], len(FEATURES)),
        sample["label"].to_numpy(),
        options,
    )


def presample_rows(labelled: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Keep the rows with the lowest hash (``lot``): ``max_rows`` plus a safety margin, few enough for one task to sort."""
    row_hash = F.pmod(F.xxhash64("doc_id", "features"), F.lit(2**62)).alias("lot")
    threshold = 2**62 * (1.25 * max_rows + 100) / max(n_rows, 1)
    return labelled.select("features", "label", row_hash).filter(
        F.col("lot") < threshold
    )


def score_quality(features: DataFrame, forest: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row, including duplicates and null ids."""
    return features.mapInArrow(
        partial(map, partial(_score_batch, forest=forest)),
        "doc_id bigint, score double",
    )


def _extract_features_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    feature_matrix = np.column_stack(
        list(_features(Texts(batch["text"])).values())
    ).astype(np.float32)
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "features": matrix_to_list_array(feature_matrix)}
    )


def _score_batch(batch: pa.RecordBatch, forest: Forest) -> pa.RecordBatch:
    scores = forest.probabilities(
        list_array_to_matrix(batch["features"], len(FEATURES))
    )
    return pa.record_batch({"doc_id": batch["doc_id"], "score": scores})
