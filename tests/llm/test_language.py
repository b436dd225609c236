"""Test language identification, span detection and the optimality of Viterbi decoding."""

import itertools
import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    assign_fold,
    make_edge_case_rows,
    random_prose,
    read_rows,
    random_words,
)
from threadmill.llm import language
from threadmill.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    viterbi,
)
from threadmill.llm.queries import document_languages


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (1, random_prose(rng, 400, lang), lang)
        for lang in ("xa", "xb", "xc")
        for _ in range(3)
    ]
    return fit_language_model(
        documents(
            spark,
            [*rows, (2, None, "no text"), (3, "123", "no letter"), (4, "no lang")],
        )
    )


@pytest.mark.parametrize("chunk_words", [1, 2, 256])
def test_viterbi_finds_optimal_label_sequence(monkeypatch, chunk_words):
    def score_path(scores, labels):
        return scores[
            np.arange(len(labels)), list(labels)
        ].sum() - 1.5 * np.count_nonzero(np.diff(labels))

    monkeypatch.setattr(language, "CHUNK_WORDS", chunk_words)
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *rng.integers(0, 7, 60)])
    scores = rng.normal(0, 2, (offsets[-1], 3))
    scores[::5, 1] = -np.inf
    labels = viterbi(scores, offsets, 1.5)
    for start, end in itertools.pairwise(np.unique(offsets)):
        best_score = max(
            score_path(scores[start:end], path)
            for path in itertools.product(range(3), repeat=end - start)
        )
        assert score_path(scores[start:end], labels[start:end]) == pytest.approx(
            best_score
        )


def test_viterbi_decodes_million_word_text_within_time_limit():
    true_labels = np.arange(1_000_000) // 7_000 % 3
    scores = (
        np.random.default_rng(1).normal(0, 1, (len(true_labels), 3))
        + 9 * np.eye(3)[true_labels]
    )
    start_time = time.process_time()
    assert (viterbi(scores, np.array([0, len(true_labels)]), 12.0) == true_labels).all()
    assert time.process_time() - start_time < 5


def test_labels_and_scores_match_brute_force_naive_bayes(spark):
    def extract_ngrams(word: str) -> list[str]:
        return [
            f" {word} "[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(word) + 3 - n)
        ]

    def compute_log_odds(word: str) -> dict[str, float]:
        smoothing = 0.5 / min(lang_counts.total() for lang_counts in counts.values())
        log_probs = [
            sum(
                math.log(n[ngram] / n.total() + smoothing)
                for ngram in extract_ngrams(word)
            )
            / 4
            for n in counts.values()
        ]
        return {
            lang: log_prob - max(log_probs) for lang, log_prob in zip(counts, log_probs)
        }

    def predict_language(words: list[str]) -> tuple[str, float]:
        def score_path(labels: tuple) -> float:
            n_switches = sum(
                left != right for left, right in itertools.pairwise(labels)
            )
            return (
                sum(
                    max(log_odds[label], -6)
                    for log_odds, label in zip(word_log_odds, labels)
                )
                - 8 * n_switches
            )

        word_log_odds = list(map(compute_log_odds, words))
        labels = max(itertools.product(counts, repeat=len(words)), key=score_path)
        dominant_lang = max(
            counts,
            key=lambda lang: sum(
                len(word) for word, label in zip(words, labels) if label == lang
            ),
        )
        posteriors = [
            math.exp(log_odds[dominant_lang]) / sum(map(math.exp, log_odds.values()))
            for log_odds in word_log_odds
        ]
        return dominant_lang, pytest.approx(
            np.average(posteriors, weights=list(map(len, words))), abs=1e-3
        )

    rng = random.Random(3)
    training_words = {lang: random_words(rng, 300, lang) for lang in ("xa", "xb")}
    counts = {
        lang: Counter(ngram for word in words for ngram in extract_ngrams(word))
        for lang, words in training_words.items()
    }
    texts = [
        random_words(rng, rng.randint(1, 4), "xa")
        + random_words(rng, rng.randint(0, 4), "xb")
        for _ in range(30)
    ]
    fitted_model = fit_language_model(
        documents(
            spark,
            [(1, " ".join(words), lang) for lang, words in training_words.items()],
        )
    )
    actual_df = identify_languages(
        documents(spark, [*enumerate(map(" ".join, texts))]),
        fitted_model,
        switch_penalty=8,
    )
    assert [row[1:3] for row in collect_sorted_rows(actual_df)] == list(
        map(predict_language, texts)
    )


def test_detects_spans_in_mixed_language_text(spark, model):
    rng = random.Random(2)
    first = f"😀 {random_prose(rng, 30)} schürtz {random_prose(rng, 30)}"
    second = random_prose(rng, 12, "xb")
    third = random_prose(rng, 1, "xc")
    ((_, lang, score, spans),) = collect_sorted_rows(
        identify_languages(documents(spark, [(1, f"{first} {second} {third}")]), model)
    )
    ends = np.cumsum([len(first) + 1, len(second) + 1, len(third) + 1]).tolist()
    assert list(map(tuple, spans)) == [
        (2, ends[0] - 2, "xa"),
        (ends[0], ends[1] - 2, "xb"),
        (ends[1], ends[2] - 2, "xc"),
    ]
    assert lang == "xa" and 0.6 < score < 0.9


def test_handles_edge_case_rows_and_unknown_scripts(spark, model):
    assert model.languages == ("xa", "xb", "xc")
    corpus = documents(spark, [*make_edge_case_rows(), (1, "漢字 だけ"), (2, "́")])
    predictions = {
        row.doc_id: (row.lang, row.score)
        for row in identify_languages(corpus, model).collect()
    }
    assert {doc_id for doc_id in predictions if predictions[doc_id] == ("und", 0)} == {
        2,
        900,
        901,
        902,
        905,
    }
    assert predictions[1] == ("xa", 0)
    assert all(
        predictions[doc_id][0] == "xa" and 0.9 < predictions[doc_id][1] <= 1
        for doc_id in (None, 906, 907)
    )
    high_confidence_df = corpus.filter("doc_id IS NULL OR doc_id IN (906, 907)")
    assert collect_sorted_rows(
        filter_by_language_score(corpus, model, min_score=0.9)
    ) == collect_sorted_rows(high_confidence_df)


def test_empty_model_returns_undetermined_language(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "word")]), empty_model)
    ) == [(1, "und", 0, [])]


def test_fit_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            documents(spark, [(1, "a", "xa"), (2, "b", "xb")]), max_languages=1
        )


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir)}
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in true_labels
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
