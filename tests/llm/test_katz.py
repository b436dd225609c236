"""Test the sharded Katz model against an in-memory textbook implementation whose probabilities sum to one."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    assign_fold,
    tokenize_lowercase,
    make_edge_case_rows,
    read_rows,
)
from threadmill.llm import katz, shards
from threadmill.llm.backoff import MASS_SCALE, good_turing_discounts
from threadmill.llm.katz import KatzModel
from threadmill.llm.queries import language_model_scores

START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.events(text):
                for start in range(order):
                    self.after[history[start:]][token] += 1
        spectra = [Counter() for _ in range(order)]
        for history, counts in self.after.items():
            spectra[len(history)].update(counts.values())
        self.discounts = [good_turing_discounts(spectrum) for spectrum in spectra]
        self.distribution = cache(self._distribution)

    def events(self, text):
        tokens = (START,) * (self.order - 1) + (*tokenize_lowercase(text), END)
        return [
            (tokens[end - self.order + 1 : end], tokens[end])
            for end in range(self.order - 1, len(tokens))
        ]

    def _distribution(self, history) -> tuple[dict, float]:
        counts = self.after[history]
        discounts = self.discounts[len(history)]
        total = counts.total()
        seen_probs = {
            token: (n - discounts[min(n, 6)] / MASS_SCALE) / total
            for token, n in counts.items()
        }
        lower_order_mass = (
            sum(self.probability(history[1:], token) for token in seen_probs)
            if history
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, history, token) -> float:
        seen_probs, backoff_weight = self.distribution(history)
        return seen_probs.get(token) or backoff_weight * (
            self.probability(history[1:], token) if history else 1
        )

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def zipf_texts(seed: int, n_texts: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(60)))
        for _ in range(n_texts)
    ]


def test_discounts_follow_good_turing():
    spectrum = [0, 1000, 300, 150, 90, 60, 40, 500]
    for count, discount in list(enumerate(good_turing_discounts(spectrum)))[1:6]:
        adjusted_count = (count + 1) * spectrum[count + 1] / spectrum[count]
        assert 1 - discount / MASS_SCALE / count == pytest.approx(
            (adjusted_count / count - 0.24) / 0.76, abs=1 / MASS_SCALE
        )
    assert all(
        0 < discount < MASS_SCALE
        for discount in good_turing_discounts([0, 0, 3, 0, 9, 0, 1, 0])[1:]
    )


@pytest.mark.parametrize(("order", "fan_out"), [(1, 2), (3, 4), (4, 1024)])
def test_scores_match_normalized_reference_model(
    spark, tmp_path, monkeypatch, order, fan_out
):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 2_500)
    training_texts = zipf_texts(1, 150) + ["always the same"] * 9 + [None, ""]
    eval_rows = [
        *enumerate(
            training_texts[:20] + zipf_texts(2, 400) + ["always the other", None, ""]
        ),
        (None, "w1"),
        (0, "w2"),
    ]
    reference = ReferenceKatzModel(training_texts, order)
    for history, _ in reference.events(eval_rows[30][1]) + reference.events(
        "always the same"
    ):
        assert sum(
            reference.probability(history, token)
            for token in [*reference.after[()], UNKNOWN]
        ) == pytest.approx(1)

    KatzModel.fit(
        documents(spark, [(1, text) for text in training_texts]),
        order,
        str(tmp_path / "model"),
    )
    model = KatzModel.load(spark, str(tmp_path / "model"))
    actual = collect_sorted_rows(
        model.score(documents(spark, eval_rows)), "doc_id", "score"
    )
    expected = sorted(
        ((doc_id, reference.score(text)) for doc_id, text in eval_rows),
        key=lambda row: (row[0] is not None, row),
    )
    assert model.vocabulary.n_shards > 4
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert [row[1] for row in actual] == pytest.approx(
        [row[1] for row in expected], rel=1e-9
    )


def test_empty_model_scores_edge_case_rows_as_zero(spark):
    rows = make_edge_case_rows()
    scores = KatzModel.fit(documents(spark, []), order=2).score(documents(spark, rows))
    assert Counter(collect_sorted_rows(scores)) == Counter(
        (doc_id, len(tokenize_lowercase(text)) + 1, 0, 0, 0) for doc_id, text in rows
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    tokens = {
        row["doc_id"]: [*tokenize_lowercase(row["text"]), END]
        for row in read_rows(sample_dir)
    }
    counts = Counter(
        token
        for doc_id in tokens
        if assign_fold(doc_id, 7) != 2
        for token in tokens[doc_id]
    )
    n_tokens = counts.total()
    rows = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens)
    for row in rows:
        token_counts = [counts.get(token, 0) for token in tokens[row.doc_id]]
        assert row[1:5] == (
            assign_fold(row.doc_id, 7) == 2,
            len(token_counts),
            sum(map(bool, token_counts)),
            n_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((n + 1) / (n_tokens + len(counts) + 1)) for n in token_counts
            )
        )
    assert (
        0
        > sum(row.score for row in rows if row.held_out)
        > 0.9 * sum(row.base_score for row in rows if row.held_out)
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        10
        ** (-sum(row.score for row in held_out) / sum(row.n_tokens for row in held_out))
        < 350
    )


def test_fit_and_score_handles_edge_cases_and_text_exceeding_block_size(
    spark, monkeypatch
):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 50_000)
    rows = [(doc_id, text and text[:120_000]) for doc_id, text in make_edge_case_rows()]
    reference = ReferenceKatzModel([text for _, text in rows], 3)
    _, scores = KatzModel.fit_and_score(documents(spark, rows), F.lit(True))
    expected = sorted(reference.score(text) for _, text in rows)
    assert [
        score for (score,) in collect_sorted_rows(scores, "score")
    ] == pytest.approx(expected)


@pytest.mark.parametrize(("n_training", "fan_out"), [(100, 4), (20, 1024)])
def test_fit_and_score_skips_vocabulary_and_highest_order_lookups(
    spark, monkeypatch, n_training, fan_out
):
    def record_lookup(table, *args):
        queried_files.extend(table.shards.inputFiles())
        return original_ask(table, *args)

    original_ask = shards.ShardedTable.ask
    queried_files = []
    monkeypatch.setattr(shards.ShardedTable, "ask", record_lookup)
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 2_500)
    rows = [
        *enumerate(zipf_texts(3, 130)),
        (0, None),
        (1, ""),
        (2, "w1 w2"),
        (2, "w1 w2"),
    ]
    rows += [
        (None, "w1 unseen w2"),
        (500, None),
        (501, "only unseen words"),
        (501, "only unseen words"),
    ]
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id < n_training], 3
    )

    model, scores = KatzModel.fit_and_score(
        documents(spark, rows), F.col("doc_id") < n_training
    )
    expected = sorted(reference.score(text) for _, text in rows)
    assert [
        score for (score,) in collect_sorted_rows(scores, "score")
    ] == pytest.approx(expected, rel=1e-9)
    assert model.smoothing.n_types == len(reference.after[()])
    assert queried_files and set(queried_files).isdisjoint(
        model.vocabulary.shards.inputFiles() + model.tables[-1].shards.inputFiles()
    )
