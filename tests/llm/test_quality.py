"""Tests for quality rule metrics, cost-based rule ordering and the gradient-boosted quality classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard

from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    assign_fold,
    tokenize_lowercase,
    make_edge_case_rows,
    random_prose,
    read_rows,
    random_words,
    words,
    write_corpus_tables,
)
from threadmill.llm.boosting import BoostingOptions, fit_forest
from threadmill.llm.quality_model import (
    FEATURES,
    extract_features,
    fit_quality_model,
    score_quality,
    presample_rows,
)
from threadmill.llm.quality_rules import RULES, Rule, apply_cascade, plan_cascade
from threadmill.llm.queries import quality_scores, quality_verdicts


def reference_quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    metrics = (
        len(tokens),
        len("".join(tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *metrics,
        len(repeated),
        len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    )


LETTER_PATTERN = r"[A-Za-z\x80-\U0010FFFF]"


def reference_features(text: str | None) -> list[float]:
    def count_matches(pattern: str) -> int:
        return len(re.findall(pattern, text or ""))

    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_words, n_chars, n_symbols, n_dup_lines, n_repeated, _ = reference_quality_counts(
        text
    )
    ratios = [
        (n_words, 1),
        (n_chars, n_words),
        (n_words, len(lines)),
        (n_symbols, n_words),
    ]
    ratios += [
        (count_matches("[!?]"), n_words),
        (count_matches(LETTER_PATTERN), n_chars),
        (count_matches("[0-9]"), n_chars),
    ]
    ratios += [(count_matches("[A-Z]"), count_matches(LETTER_PATTERN))]
    n_with_letters = sum(bool(re.search(LETTER_PATTERN, word)) for word in tokens)
    n_punctuated = sum(word[-1] in ".,;:" for word in tokens)
    ratios += [
        (n, n_words)
        for n in (len(set(tokens)), n_repeated, n_with_letters, n_punctuated)
    ]
    ratios += [
        (n, len(lines))
        for n in (n_dup_lines, sum(line[-1] in '.!?"' for line in lines))
    ]
    return [numerator / max(denominator, 1) for numerator, denominator in ratios]


def passes_every_rule(text: str | None) -> bool:
    if reference_quality_counts(text)[-1]:
        return False
    features = dict(zip(FEATURES, reference_features(text)))
    data = f"{text}\n".encode()
    lines = [line for line in text.split("\n") if words(line)]
    return bool(
        3 <= features["chars_per_word"] <= 12
        and features["symbols_per_word"] <= 0.1
        and max(features["repeated_line_share"], features["upper_case_share"]) <= 0.5
        and features["lettered_word_share"] >= 0.8
        and max(Counter(tokenize_lowercase(text)).values()) / features["words"] <= 0.3
        and np.mean([bool(re.match(r"[ \t]*[-*•‣◦][ \t]", line)) for line in lines])
        <= 0.9
        and np.mean([line.rstrip(" \t\r").endswith(("...", "…")) for line in lines])
        <= 0.3
        and len(zstandard.compress(data, 1)) / len(data) >= 0.12
    )


def test_verdicts_match_reference_counts_and_labels(spark, sample_dir, tmp_path):
    edge_cases = [
        "a a a a",
        "a b c",
        "x\nx\r\n\n \n \nx",
        " ".join(map(str, range(49))),
        " ".join(map(str, range(50))),
    ]
    edge_cases += [" ".join(["same"] * n + list(map(str, range(30)))) for n in (30, 31)]
    rows = (
        [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
        + make_edge_case_rows(2000)
        + [*enumerate(edge_cases, 3000)]
    )
    verdicts = quality_verdicts(spark, write_corpus_tables(tmp_path, rows)).collect()
    assert_same_rows(
        verdicts,
        [
            (doc_id, *reference_quality_counts(text), passes_every_rule(text))
            for doc_id, text in rows
        ],
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    assert not any(row.kept for row in verdicts if row.base_failed)
    assert all(
        row.kept == labels[row.doc_id]
        for row in verdicts
        if row.doc_id in labels and not row.base_failed
    )


def test_each_rule_fires_and_verdicts_are_order_independent(spark):
    rng = random.Random(1)
    lines = [" ".join(random_words(rng, 9)) for _ in range(12)]
    text_by_rule = {
        None: random_prose(rng, 99),
        "odd_word_length": " ".join(word * 3 for word in random_words(rng, 60)),
        "many_symbols": "#".join(f"{line} #" for line in lines),
        "repeated_lines": "\nmenu\nmenu\n".join(lines),
        "shouting": random_prose(rng, 99).upper(),
        "few_letters": " ".join(
            f"{word} {rng.randrange(9999)}" for word in random_words(rng, 40)
        ),
        "one_word_prevails": " buy ".join(random_words(rng, 60)),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "trailing_ellipses": "...\n".join(lines),
        "compresses_too_well": " ".join(f"aaaaaaaa{i:04}" for i in range(900)),
    }
    corpus = documents(spark, list(enumerate(text_by_rule.values())))
    assert collect_sorted_rows(
        apply_cascade(corpus, RULES), "doc_id", "rejected_by"
    ) == list(enumerate(text_by_rule))
    assert collect_sorted_rows(
        apply_cascade(corpus, RULES[::-1]).filter("kept"), "doc_id"
    ) == [(0,)]


def test_rules_are_ordered_by_rejections_per_cost_and_short_circuit(spark):
    def make_rule(name: str, cost: int, min_words: int, max_words: int = 999) -> Rule:
        def rejects(texts, counts):
            sum(range(cost * 10_000 * len(texts)))
            return (min_words <= counts["n_words"]) & (counts["n_words"] <= max_words)

        return Rule(name, rejects)

    def fail_on_rejected_docs(_texts, counts):
        if counts["n_words"].max() >= 100:
            raise ValueError("a rejected document came this far")
        return counts["n_words"] < 0

    rng = random.Random(2)
    corpus = documents(
        spark, [(n_words, random_prose(rng, n_words)) for n_words in range(40, 150)]
    )
    rules = [
        make_rule("idle", 1, 999),
        make_rule("costly", 30, 50, 59),
        make_rule("redundant", 4, 110),
        make_rule("best", 1, 100),
    ]
    plan = plan_cascade(corpus, rules)
    assert [(step.rule.name, step.selectivity) for step in plan[:2]] == [
        ("best", 0.5),
        ("costly", 0.2),
    ]
    assert (
        apply_cascade(corpus, [rules[3], Rule("guard", fail_on_rejected_docs)])
        .filter("kept")
        .count()
        == 50
    )


def test_flat_trees_learn_feature_interaction_and_match_recursive_traversal():
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.random((3000, 2)), np.ones(3000), rng.integers(0, 3, 3000)]
    )
    labels = (
        (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6) | (features[:, 3] == 1)
    ).astype(int)
    forest = fit_forest(features[:2500], labels[:2500], BoostingOptions(n_trees=30))
    probabilities = forest.probabilities(features[2500:])
    assert np.mean((probabilities > 0.5) == labels[2500:]) > 0.97

    def traverse(tree: int, node: int, row: np.ndarray) -> float:
        if node >= 15:
            return forest.leaves[tree, node - 15]
        return traverse(
            tree,
            2 * node
            + (
                2
                if row[forest.features[tree, node]] > forest.thresholds[tree, node]
                else 1
            ),
            row,
        )

    margins = np.array(
        [
            forest.prior + sum(traverse(tree, 0, row) for tree in range(30))
            for row in features[2500:]
        ]
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-margins)))


def test_features_match_reference(spark, sample_dir):
    rows = [
        *enumerate(row["text"] for row in read_rows(sample_dir)[:300]),
        *make_edge_case_rows()[:6],
    ]
    actual = [
        features
        for _, features in collect_sorted_rows(extract_features(documents(spark, rows)))
    ]
    np.testing.assert_allclose(
        actual, [reference_features(text) for _, text in rows], rtol=1e-6
    )


def test_trees_match_exhaustive_split_search():
    def fit_leaf_values(node_mask: np.ndarray, depth: int) -> np.ndarray:
        def score_node(mask: np.ndarray) -> float:
            return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

        left_masks = (
            [
                node_mask & (column <= threshold)
                for column in features.T
                for threshold in range(7)
            ]
            if depth
            else []
        )
        left_masks = [
            left
            for left in left_masks
            if min(hessians[left].sum(), hessians[node_mask & ~left].sum()) >= 0.1
        ]
        left = max(
            [node_mask, *left_masks],
            key=lambda left: score_node(left) + score_node(node_mask & ~left),
        )
        if left is node_mask:
            return (
                node_mask
                * -gradients[node_mask].sum()
                / (hessians[node_mask].sum() + 1)
            )
        return fit_leaf_values(left, depth - 1) + fit_leaf_values(
            node_mask & ~left, depth - 1
        )

    rng = np.random.default_rng(1)
    features = rng.integers(0, 8, (400, 3)).astype(float)
    labels = (features @ [1, -1, 0.5] + rng.normal(0, 2, 400) > 2).astype(int)
    margins = np.full(400, np.log((labels.sum() + 0.5) / (400.5 - labels.sum())))
    for _ in range(5):
        predicted = 1 / (1 + np.exp(-margins))
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        margins += 0.2 * fit_leaf_values(np.ones(400, bool), depth=3)
    forest = fit_forest(features, labels, BoostingOptions(n_trees=5, depth=3))
    assert forest.probabilities(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_presample_size_is_bounded(spark):
    labelled_df = spark.range(0, 500_000, 1, 50).selectExpr(
        "id AS doc_id", "array(float(1)) AS features", "1 AS label"
    )
    assert 1_000 < presample_rows(labelled_df, 500_000, max_rows=1_000).count() < 1_600


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    rows = quality_scores(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in range(len(rows))
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.97
    )


def test_classifier_scores_edge_cases_with_invalid_or_single_class_labels(spark):
    features_df = extract_features(documents(spark, make_edge_case_rows()))

    def fit_and_score(labels: list[tuple]) -> list[float]:
        forest = fit_quality_model(
            features_df, make_df(spark, "doc_id bigint, label int", labels)
        )
        return [row.score for row in score_quality(features_df, forest).collect()]

    assert fit_and_score([(None, 1), (900, None), (901, 7)]) == [0.5] * len(
        make_edge_case_rows()
    )
    assert all(
        0.5 < score <= 1 for score in fit_and_score([(900, 1), (906, 1), (906, 1)])
    )
