"""Source mixing hits each target to within one document and preserves per-document inclusion probabilities."""

import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, words, write_corpus_tables
from threadmill.llm import mixing
from threadmill.llm.mixing import mix, plan_mix
from threadmill.llm.queries import source_mix

WEIGHTS_SCHEMA = "source string, weight double"


def test_targets_are_capped_redistributed_and_met(spark, tmp_path):
    # Weights by code point: B 3, a 1, z 2, é 3 and null 1. The budget is 2,700 words; B, z and é hit their caps.
    sizes_by_source = {
        "B": [10] * 10,
        "a": [7, 13] * 40,
        "z": [0],
        "é": [25] * 8,
        None: [5, 30] * 20,
    }
    doc_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "word\t" * size or None, None, source)
        for doc_id, (source, size) in enumerate(doc_sizes)
    ]
    targets = {"B": 200, "a": 1050, "z": 0, "é": 400, None: 1050}

    mixed_df = source_mix(spark, write_corpus_tables(tmp_path, rows))
    assert not any(
        name in mixed_df._jdf.queryExecution().executedPlan().toString()
        for name in ("Python", "Arrow", "Pandas")
    )
    totals = Counter()
    for (_, size, source_size, target, sampled_words, copies), (
        source,
        expected_size,
    ) in zip(collect_sorted_rows(mixed_df), doc_sizes, strict=True):
        assert (size, source_size, target) == (
            expected_size,
            sum(sizes_by_source[source]),
            pytest.approx(targets[source]),
        )
        assert sampled_words == size * copies <= 2 * size
        totals[source] += sampled_words
    assert all(
        abs(totals[source] - target) <= max(sizes_by_source[source])
        for source, target in targets.items()
    )


def test_deep_tree_preserves_probabilities_and_is_partition_independent(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(mixing, "FAN_IN", 20)
    rng = random.Random(3)
    rows = [
        (doc_id, "w " * rng.choice([1, 4, 40]), None, "hot") for doc_id in range(6000)
    ]
    corpus = documents(spark, rows)
    weights = make_df(spark, WEIGHTS_SCHEMA, [("hot", 1.0)])
    plan = collect_sorted_rows(
        plan_mix(corpus, weights, total_share=0.3), "doc_id", "size", "copies", "target"
    )
    assert abs(sum(size * copies for _, size, copies, _ in plan) - plan[0][3]) < 40
    copies_by_size = defaultdict(list)
    for _, size, copies, _ in plan:
        copies_by_size[size].append(copies)
    assert all(
        sum(copies) / len(copies) == pytest.approx(0.3, abs=0.035)
        for copies in copies_by_size.values()
    )
    repartitioned_plan = plan_mix(
        corpus.repartition(5, "text"), weights, total_share=0.3
    )
    assert (
        collect_sorted_rows(repartitioned_plan, "doc_id", "size", "copies", "target")
        == plan
    )


def uniform(*keys: int) -> float:
    state = 42
    for key in keys:
        state = xxhash.xxh64_intdigest(
            key.to_bytes(8, "little", signed=True), seed=state
        )
    return (state >> 11) / 2**53


def reference_pivotal_sample(
    sizes: dict[int, int], fraction: float, fan_in: int
) -> set[int]:
    """Return the keys selected by pivotal sampling, which transfers mass between document pairs up a tree."""
    n_nodes = math.ceil(len(sizes) / fan_in)
    selected = set()
    undecided = [
        (key % n_nodes, (size, key, fraction * size)) for key, size in sizes.items()
    ]
    while len(undecided) > 1:
        nodes = defaultdict(list)
        for node, candidate in sorted(undecided, reverse=True):
            nodes[node].append(candidate)
        undecided = []
        for node, (pivot, *others) in nodes.items():
            for other in others:
                mass = pivot[2] + other[2]
                lower = max(mass - other[0], 0)
                upper = min(pivot[0], mass)
                pivot_receives = (
                    uniform(pivot[1], other[1]) * (upper - lower) < pivot[2] - lower
                )
                receiver, donor = (pivot, other) if pivot_receives else (other, pivot)
                selected |= {receiver[1]} if mass >= receiver[0] else set()
                pivot = (
                    (*donor[:2], mass - receiver[0])
                    if mass >= receiver[0]
                    else (*receiver[:2], mass)
                )
            undecided.append((node // fan_in, pivot))
    return selected | {
        key for _, (size, key, mass) in undecided if uniform(key) * size < mass
    }


def test_copy_counts_match_reference_pivotal_sampling(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(5)
    corpus = documents(
        spark, [(doc_id, "w " * rng.randint(1, 30), None, "s") for doc_id in range(300)]
    )
    rows = collect_sorted_rows(corpus.select("doc_id", "text", mixing._lot(seed=0)))
    selected = reference_pivotal_sample(
        {key: len(words(text)) for _, text, key in rows}, 0.375, fan_in=8
    )
    plan = plan_mix(
        corpus, make_df(spark, WEIGHTS_SCHEMA, [("s", 1.0)]), total_share=1.375
    )
    assert collect_sorted_rows(plan, "doc_id", "copies") == [
        (doc_id, 1 + (key in selected)) for doc_id, _, key in rows
    ]


def test_mix_upsamples_edge_case_rows_with_all_columns(spark):
    rows = make_edge_case_rows() + [(1, "has no weight", None, "other")]
    corpus = documents(spark, rows)
    mixed_df = mix(
        corpus.withColumn("copy", corpus.text),
        make_df(spark, WEIGHTS_SCHEMA, [(None, 1.0)]),
        total_share=9,
        max_epochs=2,
    )
    assert mixed_df.columns == [*corpus.columns, "copy"]
    expected = [
        (*row, copy)
        for row in corpus.collect()
        if words(row.text) and not row.source
        for copy in (1, 2)
    ]
    assert Counter(map(tuple, mixed_df.collect())) == Counter(expected)
