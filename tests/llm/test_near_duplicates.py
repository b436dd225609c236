"""Near-duplicate groups match an all-pairs comparison, even when buckets are too large for one task."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    edited,
    tokenize_lowercase,
    make_edge_case_rows,
    random_prose,
    read_rows,
)
from threadmill.llm import near_duplicates as module
from threadmill.llm.minhash import ShingleSets, SimilarityConfig
from threadmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from threadmill.llm.queries import near_duplicates
from threadmill.llm.texts import Texts


def reference_near_duplicates(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = tokenize_lowercase(text)
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + shingle_words]) for start in starts})
        )
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in itertools.combinations(
        [doc for doc in shingle_sets if doc[0] is not None], 2
    ):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                low, high = sorted((group_ids[left_id], group_ids[right_id]))
                group_ids = {
                    doc_id: low if group == high else group
                    for doc_id, group in group_ids.items()
                }
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_query_matches_all_pairs_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
    assert_same_rows(
        near_duplicates(spark, sample_dir).collect(), reference_near_duplicates(rows, 2)
    )


def test_handles_skewed_buckets_chains_ties_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_WEIGHT", 6_000)
    rng = random.Random(5)
    original = random_prose(rng, 100)
    boilerplate = random_prose(rng, 90)
    chain = [random_prose(rng, 120)]
    for _ in range(12):
        chain.append(edited(rng, chain[-1], 0.04))
    texts = (
        [edited(rng, original, rng.uniform(0.02, 0.08)) for _ in range(150)]
        + chain
        + [chain[3].upper()] * 30
    )
    texts += [
        f"{boilerplate} {random_prose(rng, rng.randint(5, 60))}" for _ in range(150)
    ]
    texts += [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        "one",
        "ONE",
        "Ä",
        "ä",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, original),
        (800, "a b c d e"),
        (800, "p q r s"),
    ]
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert_same_rows(groups.collect(), reference_near_duplicates(rows, 2))


def test_templated_pages_avoid_all_pairs_shuffle(spark, monkeypatch):
    def spy_on(name: str):
        def record_row_count(df, *args):
            row_counts[name] = df.count()
            return original(df, *args)

        original = getattr(module, name)
        monkeypatch.setattr(module, name, record_row_count)

    monkeypatch.setattr(module, "PART_WEIGHT", 12_000)
    rng, row_counts = random.Random(6), {}
    spy_on("_promising")
    spy_on("_verify")
    template = random_prose(rng, 150)
    fields = [[random_prose(rng, 12) for _ in range(20)] for _ in range(6)]
    rows = [
        (doc_id, " ".join([template, *map(rng.choice, fields)]))
        for doc_id in range(700)
    ]
    rows += [
        (700 + doc_id, f"{text} {random_prose(rng, 54)}") for doc_id, text in rows[:20]
    ]
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert_same_rows(groups.collect(), reference_near_duplicates(rows, 2))
    assert row_counts["_promising"] < 20 * len(rows) and row_counts["_verify"] < len(
        rows
    )


@pytest.fixture
def n_keys(monkeypatch) -> list[int]:
    """Record the number of keys joined to their buckets in each pass."""

    def spy_lookup(df, table, on, *args, **kwargs):
        if on == ["bucket"]:
            counts.append(df.count())
        return original_lookup(df, table, on, *args, **kwargs)

    original_lookup, counts = module.lookup, []
    monkeypatch.setattr(module, "lookup", spy_lookup)
    return counts


def test_simple_pairs_are_grouped_without_joining_bucket_keys(spark, n_keys):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.getrandbits(40)}" for _ in range(80)) for _ in range(30)]
    rows = [*enumerate(texts + [f"{text} more" for text in texts])]
    rows += [
        rows[0],
        rows[0],
        rows[31],
        (None, texts[2]),
        (90, None),
        (91, ""),
        (92, texts[3]),
        (92, texts[4]),
    ]
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert_same_rows(groups.collect(), reference_near_duplicates(rows, 2))
    assert n_keys == [0, 0]


def test_few_outliers_do_not_trigger_key_regeneration_for_large_group(
    spark, monkeypatch, n_keys
):
    monkeypatch.setattr(module, "PART_WEIGHT", 3_000)
    words = [f"w{i}" for i in range(200)]
    rows = [(doc_id, " ".join([*words[:100], f"own{doc_id}"])) for doc_id in range(60)]
    rows += [
        (60 + shift, " ".join(words[shift : 100 + shift])) for shift in (8, 16)
    ] + [(99, " ".join(words[:75]))]
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert_same_rows(groups.collect(), reference_near_duplicates(rows, 2))
    assert n_keys[-1] < 3 * 190


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = random_prose(random.Random(1), 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (4, text),
        (5, "two words"),
        (6, "Two  words"),
        *make_edge_case_rows(),
    ]
    expected = [rows[1], rows[3], *dict.fromkeys(make_edge_case_rows())]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows))
    ) == collect_sorted_rows(documents(spark, expected))


def test_half_band_collision_rate_matches_theory():
    config = SimilarityConfig(shingle_words=1)
    paired_texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 90))
        for pair in range(500)
        for start in (0, 10)
    ]
    half_bands = ShingleSets(Texts(pa.array(paired_texts)), 1).halves(config)
    n_collisions = (half_bands[::2] == half_bands[1::2]).sum(axis=1)
    assert config.n_halves == 20
    assert np.mean(n_collisions) / 20 == pytest.approx(0.8**3, abs=0.02)
    assert n_collisions.min() >= 2
