"""The chunk join finds the same spelling variants as a brute-force edit search, regardless of bucket skew."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, read_rows
from threadmill.llm import spelling
from threadmill.llm.spelling import group_variants, extract_words


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())


def reference_spelling_corrections(
    counts: Counter, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    letters = {"", *"".join(vocab)}
    corrections = {}
    n_neighbors = {}
    for word, n in vocab.items():
        edits = itertools.product(range(len(word) + 1), letters, (0, 1))
        candidates = {
            word[:pos] + letter + word[pos + n_deleted :]
            for pos, letter, n_deleted in edits
        }
        neighbors = [other for other in candidates if other in vocab and other != word]
        best = min(neighbors, key=lambda other: (-vocab[other], other), default=None)
        corrections[word], n_neighbors[word] = (
            best if neighbors and vocab[best] >= 2 * n else None
        ), len(neighbors)

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            n_neighbors[word],
            vocab.get(corrections[word]),
        )
        for word, n in vocab.items()
    ]


def occurrences(spark, counts: dict):
    return make_df(
        spark, "word string", [(word,) for word in Counter(counts).elements()]
    ).withColumn("n", F.lit("clash"))


def test_variants_match_reference_on_corpus_with_edge_cases(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir)
    ] + make_edge_case_rows()
    rows += [(1, "Größe GRößE größe GRÖSSE gröse×")] * 3
    counts = Counter(word for _, text in rows for word in reference_tokenize(text))
    assert_same_rows(
        group_variants(extract_words(documents(spark, rows))).collect(),
        reference_spelling_corrections(counts),
    )


def test_skewed_buckets_do_not_drop_pairs(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(spelling, "CANDIDATES_PER_MEMBER", 1)
    rng = random.Random(1)
    suffixes = ("".join(rng.choices("aé😀", k=rng.randint(0, 6))) for _ in range(4_000))
    counts = Counter(rng.choice(["", "", "interna"]) + suffix for suffix in suffixes)
    variants_df = group_variants(occurrences(spark, counts), min_length=1, min_count=1)
    assert_same_rows(
        variants_df.collect(), reference_spelling_corrections(counts, 1, 1)
    )


def test_candidates_per_word_are_bounded_when_all_words_share_a_chunk(
    spark, monkeypatch
):
    def spy_verified(members):
        by_bucket = members.groupBy("bucket").agg(
            F.expr("count_if(is_chunked) * count_if(NOT is_chunked) AS n")
        )
        n_candidates.append(by_bucket.agg(F.sum("n")).first()[0] or 0)
        return original_verified(members)

    original_verified = spelling._verified
    n_candidates = []
    rng = random.Random(2)
    monkeypatch.setattr(spelling, "_verified", spy_verified)
    counts = {
        "transcontinental" + "".join(rng.choices("abcdefghij", k=8)): 3
        for _ in range(5_000)
    }
    assert group_variants(occurrences(spark, counts)).count() == len(counts)
    assert sum(n_candidates) < 20 * len(counts)


def test_handles_correction_chains_ties_and_very_long_words(spark):
    long_word = "ab" * 100_000
    counts = {
        "colour": 3,
        "color": 6,
        "colon": 12,
        "dolor": 12,
        "colons": 23,
        "col": 99,
        "colors": 2,
        None: 5,
    }
    counts |= {
        long_word: 6,
        long_word[:777] + long_word[778:]: 3,
        long_word[:-1] + "x": 4,
        "xy" + long_word[2:]: 3,
    }
    assert collect_sorted_rows(group_variants(occurrences(spark, counts))) == [
        (long_word[:777] + long_word[778:], long_word, long_word, 3, 1, 6),
        (long_word, None, long_word, 6, 2, None),
        (long_word[:-1] + "x", None, long_word[:-1] + "x", 4, 1, None),
        ("colon", None, "colon", 12, 2, None),
        ("colons", None, "colons", 23, 1, None),
        ("color", "colon", "colon", 6, 3, 12),
        ("colour", "color", "colon", 3, 1, 6),
        ("dolor", None, "dolor", 12, 1, None),
        ("xy" + long_word[2:], None, "xy" + long_word[2:], 3, 0, None),
    ]


def test_empty_input_returns_no_rows_and_invalid_min_ratio_raises(spark):
    assert group_variants(extract_words(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(occurrences(spark, {}), min_ratio=1)
