"""Tests that vector search matches brute-force scoring while reading only a few of the vectors."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, connect_duckdb, collect_sorted_rows
from tests.llm.corpora import read_rows
from threadmill.llm import vector_search
from threadmill.llm.queries import best_matches
from threadmill.llm.vector_search import BlockSearch, Shard, VectorIndex, to_fixed_point
from threadmill.sql_definitions import build_sql_definition


def brute_force_top_k(
    vectors: dict, queries: dict, k: int, skip_own: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        candidate_ids = (
            vec_id for vec_id in vectors if vec_id != query_id or not skip_own
        )
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def table(
    spark,
    rows: list[tuple],
    column: str = "vector",
    element_type: pa.DataType = pa.int64(),
):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(element_type))
    conflicting_columns = dict.fromkeys(
        ["shard", "block", "score", "rank", "query_id"], F.lit("clash")
    )
    return spark.createDataFrame(
        pa.table({"vec_id": ids, column: vectors})
    ).withColumns(conflicting_columns)


def test_best_matches_equals_brute_force(spark, large_dir):
    rows = read_rows(large_dir, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    result_df = best_matches(spark, large_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, {n: vectors[n] for n in vectors if n % 50 == 0}, 5
    )
    assert_same_rows(
        result_df.collect(),
        connect_duckdb(large_dir).sql(build_sql_definition(best_matches)).fetchall(),
    )


@pytest.mark.parametrize(("bits", "skip_own"), [(1, True), (8, False)])
def test_multiple_shards_and_scans_with_ties_duplicates_and_mixed_dimensions(
    spark, tmp_path, monkeypatch, bits, skip_own
):
    monkeypatch.setattr(vector_search, "MOST_COMPONENTS", 300)
    monkeypatch.setattr(vector_search, "BLOCKS_PER_SCAN", 3)
    rng = random.Random(bits)
    vectors = {
        n: [rng.randint(-3, 3) for _ in range(rng.choice([5, 5, 2, 0]))]
        for n in range(-50, 200)
    }
    vectors |= {n: [3, -3, 3, 0, 1] for n in range(200, 320)}
    VectorIndex.build(table(spark, [*vectors.items()]), bits, str(tmp_path / "index"))
    queries = {n: vectors[n] for n in range(0, 320, 2)} | {999: [1] * 7}
    result_df = VectorIndex.load(spark, str(tmp_path / "index")).search(
        table(spark, [*queries.items()]), 4, skip_own
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, queries, 4, skip_own
    )


@pytest.mark.parametrize("size", [100, 2**20, 2**30])
def test_scores_are_not_rounded(size):
    rng = random.Random(size)
    vectors = {n: [size + rng.randint(-2, 2) for _ in range(4)] for n in range(60)}
    ids = np.arange(60)
    exact = np.array(list(vectors.values()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, vectors, 3)
    ]
    assert list(Shard.of(ids, exact, 4).search(ids, exact, 3, True)) == expected


class ReadCountingVectors:
    def __init__(self, vectors: np.ndarray):
        self.vectors, self.n_read = vectors, 0

    def __getitem__(self, rows):
        self.n_read += len(rows)
        return self.vectors[rows]


def test_search_reads_few_exact_vectors():
    ids = np.arange(20_000)
    exact = np.random.default_rng(1).normal(0, 32, (len(ids), 64)).astype(np.int16)
    shard = replace(Shard.of(ids, exact, 64), exact=ReadCountingVectors(exact))
    results = list(shard.search(ids[:50], exact[:50], 5, False))
    assert [row[2] for row in results] == np.sort(exact[:50].astype(int) @ exact.T)[
        :, :-6:-1
    ].ravel().tolist()
    assert shard.exact.n_read < 0.005 * 50 * len(ids)


def test_later_shards_read_fewer_exact_vectors_and_break_ties_by_id():
    exact = np.random.default_rng(2).normal(0, 32, (4000, 16)).astype(np.int16)
    exact[:400] = exact[-400:]
    search = BlockSearch(np.arange(20), exact[:20], 5, True)
    counters = []
    for ids in np.split(np.arange(len(exact)), 10)[::-1]:
        counters.append(ReadCountingVectors(exact[ids]))
        search.visit(replace(Shard.of(ids, exact[ids], 64), exact=counters[-1]))
    expected = brute_force_top_k(
        dict(enumerate(exact.tolist())), dict(enumerate(exact[:20].tolist())), 5
    )
    assert search.best.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]
    assert counters[-2].n_read < counters[0].n_read / 3


def test_search_reads_few_vectors_when_a_third_are_duplicates():
    ids = np.arange(3_000)
    exact = np.random.default_rng(3).normal(0, 32, (3_000, 16)).astype(np.int16)
    exact[::3] = exact[0]
    shard = replace(Shard.of(ids, exact, 64), exact=ReadCountingVectors(exact))
    vectors = dict(enumerate(exact.tolist()))
    expected = brute_force_top_k(vectors, {n: vectors[n] for n in range(30)}, 5)
    assert list(shard.search(ids[:30], exact[:30], 5, True)) == [
        (row[0], *row[2:]) for row in expected
    ]
    assert shard.exact.n_read < 0.02 * 30 * len(ids)


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-1, 2)] * 2), min_size=2),
    st.integers(1, 4),
    st.booleans(),
)
def test_handles_duplicates_and_ties_across_two_shards(rows, k, skip_own):
    ids = np.arange(len(rows))
    exact = np.array(rows, np.int8)
    vectors = dict(enumerate(rows))
    search = BlockSearch(ids, exact, k, skip_own)
    for shard_ids in (ids[1::2], ids[::2]):
        search.visit(Shard.of(shard_ids, exact[shard_ids], 2))
    assert search.best.tolist() == [
        [row[0], *row[2:]] for row in brute_force_top_k(vectors, vectors, k, skip_own)
    ]


def test_drops_invalid_and_duplicate_rows_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [2.0, 0.0]),
        (3, [0.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(4, None), (5, [1.0, None]), (6, [math.nan, 1.0]), (7, [1.0, -math.inf])]
    vectors_df = to_fixed_point(table(spark, rows, "embedding", pa.float32()))
    valid = {1: [128, -1], 2: [256, 256], 3: [0, 0]}
    assert collect_sorted_rows(
        VectorIndex.build(vectors_df).search(vectors_df, 5)
    ) == brute_force_top_k(valid, valid, 5)


def test_empty_inputs_and_single_vector_return_no_matches(spark):
    empty_df = table(spark, [])
    single_df = table(spark, [(1, [2])])
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert VectorIndex.build(vectors_df).search(queries_df, 3).isEmpty()
