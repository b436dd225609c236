"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest

from tests import plain_python
from tests.helpers import read_table_rows
from threadmill.analytics import estimates
from threadmill.folders import Folder
from threadmill.operators.digest import IdBloomFilter


@pytest.fixture(scope="module", params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def dated_rows(data_dir) -> list[dict]:
    return list(
        filter(
            plain_python.is_dated,
            plain_python.parse_valid_rows(read_table_rows(data_dir, "dump_lines")),
        )
    )


def assert_quantiles(
    values: list[int], actual: dict[float, int], rank_error: float
) -> None:
    values = sorted(values)
    tolerance = rank_error * len(values) + 1
    for quantile, value in actual.items():
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )
    assert list(actual.values()) == sorted(actual.values())


def test_distinct_authors(spark, data_dir, dated_rows):
    authors = defaultdict(set)
    for row in dated_rows:
        if plain_python.is_named(row["author"]):
            for month in (
                "all",
                f"{datetime.fromtimestamp(row['created_utc'], UTC):%Y-%m}",
            ):
                authors[row["subreddit"].lower(), month].add(row["author"])
    actual = {
        (community, month): n
        for community, month, n in estimates.approx_distinct_authors(
            spark, data_dir
        ).collect()
    }
    assert actual == pytest.approx(
        {group: len(names) for group, names in authors.items()}, rel=0.03
    )


def test_score_quantiles(spark, data_dir):
    scores = defaultdict(list)
    for post in plain_python.read_stored_posts(data_dir):
        if None not in (post["subreddit"], post["score"]):
            scores[post["kind"], post["subreddit"].lower()].append(post["score"])
    rows = estimates.approx_score_quantiles(spark, data_dir).collect()
    assert {(row.kind, row.community): row.n_rows for row in rows} == {
        group: len(group_scores) for group, group_scores in scores.items()
    }
    for row in rows:
        assert_quantiles(
            scores[row.kind, row.community],
            {0.5: row.p50, 0.9: row.p90, 0.99: row.p99},
            0.002,
        )


def test_score_quantiles_when_group_exceeds_sketch_capacity(spark):
    scores_df = spark.range(2_000_000).selectExpr(
        f"id + {2**62} AS score", "'s' AS subreddit"
    )
    (row,) = estimates.estimate_score_quantiles(scores_df, scores_df.limit(0)).collect()
    assert [row[name] - 2**62 for name in ("p50", "p90", "p99")] == pytest.approx(
        [1_000_000, 1_800_000, 1_980_000], abs=4000
    )


def test_retrieval_lag(spark, data_dir, dated_rows):
    lags = defaultdict(list)
    for row in dated_rows:
        if row["retrieved_on"] >= row["created_utc"]:
            lags[row["path"]].append(row["retrieved_on"] - row["created_utc"])
    rows = estimates.approx_retrieval_lag(spark, data_dir).collect()
    assert {row.path: row.n_lines for row in rows} == {
        path: len(file_lags) for path, file_lags in lags.items()
    }
    for row in rows:
        assert_quantiles(
            lags[row.path], {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}, 0.01
        )


def test_frequent_authors(spark, data_dir):
    counts = defaultdict(Counter)
    for line in read_table_rows(data_dir, "dump_lines"):
        kind = plain_python.infer_record_kind(line["path"])
        if not plain_python.violations(line["line"], kind):
            counts[kind].update(
                filter(
                    plain_python.is_named,
                    [plain_python.parse_record(line["line"])["author"]],
                )
            )
    rows = estimates.approx_frequent_authors(spark, data_dir).collect()
    for kind, exact in counts.items():
        actual = {
            row.author: row.n_lines
            for row in rows
            if row.kind == kind and row.kind_lines == exact.total()
        }
        assert actual == pytest.approx(
            {author: exact[author] for author in actual}, abs=0.001 * exact.total()
        )
        assert all(exact[author] >= 0.001 * exact.total() for author in actual)
        assert all(
            author in actual
            for author, n_lines in exact.items()
            if n_lines >= 0.002 * exact.total()
        )


def test_frequent_authors_when_cardinality_exceeds_sketch_capacity(spark):
    author_expr = "CASE WHEN id % 500 < 200 THEN id % 500 WHEN id % 1500 = 200 THEN -1 ELSE 1000 + id END"
    authors_df = spark.range(1_500_000).selectExpr(
        "'k' AS kind", f"string({author_expr}) AS author"
    )
    actual = {
        row.author: row.n_lines
        for row in estimates.estimate_frequent_authors(authors_df).collect()
    }
    assert actual == pytest.approx({str(i): 3000 for i in range(200)}, abs=400)


def test_known_ids(spark, data_dir):
    incoming_ids = {
        (row["kind"], row["id"])
        for row in plain_python.get_loadable_rows(
            data_dir, read_table_rows(data_dir, "dump_lines")
        )
    }
    stored_ids = {
        (post["kind"], post["id"]) for post in plain_python.read_stored_posts(data_dir)
    }
    rows = estimates.approx_known_ids(spark, data_dir).collect()
    flagged_ids = {(row.kind, row.id) for row in rows if row.maybe_stored}
    assert sorted((row.kind, row.id) for row in rows) == sorted(incoming_ids)
    assert incoming_ids & stored_ids <= flagged_ids
    assert len(flagged_ids - stored_ids) <= 0.01 * len(incoming_ids - stored_ids) + 5


@pytest.mark.parametrize("n_ids", [0, 1, 39, 400, 500_000])
def test_bloom_filter_size_and_error_rate_are_bounded(spark, tmp_path, n_ids):
    ids_df = spark.range(n_ids + 20_000).selectExpr(
        "conv(id, 10, 36) AS id", f"id < {n_ids} AS is_stored"
    )
    bloom_filter = IdBloomFilter(Folder(spark, str(tmp_path / "digest")))
    bloom_filter.write(ids_df.filter("is_stored"))
    confusion_matrix = Counter(
        {
            (row[0], row[1]): row[2]
            for row in bloom_filter.screen(ids_df)
            .groupBy("is_stored", "maybe_stored")
            .count()
            .collect()
        }
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "digest").iterdir())
        <= 4 * n_ids + 1000
    )
    assert confusion_matrix[True, True] == n_ids
    assert confusion_matrix[False, False] >= 0.99 * 20_000
