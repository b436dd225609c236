"""Tests for extracts, monthly partition exports and sampling."""

from collections import Counter, defaultdict
from math import ceil, sqrt

import pytest

from tests.helpers import JULY, make_df, collect_sorted_rows, read_table_rows
from threadmill.folders import Folder
from threadmill.layouts import COMMENTS, SUBMISSIONS
from threadmill.plans import exports
from threadmill.plans.ingest import load_ignore
from threadmill.sources.dataset import Dataset


def test_reexporting_a_month_overwrites_only_that_partition(spark, tmp_path):
    def make_tables(**created_by_id):
        return {
            "comment": make_df(
                spark,
                COMMENTS,
                [
                    {"id": post_id, "created_utc": ts}
                    for post_id, ts in created_by_id.items()
                ],
            )
        }

    target = Folder(spark, str(tmp_path))
    exports.export_months(make_tables(june=JULY - 1, july=JULY, never=None), target)
    exports.export_months(
        make_tables(new_june=JULY - 1, new_july=JULY), target, months=["2023-07"]
    )
    exported = collect_sorted_rows(
        exports.read_months(target, "comment"), "created_month", "id"
    )
    assert exported == [
        ("2023-06", "june"),
        ("2023-07", "new_july"),
        ("undated", "never"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, tmp_path.glob("_replaced/*/*"))), "id"
    ) == [("july",)]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_samples_unbiased_ten_percent_of_complete_threads(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids_by_community = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "stored_submissions"), key=lambda row: row["id"]
    ):
        if row["subreddit"] is not None:
            ids_by_community[row["subreddit"].lower()].append(row["id"])
    rows = exports.thread_sample(spark, data_dir).collect()

    sampled = {row.id: row.community for row in rows if row.kind == "submission"}
    assert Counter(sampled.values()) == {
        community: ceil(len(ids) / 10) for community, ids in ids_by_community.items()
    }
    relative_ranks = [
        (ids_by_community[community].index(post_id) + 0.5)
        / len(ids_by_community[community])
        for post_id, community in sampled.items()
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / sqrt(len(relative_ranks))
    )
    threads = {
        f"t3_{post_id}": (post_id, community) for post_id, community in sampled.items()
    }
    expected_comments = [
        (row["id"], *threads[row["link_id"]])
        for row in read_table_rows(data_dir, "stored_comments")
        if row["link_id"] in threads
    ]
    assert sorted(row[1:] for row in rows if row.kind == "comment") == sorted(
        expected_comments
    )


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir, warehouse):
    dataset = Dataset(spark, sample_dir)
    sample = exports.sample_threads(dataset.submissions, dataset.comments, warehouse)
    assert set(sample["submission"].columns) > set(SUBMISSIONS.columns)
    assert set(sample["comment"].columns) > set(COMMENTS.columns)
    sampled_ids = collect_sorted_rows(sample["submission"], "id")
    assert (
        collect_sorted_rows(
            exports.sample_submissions(dataset.submissions.repartition(5, "title")),
            "id",
        )
        == sampled_ids
    )
    assert (
        collect_sorted_rows(
            exports.sample_submissions(dataset.submissions, seed=1), "id"
        )
        != sampled_ids
    )
