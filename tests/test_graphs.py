"""Tests for comment trees, connected components, PageRank and audience overlap against in-memory references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests import plain_python
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows
from threadmill.analytics.network import author_components, author_influence
from threadmill.analytics.overlap import compute_audience_overlap
from threadmill.analytics.threads import compute_subtree_stats, resolve_comment_roots
from threadmill.layouts import COMMENTS, SUMMARY
from threadmill.operators import graph_tasks
from threadmill.operators.components import connected_components
from threadmill.operators.pagerank import pagerank
from threadmill.workspace import ScratchSpace


@pytest.fixture
def small_blocks(configure, monkeypatch):
    """Shrink batch and block sizes so tasks resolve little locally and the joins are exercised."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    monkeypatch.setattr(graph_tasks, "BLOCK_ROWS", 10)


def reply_counts(data_dir: str) -> Counter:
    posts = [
        post
        for post in plain_python.read_stored_posts(data_dir)
        if plain_python.is_named(post["author"])
    ]
    author_by_id = {
        ("t1_" if post["kind"] == "comment" else "t3_") + post["id"]: post["author"]
        for post in posts
    }
    edges = (
        (post["author"], author_by_id.get(post.get("parent_id"))) for post in posts
    )
    return Counter(
        (source, target) for source, target in edges if target not in (None, source)
    )


def exact_pagerank(weights: dict[tuple, int]) -> dict:
    node_index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * transitions / transitions.sum(
        axis=0
    )
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
        )
    )


def exact_components(edges) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for edge in edges:
        smaller, larger = sorted((components[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_comment_trees_handle_long_chain_star_and_cycles_across_threads(
    spark, small_blocks
):
    chain_length = 1025
    parent_ids = {f"c{i}": f"t1_c{i - 1}" for i in range(1, chain_length)} | {
        "c0": "t3_s"
    }
    parent_ids |= {f"leaf{i}": "t1_hub" for i in range(600)} | {
        "hub": "t1_gone",
        "alone": None,
    }
    parent_ids |= {f"ring{i}": f"t1_ring{(i + 1) % 37}" for i in range(37)} | {
        "self": "t1_self",
        "below": "t1_ring3",
    }
    rows = [
        {
            "id": comment_id,
            "parent_id": parent_id,
            "link_id": f"t3_{i // 3 % 100}",
            "score": 2**31 - 1,
        }
        for i, (comment_id, parent_id) in enumerate(parent_ids.items())
    ]
    comments_df = make_df(spark, COMMENTS, rows)

    expected_roots = [(f"c{i}", "c0", i, "rooted") for i in range(chain_length)]
    expected_roots += [(f"leaf{i}", "hub", 1, "orphaned") for i in range(600)]
    expected_roots += [
        (comment_id, comment_id, 0, "orphaned") for comment_id in ("hub", "alone")
    ]
    expected_roots += [
        (comment_id, None, None, "cyclic")
        for comment_id in parent_ids
        if comment_id.startswith(("ring", "self", "below"))
    ]
    assert_same_rows(resolve_comment_roots(comments_df).collect(), expected_roots)

    expected_stats = [
        (f"c{chain_length - 1 - height}", min(height, 1), height, height)
        for height in range(chain_length)
    ]
    expected_stats += [(f"leaf{i}", 0, 0, 0) for i in range(600)] + [
        ("hub", 600, 600, 1),
        ("alone", 0, 0, 0),
    ]
    assert_same_rows(
        compute_subtree_stats(comments_df).collect(),
        [(*row, (row[2] + 1) * (2**31 - 1)) for row in expected_stats],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_author_influence_matches_exact_pagerank_within_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    replies = reply_counts(data_dir)
    rows = author_influence(spark, data_dir).collect()
    assert {row.author: row.influence for row in rows} == pytest.approx(
        exact_pagerank(replies), rel=0.001
    )
    assert sum(row.influence for row in rows) == pytest.approx(1, abs=1e-9)
    assert Counter({row.author: row.replies_received for row in rows}) == Counter(
        target for _, target in replies.elements()
    )


def test_pagerank_on_slowly_converging_graphs(spark, as_if_large):
    weights = {(i, i + 1): 1 for i in range(80)} | {(80, 81): 1, (81, 80): 1}
    weights |= {(100 + i, 100 + (i + 1) % 11): 1 for i in range(11)}
    weights |= {(node, 100): node for node in range(200, 400)} | {
        (500, node): node for node in range(300, 450)
    }
    edges_df = make_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    with ScratchSpace(spark) as scratch:
        ranks = dict(collect_sorted_rows(pagerank(edges_df, scratch), "node", "rank"))
    assert ranks == pytest.approx(exact_pagerank(weights), rel=0.001)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_author_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        author_components(spark, data_dir).collect(),
        exact_components(reply_counts(data_dir)),
    )


def test_connected_components_handle_long_chain_star_and_disjoint_pairs(
    spark, as_if_large, small_blocks
):
    edges = [(i, i + 1) for i in range(300)] + [
        (1000, leaf) for leaf in range(1001, 1300)
    ]
    edges += [(2000 + 2 * i, 2001 + 2 * i) for i in range(50)] * 2
    with ScratchSpace(spark) as scratch:
        components_df = connected_components(
            make_df(spark, "source int, target int", edges), scratch
        )
        assert_same_rows(components_df.collect(), exact_components(edges))


def test_audience_overlap_is_exact_with_small_slice_size(spark):
    rng = random.Random(3)
    rows = [
        {"author": f"a{rng.randrange(40)}", "subreddit": f"S{rng.randrange(30)}"}
        for _ in range(200)
    ]
    rows += [
        {"author": author, "subreddit": f"s{i}"}
        for author in ("bot", "twin")
        for i in range(45)
    ]
    audiences = defaultdict(set)
    for row in rows:
        audiences[row["subreddit"].lower()].add(row["author"])
    expected = [
        (left, right, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (left, a), (right, b) in combinations(sorted(audiences.items()), 2)
    ]
    assert_same_rows(
        compute_audience_overlap(make_df(spark, SUMMARY, rows), slice_size=3).collect(),
        expected,
    )
