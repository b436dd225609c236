"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators import graph_tasks
from threadmill.operators.skew import lookup
from threadmill.workspace import ScratchSpace

_ENDS = ("source", "target")

# Larger partitions let a task contract more edges locally, so a graph stored in many small files is coalesced.
_LEAST_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` of undirected edges (``source``, ``target``) with its ``component`` and ``component_size``.

    A component is identified by its minimum node. Each iteration assigns the nodes random priorities
    and merges each node into the one with the smallest priority that any single task can connect it
    to, which includes its direct neighbours. This removes at least a constant fraction of the nodes,
    and usually nearly all, so even a long path needs only O(log n) iterations over a shrinking graph.
    """
    (graph, metrics), contractions = (
        scratch.save_measured(_to_undirected(edges), edges=F.count("*")),
        [],
    )
    while True:
        coalesced = graph.coalesce(metrics["edges"] // _LEAST_EDGES_PER_TASK + 1)
        leaders = scratch.save(_select_leaders(coalesced, seed=len(contractions)))
        contractions.append(leaders)
        graph, metrics = scratch.save_measured(
            _contract(graph, leaders), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    members = reduce(
        lambda acc, contraction: scratch.save(_follow(contraction, acc)),
        reversed(contractions),
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(members, components, ["leader"], spread_by=["node"]).drop("leader")


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.least(*_ENDS), F.greatest(*_ENDS)).toDF(*_ENDS).distinct()


def _select_leaders(graph: DataFrame, seed: int) -> DataFrame:
    node_type = dict(graph.dtypes)["source"]
    hashed = graph.withColumns(
        {f"{endpoint}_lot": F.xxhash64(F.lit(seed), endpoint) for endpoint in _ENDS}
    )
    candidates = hashed.mapInArrow(
        graph_tasks.lead_within_blocks,
        f"node {node_type}, leader {node_type}, lot bigint",
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))


def _contract(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = graph
    for endpoint in _ENDS:
        edges = lookup(
            edges,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            spread_by=_ENDS,
            probe=graph,
        )
    return _to_undirected(
        edges.select("source_leader", "target_leader")
        .toDF(*_ENDS)
        .filter("source != target")
    )


def _follow(leaders: DataFrame, final_leaders: DataFrame) -> DataFrame:
    """Resolve each node's final leader, given the final leaders of the next iteration's nodes."""
    joined = lookup(
        leaders, final_leaders.toDF("leader", "final"), ["leader"], spread_by=["node"]
    )
    return joined.selectExpr("node", "coalesce(final, leader) AS leader")
