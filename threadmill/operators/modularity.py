"""Cluster the groups of a membership table by greedily maximizing bipartite modularity (Barber, 2007).

Both members and groups are assigned to clusters. Group pairs are never enumerated, so each iteration is linear
in the number of memberships, and a member of every group contributes only one edge per membership.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.operators.skew import lookup
from threadmill.workspace import ScratchSpace

_SIDES = ("member", "node")

# Gains below this threshold are treated as floating-point error.
_MIN_MODULARITY_GAIN = 1e-9


class _Clustering(NamedTuple):
    """Cluster assignments and their modularity. Each DataFrame has its key column, ``degree`` and ``cluster``."""

    members: DataFrame
    nodes: DataFrame
    modularity: float


def cluster_by_modularity(
    memberships: DataFrame, scratch: ScratchSpace, resolution: float = 1.0
) -> DataFrame:
    """Assign a ``cluster`` to each ``node`` in a table of distinct (``member``, ``node``) rows.

    A higher resolution yields more clusters. Each iteration merges clusters, reassigns nodes based on their
    members, then reassigns members based on their nodes. The search stops when modularity no longer
    improves, even when restricted to merges that are guaranteed to increase it.
    """
    graph = _BipartiteGraph(memberships, scratch, resolution)
    best = graph.start()
    while graph.n_edges and (improved := graph.improve(best)):
        best = improved
    nodes = memberships.select("node").distinct().join(best.nodes, "node", "left")
    return scratch.save(
        nodes.select("node", F.coalesce("cluster", "node").alias("cluster"))
    )


class _BipartiteGraph:
    """Membership edges with both endpoint degrees, restricted to members linked to at least two nodes."""

    def __init__(
        self, memberships: DataFrame, scratch: ScratchSpace, resolution: float
    ):
        degrees = (
            memberships.groupBy("member")
            .agg(F.count("*").alias("member_degree"))
            .filter("member_degree > 1")
        )
        edges = scratch.save(
            lookup(memberships, degrees, ["member"], "inner", spread_by=["node"])
        )
        degrees = edges.groupBy("node").agg(F.count("*").alias("node_degree"))
        self._edges, metrics = scratch.save_measured(
            lookup(edges, degrees, ["node"], spread_by=["member"]), n=F.count("*")
        )
        self._scratch = scratch
        self.n_edges = metrics["n"]
        self._chance = resolution / max(metrics["n"], 1)

    def start(self) -> _Clustering:
        singletons = self._edges.selectExpr(
            "node", "node_degree AS degree", "node AS cluster"
        ).distinct()
        return self._around(self._scratch.save(singletons))

    def improve(self, current: _Clustering) -> _Clustering | None:
        """Return a clustering with higher modularity, or None if none is found.

        First tries many-to-one merges into stationary clusters, then falls back to merging only mutual best matches.
        """
        choices, metrics = self._scratch.save_measured(
            self._merge_choices(current), n=F.count("*")
        )
        target_choices = choices.toDF("choice", "its_choice", "it_moves")
        proposals = lookup(
            choices.filter("moves"), target_choices, ["choice"], spread_by=["cluster"]
        )
        for merge_filter in (
            ("NOT it_moves", "its_choice = cluster") if metrics["n"] else ("false",)
        ):
            merged = lookup(
                current.members,
                proposals.filter(merge_filter),
                ["cluster"],
                spread_by=["member"],
                bounded_by=choices,
            )
            members = merged.select(
                "member", "degree", F.coalesce("choice", "cluster").alias("cluster")
            )
            candidate = self._around(
                self._follow("node", self._scratch.save(members))[0]
            )
            if candidate.modularity > current.modularity + _MIN_MODULARITY_GAIN:
                return candidate
        return None

    def _around(self, nodes: DataFrame) -> _Clustering:
        members, modularity = self._follow("member", nodes)
        return _Clustering(members, nodes, modularity)

    def _follow(self, side: str, other_side: DataFrame) -> tuple[DataFrame, float]:
        """Assign each vertex on ``side`` to its highest-gain cluster, and return the assignments and modularity."""
        join_key = other_side.columns[0]
        degree = F.col(f"{side}_degree").alias("degree")
        edge_counts = (
            lookup(self._edges, other_side, [join_key], spread_by=[side])
            .groupBy(side, degree, "cluster")
            .count()
        )
        volumes = other_side.groupBy("cluster").agg(F.sum("degree").alias("volume"))
        gain = (
            F.col("count") - self._chance * F.col("degree") * F.col("volume")
        ).alias("gain")
        candidates = lookup(
            edge_counts, volumes, ["cluster"], spread_by=[side], probe=other_side
        )
        best = candidates.groupBy(side, "degree").agg(
            F.max(F.struct(gain, "cluster")).alias("best")
        )
        assignments, metrics = self._scratch.save_measured(
            best.select(side, "degree", "best.*"), gain=F.sum("gain")
        )
        return assignments.drop("gain"), (metrics["gain"] or 0) / max(self.n_edges, 1)

    def _merge_choices(self, current: _Clustering) -> DataFrame:
        """Find the best merge target (``choice``) for each ``cluster`` that would gain from a merge.

        ``moves`` is true when the cluster is the smaller of the two.
        """
        edges = self._edges
        for side, assignments in zip(_SIDES, current):
            clusters = assignments.select(
                side, F.col("cluster").alias(f"{side}_cluster")
            )
            edges = lookup(edges, clusters, [side], spread_by=_SIDES, probe=self._edges)
        symmetric_pairs = "stack(2, member_cluster, node_cluster, node_cluster, member_cluster) AS (cluster, choice)"
        edge_counts = (
            edges.filter("member_cluster != node_cluster")
            .selectExpr(symmetric_pairs)
            .groupBy("cluster", "choice")
            .count()
        )

        degrees = current.members.selectExpr("cluster", "degree AS m", "0 AS n")
        degrees = degrees.union(current.nodes.selectExpr("cluster", "0", "degree"))
        volumes = degrees.groupBy("cluster").agg(F.sum("m"), F.sum("n"))
        edge_counts = lookup(
            edge_counts,
            volumes.toDF("cluster", "m", "n"),
            ["cluster"],
            spread_by=["choice"],
            probe=degrees,
        )
        target_volumes = volumes.toDF("choice", "far_m", "far_n")
        edge_counts = lookup(
            edge_counts,
            target_volumes,
            ["choice"],
            spread_by=["cluster"],
            probe=degrees.toDF(*target_volumes.columns),
        )
        gain = F.col("count") - self._chance * F.expr(
            "double(m) * far_n + double(far_m) * n"
        )
        is_smaller = F.expr(
            "(m + n AS size, cluster AS name) < (far_m + far_n AS size, choice AS name) AS moves"
        )
        best = (
            edge_counts.filter(gain > 0)
            .groupBy("cluster")
            .agg(F.max(F.struct(gain, "choice", is_smaller)).alias("best"))
        )
        return best.select("cluster", "best.choice", "best.moves")
