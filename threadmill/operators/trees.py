"""Node depths and subtree aggregates for a forest given as ``id`` and ``parent`` rows.

Both use pointer doubling: each iteration doubles the distance covered by a node's ancestor pointer,
and only unresolved (active) nodes take part. A chain of length n takes log2(n) iterations, no task
has to hold an entire tree, and ancestor-descendant pairs are never materialised. A null or unknown
parent ends a chain. When an iteration resolves no nodes, the remaining ones are on or below a cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.operators import graph_tasks
from threadmill.operators.keys import union_all
from threadmill.operators.skew import lookup
from threadmill.workspace import ScratchSpace


def resolve_roots(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``id`` with its ``depth``, its ``distance`` and the ``top`` value of its root.

    ``distance`` is the sum of the optional ``step`` column over the node and its ancestors. All three are null
    for nodes on or below a cycle. Chains within a single partition are resolved locally, before the first join.
    """
    dtypes = dict(nodes.dtypes)
    nodes = nodes if "step" in dtypes else nodes.withColumn("step", F.lit(0))
    schema = f"id {dtypes['id']}, top {dtypes['top']}, depth bigint, distance bigint, next {dtypes['id']}"
    # Each row holds the ``top`` of its ancestor ``depth`` levels up, and that ancestor's parent as ``next``.
    state = scratch.save(nodes.mapInArrow(graph_tasks.climb_within_blocks, schema))
    locally_resolved = state.filter("next IS NULL")
    active = state.filter("next IS NOT NULL")
    # Iterations never introduce new pointer targets, so only resolved rows referenced now can be looked up later.
    resolved_targets = scratch.save(
        locally_resolved.join(
            active.selectExpr("next AS id").distinct(), "id", "left_semi"
        )
    )
    resolved_batches, prev_active_count = [], None
    while True:
        advanced = _jump_pointers(
            active, union_all([resolved_targets, *resolved_batches, active])
        )
        state, metrics = scratch.save_measured(advanced, climbing=F.count("next"))
        resolved_batches.append(state.filter("next IS NULL"))
        active = state.filter("next IS NOT NULL")
        if metrics["climbing"] in (0, prev_active_count):
            return union_all(
                [locally_resolved, *resolved_batches, active.select("id")]
            ).drop("next")
        prev_active_count = metrics["climbing"]


def _jump_pointers(active: DataFrame, targets: DataFrame) -> DataFrame:
    """Extend each row's path with the path of its ``next`` node. An unknown ``next`` id ends the chain."""
    ancestors = targets.selectExpr(
        "id AS next", "struct(top, depth, distance, next) AS up"
    )
    return lookup(active, ancestors, ["next"], spread_by=["id"]).selectExpr(
        "id",
        "coalesce(up.top, top) AS top",
        "coalesce(depth + 1 + up.depth, depth) AS depth",
        "distance + zeroifnull(up.distance) AS distance",
        "up.next AS next",
    )


def aggregate_subtrees(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``id`` with its ``children``, ``descendants``, ``height`` and subtree ``total`` of ``value``.

    Nodes on or below a cycle are excluded. In iteration k, each node holds the aggregates of the first 2^k
    levels of its subtree and propagates them to its ancestor 2^k levels up, which then covers 2^k more levels.
    """
    initial = nodes.selectExpr(
        "id",
        "parent AS ancestor",
        "1L AS size",
        "0L AS height",
        "bigint(value) AS total",
    )
    partials = [
        initial.withColumn("is_node", F.lit(True)),
        nodes.selectExpr("parent AS id", "true AS is_child"),
    ]
    active = initial.filter("ancestor IS NOT NULL")
    distance = 1
    prev_active_count = None
    while True:
        contributions = active.selectExpr(
            "ancestor AS id", "size", f"height + {distance} AS height", "total"
        )
        partials.append(contributions)
        active, metrics = scratch.save_measured(
            _double_ancestor_distance(active, contributions), climbing=F.count("*")
        )
        if metrics["climbing"] in (0, prev_active_count):
            break
        distance = 2 * distance
        prev_active_count = metrics["climbing"]

    partials.append(active.selectExpr("id", "true AS is_endless"))
    flag_counts = (
        F.count(flag).alias(flag) for flag in ("is_node", "is_child", "is_endless")
    )
    totals = (
        union_all(partials)
        .groupBy("id")
        .agg(*flag_counts, *_build_subtree_aggregates())
        .filter("is_node > 0 AND is_endless = 0")
    )
    return totals.selectExpr(
        "id", "is_child AS children", "size - 1 AS descendants", "height", "total"
    )


def _double_ancestor_distance(active: DataFrame, contributions: DataFrame) -> DataFrame:
    """Point each row at the ancestor twice as far up and add incoming contributions. Drop rows without one."""
    ancestors = active.selectExpr("id AS ancestor", "ancestor AS further")
    advanced = lookup(active, ancestors, ["ancestor"], "inner", spread_by=["id"])
    merged = (
        union_all([advanced, contributions])
        .groupBy("id")
        .agg(F.max("further").alias("ancestor"), *_build_subtree_aggregates())
    )
    return merged.filter("ancestor IS NOT NULL")


def _build_subtree_aggregates() -> list[Column]:
    # Only totals that accumulate around a cycle can overflow, and those are discarded.
    return [
        F.try_sum("size").alias("size"),
        F.max("height").alias("height"),
        F.try_sum("total").alias("total"),
    ]
