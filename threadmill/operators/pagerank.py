"""Weighted PageRank with a guaranteed relative error bound for every node.

When dangling nodes distribute their rank uniformly, PageRank is proportional to the solution of
``x = 1 + A x``, where ``A`` is the damped transition matrix. If ``r = 1 + A y - y`` is the residual
of an estimate ``y``, then ``|x - y| <= max|r| * x`` holds for each node, which gives the stopping
criterion.

A power iteration step adds the residual to the estimate, and the next residual is ``A r``. Each
shuffle therefore only shrinks the error by roughly the damping factor. To converge faster, the
estimates from each cycle of steps are combined with the weights that minimise the residual (reduced
rank extrapolation). This saves more than half of the shuffles and only requires collecting a small
Gram matrix to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from threadmill.operators.skew import HotKeys, can_broadcast, lookup
from threadmill.workspace import ScratchSpace

STEPS_PER_CYCLE = 8

_RESIDUALS = [f"residual_{step}" for step in range(STEPS_PER_CYCLE + 1)]


class _Extrapolation(NamedTuple):
    """SQL expressions for a weighted mean of a cycle's estimates and for its residual."""

    estimate: str
    residual: str

    @classmethod
    def of(cls, weights: np.ndarray) -> _Extrapolation:
        def weighted_sum(factors: np.ndarray) -> str:
            return " + ".join(
                f"{factor:.17e} * {name}" for factor, name in zip(factors, _RESIDUALS)
            )

        tail_weights = 1 - weights.cumsum()[:-1]
        return cls(f"estimate + {weighted_sum(tail_weights)}", weighted_sum(weights))


def pagerank(
    edges: DataFrame,
    scratch: ScratchSpace,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute PageRank over weighted edges (``source``, ``target``, ``weight``).

    Returns each ``node`` with its total ``incoming`` weight and its ``rank``. The ranks sum to 1,
    and each has a relative error of at most ``tolerance``.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    out_weights = edges.selectExpr(
        "source AS name", "weight AS outgoing", "0 AS incoming"
    )
    endpoints = out_weights.union(edges.selectExpr("target", "0", "weight"))
    totals = endpoints.groupBy("name").agg(
        F.sum("outgoing").alias("outgoing"), F.sum("incoming").alias("incoming")
    )
    nodes = scratch.save(totals.withColumn("node", F.monotonically_increasing_id()))
    # Normalising the estimates to sum to 1 can double their relative error.
    ranks = _solve(
        scratch.save(_build_transitions(edges, nodes, damping)),
        tolerance / (2 + tolerance),
        scratch,
    )
    return nodes.join(ranks, "node").selectExpr("name AS node", "incoming", "rank")


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute the damped transition weight (``share``) from each ``node`` id to each ``target`` id.

    Every node also gets a self-loop, flagged ``stays``, that carries its state to the next step.
    """
    out_edges = lookup(
        edges,
        nodes.withColumnRenamed("name", "source"),
        ["source"],
        spread_by=["target"],
    )
    target_ids = nodes.selectExpr("name AS target", "node AS number")
    transitions = lookup(
        out_edges, target_ids, ["target"], spread_by=["source"], probe=edges
    ).selectExpr(
        "node",
        "number AS target",
        f"{damping}D * weight / outgoing AS share",
        "false AS stays",
    )
    return transitions.unionByName(
        nodes.selectExpr("node", "node AS target", "0D AS share", "true AS stays")
    )


def _solve(
    transitions: DataFrame, max_residual: float, scratch: ScratchSpace
) -> DataFrame:
    join_transitions = _make_state_joiner(transitions)
    state = transitions.filter("stays").selectExpr(
        "node", "0D AS estimate", "1D AS residual_0"
    )
    while True:
        for step in range(STEPS_PER_CYCLE):
            state = _propagate_step(join_transitions(state), step)
        cycle, gram_matrix = _checkpoint_cycle(state, scratch)
        best, score = _choose_extrapolation(cycle, gram_matrix)
        if (score.peak or 0) <= max_residual:
            return cycle.select(
                "node", (F.expr(best.estimate) / F.lit(score.total)).alias("rank")
            )
        state = cycle.selectExpr(
            "node", f"{best.estimate} AS estimate", f"{best.residual} AS residual_0"
        )


def _make_state_joiner(transitions: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins node state to the transitions, choosing the join strategy only once."""
    if can_broadcast(transitions):
        return lambda state: state.join(F.broadcast(transitions), "node")
    hot_sources = HotKeys(transitions, ["node"])
    return lambda state: hot_sources.join(
        transitions, state.hint("shuffle_hash"), "inner", spread_by=["target"]
    )


def _propagate_step(joined: DataFrame, step: int) -> DataFrame:
    state_aggs = (
        F.expr(f"sum(IF(stays, {name}, 0)) AS {name}")
        for name in ["estimate", *_RESIDUALS[: step + 1]]
    )
    next_residual = F.expr(f"sum(share * {_RESIDUALS[step]}) AS {_RESIDUALS[step + 1]}")
    return joined.groupBy(F.col("target").alias("node")).agg(*state_aggs, next_residual)


def _checkpoint_cycle(
    state: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, np.ndarray]:
    """Checkpoint a cycle's state and compute the Gram matrix of its residuals in the same pass."""
    indices = {
        f"dot_{i}_{j}": (i, j)
        for i, j in combinations_with_replacement(range(len(_RESIDUALS)), 2)
    }
    dot_products = {
        name: F.expr(f"sum({_RESIDUALS[i]} * {_RESIDUALS[j]})")
        for name, (i, j) in indices.items()
    }
    cycle, metrics = scratch.save_measured(state, **dot_products)
    gram_matrix = np.zeros((len(_RESIDUALS), len(_RESIDUALS)))
    for name, (i, j) in indices.items():
        gram_matrix[i, j] = gram_matrix[j, i] = metrics[name] or 0
    return cycle, gram_matrix


def _choose_extrapolation(
    cycle: DataFrame, gram_matrix: np.ndarray
) -> tuple[_Extrapolation, Row]:
    """Choose the least-squares extrapolation or the last iterate, whichever has the smaller L1 residual.

    Falling back to the last iterate guarantees convergence.
    """
    identity = np.eye(len(gram_matrix))
    ridge = 1e-14 * (np.trace(gram_matrix) or 1)
    weights = np.linalg.solve(gram_matrix + ridge * identity, np.ones(len(identity)))
    candidates = [
        _Extrapolation.of(weights / weights.sum()),
        _Extrapolation.of(identity[-1]),
    ]
    score_sql = "struct(sum(abs({0.residual})) AS mass, max(abs({0.residual})) AS peak, sum({0.estimate}) AS total)"
    scores = cycle.selectExpr(*map(score_sql.format, candidates)).first()
    return min(zip(candidates, scores), key=lambda pair: pair[1].mass or 0)
