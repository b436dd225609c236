"""Recommend new communities to each author.

The model assumes that an author picks a cluster they already post in, or occasionally the whole
forum, and then picks a community from it in proportion to its popularity.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.functions.times import is_plausible_time
from threadmill.models.clusters import cluster_by_audience, memberships
from threadmill.operators.skew import lookup, running_total_by_range
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace, run_concurrently, materialize

log = logging.getLogger(__name__)

# Weight of the global ranking, relative to one membership in a cluster.
EXPLORATION_WEIGHT = 0.5

_GLOBAL_RANKING = "forum"


class Recommender:
    """A community recommender trained on ``author`` and ``community`` pairs.

    Communities are ranked by popularity within each cluster and globally; the ``shelf`` column identifies
    the ranking. An author's best recommendations are always near the top of their rankings, so the exact
    top k can be found without scoring every community for every author.
    """

    def __init__(self, memberships_df: DataFrame, scratch: ScratchSpace):
        clusters_df = cluster_by_audience(memberships_df, scratch).selectExpr(
            "community", "concat('cluster ', cluster) AS shelf"
        )
        clustered_df = lookup(
            memberships_df.select("author", "community"),
            clusters_df,
            ["community"],
            spread_by=["author"],
        )
        self._members, counts = scratch.save_measured(
            clustered_df, memberships=F.count("*")
        )
        self._forum_weight = EXPLORATION_WEIGHT / max(counts["memberships"], 1)
        self._shelves = scratch.save(_build_popularity_rankings(self._members))

    def suggest(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` communities by ``affinity`` that each author has not joined, with ``rank_no``."""
        cluster_weight = F.when(
            F.col("shelf") != _GLOBAL_RANKING, F.col("n_own") / F.col("volume")
        ).otherwise(0)
        return self._best(
            _add_global_ranking_rows(self._members),
            cluster_weight + self._forum_weight,
            k,
        )

    def suggest_popular(self, authors_df: DataFrame, k: int = 10) -> DataFrame:
        """Return the popularity baseline: the top ``k`` communities that each given author has not joined."""
        memberships_df = lookup(
            self._members,
            authors_df.select("author"),
            ["author"],
            "left_semi",
            spread_by=["community"],
        )
        return self._best(
            memberships_df.withColumn("shelf", F.lit(_GLOBAL_RANKING)),
            F.lit(self._forum_weight),
            k,
        )

    def _best(
        self, memberships_df: DataFrame, ranking_weight: Column, k: int
    ) -> DataFrame:
        counts_df = memberships_df.groupBy("author", "shelf").agg(
            F.count("*").alias("n_own")
        )
        # Already joined communities fill at most n_own positions in a ranking, so the top n_own + k are enough.
        top_positions_df = counts_df.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.col("n_own") + k))
        )
        candidates_df = lookup(
            top_positions_df,
            self._shelves,
            ["shelf", "place"],
            "inner",
            spread_by=["author"],
        )
        scored_df = candidates_df.groupBy("author", "community").agg(
            F.max(F.col("authors") * ranking_weight).alias("affinity")
        )
        rank_no = F.row_number().over(
            Window.partitionBy("author").orderBy(F.desc("affinity"), "community")
        )
        return (
            scored_df.join(self._members, ["author", "community"], "left_anti")
            .select("author", rank_no.alias("rank_no"), "community", "affinity")
            .filter(F.col("rank_no") <= k)
        )


def _add_global_ranking_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", F.explode(F.array("shelf", F.lit(_GLOBAL_RANKING))))


def _build_popularity_rankings(memberships_df: DataFrame) -> DataFrame:
    """Rank communities by author count, within their cluster and globally.

    ``place`` is the rank, ``authors`` the author count and ``volume`` the sum of ``authors`` over the ranking.
    """
    author_counts_df = _add_global_ranking_rows(
        memberships_df.groupBy("shelf", "community").agg(F.count("*").alias("authors"))
    )
    with_sort_key_df = author_counts_df.withColumn("order", -F.col("authors"))
    ranked_df = running_total_by_range(
        with_sort_key_df, ["shelf"], ["order", "community"], F.lit(1)
    )
    totals_df = author_counts_df.groupBy("shelf").agg(F.sum("authors").alias("volume"))
    rankings_df = lookup(
        ranked_df, totals_df, ["shelf"], spread_by=["community"], probe=author_counts_df
    )
    return rankings_df.selectExpr(
        "shelf", "running_total AS place", "community", "authors", "volume"
    )


def get_latest_memberships(
    memberships_df: DataFrame, min_communities: int = 3
) -> DataFrame:
    """Return the most recently joined community for each author with at least ``min_communities`` memberships."""
    latest_community = F.max(F.struct("joined", "community"))["community"].alias(
        "community"
    )
    per_author_df = memberships_df.groupBy("author").agg(
        latest_community, F.count("*").alias("communities")
    )
    return per_author_df.filter(F.col("communities") >= min_communities).drop(
        "communities"
    )


def recommend_and_evaluate(summary_df: DataFrame) -> DataFrame:
    """Hold out each active author's latest membership, recommend from the rest and log the hit rate."""
    with ScratchSpace(summary_df.sparkSession) as scratch:
        memberships_df = scratch.save(
            memberships(summary_df.filter(is_plausible_time()))
        )
        held_out_df, counts = scratch.save_measured(
            get_latest_memberships(memberships_df), hidden=F.count("*")
        )
        model = Recommender(
            scratch.save(
                memberships_df.join(held_out_df, held_out_df.columns, "left_anti")
            ),
            scratch,
        )

        def compute_hit_rate(df: DataFrame) -> float:
            return df.join(held_out_df, held_out_df.columns, "left_semi").count() / max(
                counts["hidden"], 1
            )

        steps = {
            "model": lambda: materialize(model.suggest()),
            "baseline": lambda: compute_hit_rate(model.suggest_popular(held_out_df)),
        }
        recommendations_df, baseline_hit_rate = run_concurrently(
            summary_df.sparkSession, steps
        ).values()
        log.info(
            "the hit rate is %.3f, against %.3f by popularity",
            compute_hit_rate(recommendations_df),
            baseline_hit_rate,
        )
    return recommendations_df


def recommend_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new subreddits to each author based on submission history."""
    return recommend_and_evaluate(Dataset(spark, data_dir).summary)
