"""Cluster communities by author overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.forum import community, is_named
from threadmill.operators.modularity import cluster_by_modularity
from threadmill.operators.skew import lookup
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace, materialize


def memberships(summary_df: DataFrame) -> DataFrame:
    """Return one row per named ``author`` and ``community``, with the time of their first post as ``joined``."""
    valid_df = summary_df.filter(is_named() & F.col("subreddit").isNotNull())
    return valid_df.groupBy("author", community()).agg(
        F.min("created_utc").alias("joined")
    )


def cluster_by_audience(memberships_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign each ``community`` to a ``cluster`` based on shared authors. Timestamps are ignored."""
    pairs_df = memberships_df.selectExpr("author AS member", "community AS node")
    return cluster_by_modularity(pairs_df, scratch).withColumnRenamed(
        "node", "community"
    )


def cluster_communities(summary_df: DataFrame) -> DataFrame:
    """Assign each community to a ``cluster``, named after the cluster's community with the most authors.

    ``cohesion`` is the fraction of an author's other communities that are in the same cluster, averaged over
    the community's authors who also post elsewhere. It is null if there are no such authors.
    """
    with ScratchSpace(summary_df.sparkSession) as scratch:
        memberships_df = scratch.save(memberships(summary_df).drop("joined"))
        clustered_df = scratch.save(
            lookup(
                memberships_df,
                cluster_by_audience(memberships_df, scratch),
                ["community"],
                spread_by=["author"],
            )
        )
        author_cluster_counts_df = clustered_df.groupBy("author", "cluster").agg(
            F.count("*").alias("n_within")
        )
        author_totals_df = clustered_df.groupBy("author").agg(
            F.count("*").alias("n_overall")
        )
        counts_df = lookup(
            clustered_df,
            author_cluster_counts_df,
            ["author", "cluster"],
            spread_by=["community"],
        )
        counts_df = lookup(
            counts_df,
            author_totals_df,
            ["author"],
            spread_by=["community"],
            probe=clustered_df,
        )
        cohesion = F.expr(
            "round(avg(try_divide(n_within - 1, n_overall - 1)), 9) AS cohesion"
        )
        community_stats_df = scratch.save(
            counts_df.groupBy("community", "cluster").agg(
                F.count("*").alias("authors"), cohesion
            )
        )

        cluster_names_df = community_stats_df.groupBy("cluster").agg(
            F.min(F.struct(-F.col("authors"), "community"))["community"].alias("name"),
            F.count("*").alias("cluster_size"),
        )
        result_df = lookup(
            community_stats_df, cluster_names_df, ["cluster"], spread_by=["community"]
        )
        return materialize(
            result_df.selectExpr(
                "community", "name AS cluster", "cluster_size", "authors", "cohesion"
            )
        )


def subreddit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subreddits by audience overlap to find related ones that are worth loading."""
    return cluster_communities(Dataset(spark, data_dir).summary)
