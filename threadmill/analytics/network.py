"""The author reply graph: edges, PageRank and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.analytics.posts import replies
from threadmill.operators.components import connected_components
from threadmill.operators.pagerank import pagerank
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace, materialize

_EDGE_KEY = ("from_author", "to_author")


def build_reply_edges(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Count replies and distinct threads per ordered author pair, and flag reciprocal edges as ``mutual``."""
    grouped = replies(submissions, comments).groupBy(*_EDGE_KEY)
    edges = grouped.agg(
        F.count("*").alias("replies"), F.count_distinct("link_id").alias("threads")
    )
    return edges.withColumn(
        "mutual",
        F.count("*").over(
            Window.partitionBy(F.least(*_EDGE_KEY), F.greatest(*_EDGE_KEY))
        )
        == 2,
    )


def rank_authors(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the number of replies each author received, and their PageRank in the reply graph as ``influence``."""
    with ScratchSpace(comments.sparkSession) as scratch:
        edges = scratch.save(
            replies(submissions, comments)
            .groupBy(*_EDGE_KEY)
            .count()
            .toDF("source", "target", "weight")
        )
        ranked = pagerank(edges, scratch)
        return materialize(
            ranked.selectExpr(
                "node AS author", "incoming AS replies_received", "rank AS influence"
            )
        )


def find_author_components(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each author's connected component in the reply graph, labelled by its minimum author, and its size."""
    edges = replies(submissions, comments).select(*_EDGE_KEY).toDF("source", "target")
    with ScratchSpace(comments.sparkSession) as scratch:
        return materialize(
            connected_components(edges, scratch).withColumnRenamed("node", "author")
        )


def reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the weighted edges of the reply graph."""
    dataset = Dataset(spark, data_dir)
    return Warehouse.in_workspace(spark).publish(
        "reply_graph", build_reply_edges(dataset.submissions, dataset.comments)
    )


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors by weighted PageRank in the reply graph."""
    dataset = Dataset(spark, data_dir)
    return rank_authors(dataset.submissions, dataset.comments)


def author_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the reply graph to find isolated groups of authors."""
    dataset = Dataset(spark, data_dir)
    return find_author_components(dataset.submissions, dataset.comments)
