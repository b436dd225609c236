"""Thread summaries, comment context, referential integrity checks and reply tree metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.analytics.posts import with_link_id, with_parents
from threadmill.functions.forum import (
    COMMENT_PREFIX,
    SUBMISSION_PREFIX,
    extract_linked_id,
    named_author,
)
from threadmill.functions.times import to_plausible_seconds
from threadmill.operators.skew import lookup
from threadmill.operators.trees import resolve_roots, aggregate_subtrees
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace, materialize


def summarize_threads(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each submission's stored and missing comment counts, participants, first reply delay and best comment."""
    score_sort_key = F.when(
        F.col("score").isNotNull(), F.struct(-F.col("score").cast("bigint"), "id")
    )
    thread_stats = comments.groupBy("link_id").agg(
        F.count("*").alias("n_comments"),
        F.count_if(F.col("parent_id") == F.col("link_id")).alias("top_level"),
        F.count_distinct(named_author()).alias("participants"),
        F.min(to_plausible_seconds()).alias("first_reply"),
        F.min(score_sort_key)["id"].alias("best_comment_id"),
    )
    count_cols = ["n_comments", "top_level", "participants"]
    return (
        with_link_id(submissions)
        .join(thread_stats, "link_id", "left")
        .fillna(0, count_cols)
        .select(
            "id",
            "num_comments",
            *count_cols,
            (F.col("num_comments") - F.col("n_comments")).alias("shortfall"),
            (F.col("first_reply") - to_plausible_seconds()).alias(
                "first_reply_seconds"
            ),
            "best_comment_id",
        )
    )


def add_comment_context(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Enrich each comment with its thread title, parent post and reply delay in seconds."""
    parent_cols = ["parent_kind", "parent_author", "parent_text"]
    comments_with_parents = with_parents(
        submissions, comments, *parent_cols, "parent_created"
    )
    titles = with_link_id(submissions).selectExpr("link_id", "title AS thread_title")
    enriched = lookup(
        comments_with_parents, titles, ["link_id"], spread_by=["id"], probe=comments
    )
    reply_seconds = (to_plausible_seconds() - F.col("parent_created")).alias(
        "reply_seconds"
    )
    return enriched.select(
        "id", "author", "body", "thread_title", *parent_cols, reply_seconds
    )


def find_broken_links(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return comments whose thread or parent status is ``unusable``, ``missing`` or ``other_thread`` (parent only)."""
    comments_with_parents = with_parents(
        submissions, comments, "parent_kind", "parent_link_id"
    )
    threads = with_link_id(submissions).selectExpr("link_id", "true AS has_thread")
    link_status = (
        F.when(extract_linked_id("link_id", SUBMISSION_PREFIX).isNull(), "unusable")
        .when(F.col("has_thread").isNull(), "missing")
        .otherwise("ok")
    )
    parent_key = F.coalesce(
        extract_linked_id("parent_id", COMMENT_PREFIX),
        extract_linked_id("parent_id", SUBMISSION_PREFIX),
    )
    parent_status = (
        F.when(parent_key.isNull(), "unusable")
        .when(F.col("parent_kind").isNull(), "missing")
        .when(F.col("link_id") != F.col("parent_link_id"), "other_thread")
        .otherwise("ok")
    )
    return (
        lookup(
            comments_with_parents,
            threads,
            ["link_id"],
            spread_by=["id"],
            probe=comments,
        )
        .select(
            "id",
            "link_id",
            "parent_id",
            link_status.alias("link_status"),
            parent_status.alias("parent_status"),
        )
        .filter("link_status != 'ok' OR parent_status != 'ok'")
    )


def resolve_comment_roots(comments: DataFrame) -> DataFrame:
    """Return each comment's root comment and its depth below that root.

    ``status`` is ``rooted`` if the root replies to a submission, ``cyclic`` if there is no root, and
    ``orphaned`` otherwise.
    """
    # Range partitioning co-locates most threads and splits very large ones into contiguous id ranges.
    partitioned = comments.select("link_id", "id", "parent_id").repartitionByRange(
        "link_id", "id"
    )
    nodes = partitioned.sortWithinPartitions("link_id", "id").select(
        "id",
        extract_linked_id("parent_id", COMMENT_PREFIX).alias("parent"),
        F.struct(
            "id", F.col("parent_id").startswith(SUBMISSION_PREFIX).alias("is_rooted")
        ).alias("top"),
    )
    status = "CASE WHEN top IS NULL THEN 'cyclic' WHEN top.is_rooted THEN 'rooted' ELSE 'orphaned' END AS status"
    with ScratchSpace(comments.sparkSession) as scratch:
        resolved = resolve_roots(nodes, scratch)
        return materialize(
            resolved.selectExpr("id", "top.id AS top_id", "int(depth) AS depth", status)
        )


def compute_subtree_stats(comments: DataFrame) -> DataFrame:
    """Aggregate each comment's full reply subtree, excluding comments in or below a cycle."""
    nodes = comments.select(
        "id",
        extract_linked_id("parent_id", COMMENT_PREFIX).alias("parent"),
        F.zeroifnull("score").alias("value"),
    )
    with ScratchSpace(comments.sparkSession) as scratch:
        subtrees = aggregate_subtrees(nodes, scratch)
        return materialize(
            subtrees.selectExpr(
                "id",
                "children",
                "descendants",
                "int(height) AS height",
                "total AS subtree_score",
            )
        )


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each submission's thread and the completeness of its stored comments."""
    dataset = Dataset(spark, data_dir)
    return summarize_threads(dataset.submissions, dataset.comments)


def comments_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalized table of comments with their thread title and parent post."""
    dataset = Dataset(spark, data_dir)
    return Warehouse.in_workspace(spark).publish(
        "comments_in_context",
        add_comment_context(dataset.submissions, dataset.comments),
    )


def dangling_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the comments whose thread or parent is missing, unusable or inconsistent."""
    dataset = Dataset(spark, data_dir)
    return find_broken_links(dataset.submissions, dataset.comments)


def comment_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the reply trees to find each comment's depth and root comment."""
    return resolve_comment_roots(Dataset(spark, data_dir).comments)


def comment_subtrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, height and total score of each comment's reply subtree."""
    return compute_subtree_stats(Dataset(spark, data_dir).comments)
