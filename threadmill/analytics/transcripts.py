"""Thread transcripts in reading order: depth-first preorder, with the highest-scoring replies first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.forum import (
    COMMENT_PREFIX,
    SUBMISSION_PREFIX,
    extract_linked_id,
)
from threadmill.operators.keys import union_by_kind
from threadmill.operators.skew import lookup, running_total_by_range
from threadmill.operators.trees import resolve_roots, aggregate_subtrees
from threadmill.records import COMMENT, SUBMISSION
from threadmill.sinks.warehouse import Warehouse
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace, materialize

_READING_ORDER = ("link_id", "position")


def compute_reading_order(comments: DataFrame) -> DataFrame:
    """Return each comment's ``id`` with its 1-based ``position`` and ``depth`` in its thread.

    Siblings are ordered by descending score, nulls last, then by id. A comment whose parent is not in its
    thread is treated as top-level. Comments without a ``link_id``, or in or below a cycle, are excluded.

    A comment's offset from its parent is one plus the subtree sizes of its preceding siblings. Summing these
    offsets along the ancestor path avoids a sequential traversal, so threads can have any size and depth.
    """
    with ScratchSpace(comments.sparkSession) as scratch:
        nodes = scratch.save(_resolve_thread_parents(comments))
        subtrees = aggregate_subtrees(
            nodes.selectExpr("id", "parent", "0 AS value"), scratch
        )
        with_sizes = scratch.save(
            nodes.join(subtrees.select("id", "descendants"), "id")
        )
        cumulative = running_total_by_range(
            with_sizes, ["link_id", "family"], ["rank", "id"], F.col("descendants") + 1
        )
        offsets = scratch.save(
            cumulative.selectExpr(
                "link_id", "id", "parent", "running_total - descendants AS step"
            )
        )
        # Range partitioning co-locates most threads, so most ancestor paths are resolved within one task.
        partitioned = offsets.repartitionByRange("link_id", "id").sortWithinPartitions(
            "link_id", "id"
        )
        resolved = resolve_roots(
            partitioned.selectExpr("id", "parent", "0 AS top", "step"), scratch
        )
        return materialize(
            resolved.selectExpr("id", "distance AS position", "int(depth + 1) AS depth")
        )


def _resolve_thread_parents(comments: DataFrame) -> DataFrame:
    """Return each comment's same-thread ``parent`` (or null), sibling group key ``family`` and sort key ``rank``."""
    thread_comments = comments.filter("link_id IS NOT NULL").withColumn(
        "parent", extract_linked_id("parent_id", COMMENT_PREFIX)
    )
    thread_comments = thread_comments.select(
        "link_id", "id", "parent", "parent_id", "score"
    )
    parents = thread_comments.selectExpr("link_id", "id AS parent", "true AS is_reply")
    return lookup(
        thread_comments, parents, ["link_id", "parent"], spread_by=["id"]
    ).selectExpr(
        "link_id",
        "id",
        "IF(is_reply, parent, NULL) AS parent",
        "IF(is_reply, parent_id, '') AS family",
        f"coalesce(-bigint(score), {2**63 - 1}) AS rank",
    )


def build_transcripts(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one row per post, sorted by thread and position. The submission, if present, has position and depth 0."""
    by_kind = {
        SUBMISSION: submissions.selectExpr(
            f"'{SUBMISSION_PREFIX}' || id AS link_id",
            "0L AS position",
            "0 AS depth",
            "*",
            "selftext AS text",
        ),
        COMMENT: comments.join(compute_reading_order(comments), "id").withColumnRenamed(
            "body", "text"
        ),
    }
    posts = union_by_kind(by_kind).select(
        *_READING_ORDER, "depth", "kind", "id", "author", "title", "text"
    )
    return posts.orderBy(*_READING_ORDER)


def thread_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every thread in reading order; large threads may span consecutive files."""
    dataset = Dataset(spark, data_dir)
    return Warehouse.in_workspace(spark).publish(
        "thread_transcripts", build_transcripts(dataset.submissions, dataset.comments)
    )
