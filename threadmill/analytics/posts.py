"""Views over the submission and comment tables, shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.forum import (
    COMMENT_PREFIX,
    SUBMISSION_PREFIX,
    community,
    is_named,
)
from threadmill.functions.times import to_plausible_seconds
from threadmill.operators.keys import union_by_kind
from threadmill.operators.skew import lookup
from threadmill.records import COMMENT, SUBMISSION


def posts(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Union submissions and comments, adding ``kind`` and ``community`` and renaming selftext and body to ``text``."""
    by_kind = {
        SUBMISSION: submissions.withColumnRenamed("selftext", "text"),
        COMMENT: comments.withColumnRenamed("body", "text"),
    }
    return union_by_kind(by_kind).withColumn("community", community())


def with_link_id(submissions: DataFrame) -> DataFrame:
    """Add ``link_id``, the join key between a submission and the comments in its thread."""
    return submissions.withColumn("link_id", F.concat(F.lit(SUBMISSION_PREFIX), "id"))


def with_parents(
    submissions: DataFrame, comments: DataFrame, *parent_cols: str
) -> DataFrame:
    """Left join each comment to its parent post and add ``parent_cols``, which are null if the parent is missing.

    Available columns are ``parent_kind``, ``parent_author``, ``parent_text``, ``parent_link_id`` and
    ``parent_created`` (epoch seconds, or null if the timestamp is implausible).
    """
    prefix = F.when(F.col("kind") == SUBMISSION, SUBMISSION_PREFIX).otherwise(
        COMMENT_PREFIX
    )
    parents = posts(with_link_id(submissions), comments).select(
        F.concat(prefix, "id").alias("parent_id"),
        *(
            F.col(name).alias(f"parent_{name}")
            for name in ("kind", "author", "text", "link_id")
        ),
        to_plausible_seconds().alias("parent_created"),
    )
    return lookup(
        comments,
        parents.select("parent_id", *parent_cols),
        ["parent_id"],
        spread_by=["id"],
    )


def replies(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return ``from_author``, ``to_author`` and ``link_id`` for each reply between two different named authors."""
    with_parent_author = with_parents(
        submissions.filter(is_named()), comments.filter(is_named()), "parent_author"
    )
    return with_parent_author.filter("author != parent_author").selectExpr(
        "author AS from_author", "parent_author AS to_author", "link_id"
    )
