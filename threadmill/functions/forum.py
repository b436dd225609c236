"""The forum's conventions for file names, authors, communities and links between posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.records import COMMENT, SUBMISSION

# Path substrings that identify submission files and comment files in the dumps.
SUBMISSION_FILE_MARKER = "RS_"
COMMENT_FILE_MARKER = "RC_"

# Type prefixes for comment and submission ids in link_id and parent_id.
COMMENT_PREFIX = "t1_"
SUBMISSION_PREFIX = "t3_"

# The forum's placeholders for a deleted author or text.
DELETED = "[deleted]"
REMOVED = "[removed]"


def path_matches_kind(kind: str) -> Column:
    """Return a predicate that matches ``path`` to this record kind and can be pushed down to a Parquet scan."""
    is_submission_file = F.col("path").contains(SUBMISSION_FILE_MARKER)
    return is_submission_file if kind == SUBMISSION else ~is_submission_file


def kind_from_path(path_col: str = "path") -> Column:
    """Infer a file's record kind from its entire path relative to the archive root."""
    return F.when(
        F.col(path_col).contains(SUBMISSION_FILE_MARKER), SUBMISSION
    ).otherwise(COMMENT)


def community(subreddit_col: str = "subreddit") -> Column:
    """Normalize the subreddit name to lowercase so that case variants match."""
    return F.lower(subreddit_col).alias("community")


def is_named(author_col: str = "author") -> Column:
    """Return whether the author identifies an account, i.e. is not null, empty or deleted."""
    return F.col(author_col).isNotNull() & ~F.col(author_col).isin("", DELETED)


def named_author(author_col: str = "author") -> Column:
    """Return the author, replacing empty and deleted values with null."""
    return F.when(is_named(author_col), F.col(author_col))


def is_removed(text_col: str) -> Column:
    """Return whether the text is a deletion placeholder, or null for null input."""
    return F.col(text_col).isin(DELETED, REMOVED)


def extract_linked_id(link_col: str, prefix: str) -> Column:
    """Return the referenced id without ``prefix``, or null if the link does not start with that prefix."""
    return F.when(
        F.col(link_col).startswith(prefix), F.substr(link_col, F.lit(len(prefix) + 1))
    )
