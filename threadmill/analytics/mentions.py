"""The graph of mentions between communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.analytics.posts import posts
from threadmill.functions.forum import named_author
from threadmill.operators.allow_list import AllowList
from threadmill.sources.dataset import Dataset

# The second alternative consumes all other words, so a word's trailing "r" never starts a mention.
_MENTION_PATTERN = r"[rR]/([\p{L}\p{N}_]+)|[\p{L}\p{N}_]+"


def build_mention_network(
    submissions: DataFrame, comments: DataFrame, allow_list: AllowList
) -> DataFrame:
    """Count the ``posts`` and distinct ``authors`` in each community that mention another as ``r/<name>``.

    Repeated mentions within a post count once. The mentioned community need not exist; ``to_listed``
    indicates whether it is on the allow list.
    """
    text = F.concat_ws(" ", "title", "text")
    names = F.regexp_extract_all(text, F.lit(_MENTION_PATTERN), 1)
    mentioned = F.explode(
        F.array_distinct(
            F.transform(F.array_remove(names, ""), lambda name: F.lower(name))
        )
    )
    mentions = (
        posts(submissions, comments)
        .filter(text.rlike("[rR]/"))
        .select(
            F.col("community").alias("from_community"),
            "author",
            mentioned.alias("community"),
        )
        .filter("from_community != community")
    )
    edges = mentions.groupBy("from_community", "community").agg(
        F.count("*").alias("posts"), F.count_distinct(named_author()).alias("authors")
    )
    flagged = allow_list.mark(edges, row_key=["from_community"])
    return flagged.selectExpr(
        "from_community",
        "community AS to_community",
        "posts",
        "authors",
        "listed AS to_listed",
    )


def subreddit_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subreddit mention graph and flag whether each mentioned subreddit is on the allow list."""
    dataset = Dataset(spark, data_dir)
    return build_mention_network(
        dataset.submissions, dataset.comments, dataset.allow_list
    )
