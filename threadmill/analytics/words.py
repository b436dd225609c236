"""Keyword search and per-community TF-IDF term rankings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.analytics.posts import posts
from threadmill.functions.evaluation import let
from threadmill.functions.forum import community, is_removed
from threadmill.functions.text import terms, words
from threadmill.operators.skew import lookup, spread
from threadmill.sources.dataset import Dataset
from threadmill.workspace import materialize

DEFAULT_KEYWORDS = ("mitrelam", "dubrutral", "birétil", "зазо")


def find_mentions(
    submissions: DataFrame, comments: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Count case-insensitive, whole-word matches per post and keyword, without a shuffle."""
    search_terms = [keyword.lower() for keyword in keywords]
    text = F.concat_ws(" ", "title", "text")
    # Prefilter by substring before tokenizing. Exclude sigma, whose lowercase form depends on its position.
    substrings = [max(re.split("[σς]", keyword), key=len) for keyword in search_terms]
    has_substring = let(
        F.lower(text),
        lambda lowered: F.exists(F.lit(substrings), lambda s: lowered.contains(s)),
    )
    candidates = posts(submissions, comments).filter(has_substring)
    with_matches = candidates.withColumn(
        "found", F.filter(terms(text), lambda term: term.isin(search_terms))
    )
    return with_matches.withColumn(
        "keyword", F.explode(F.array_distinct("found"))
    ).selectExpr(
        "kind",
        "id",
        "keyword",
        "bigint(size(found) - size(array_remove(found, keyword))) AS mentions",
        "community",
        "unix_seconds(created_utc) AS created_utc",
    )


def get_top_tfidf_terms(comments: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` terms per community by TF-IDF weight, treating each community as one document."""
    valid_comments = spread(
        comments.filter(F.col("subreddit").isNotNull() & ~is_removed("body")), "id"
    )
    tokens = valid_comments.select(community(), "body").select(
        "community", F.explode(words("body")).alias("word")
    )
    term_counts = materialize(
        tokens.groupBy("community", F.lower("word").alias("term")).agg(
            F.count("*").alias("occurrences")
        )
    )

    n_communities = term_counts.agg(F.count_distinct("community")).scalar()
    with_doc_freq = lookup(
        term_counts,
        term_counts.groupBy("term").count(),
        ["term"],
        spread_by=["community"],
    )
    weighted = with_doc_freq.withColumn(
        "weight", F.col("occurrences") * F.ln(n_communities / F.col("count"))
    )
    # Round so that floating-point error in the logarithm does not break ties between equal weights.
    rank_window = Window.partitionBy("community").orderBy(
        F.round("weight", 6).desc(), "term"
    )
    ranked = weighted.select(
        "community",
        F.row_number().over(rank_window).alias("rank_no"),
        "term",
        "occurrences",
        "weight",
    )
    return ranked.filter(F.col("rank_no") <= top_n)


def keyword_search(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Find all submissions and comments that mention the given keywords."""
    dataset = Dataset(spark, data_dir)
    return find_mentions(dataset.submissions, dataset.comments, keywords)


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most distinctive terms in each subreddit's comments by TF-IDF."""
    return get_top_tfidf_terms(Dataset(spark, data_dir).comments)
