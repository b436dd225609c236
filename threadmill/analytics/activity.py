"""Reports on posting activity, author profiles, cohort retention and top submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.analytics.posts import posts
from threadmill.functions.forum import community, is_named, is_removed, named_author
from threadmill.functions.times import (
    to_plausible_seconds,
    is_plausible_time,
    utc_day,
    utc_month,
)
from threadmill.records import COMMENT, SUBMISSION
from threadmill.sources.dataset import Dataset


def _counts_by_kind() -> list[Column]:
    return [
        F.count_if(F.col("kind") == kind).alias(f"{kind}s")
        for kind in (SUBMISSION, COMMENT)
    ]


def monthly_activity(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Count posts, named authors, edits and removals, and average the comment scores, per community and month."""
    valid_posts = posts(submissions, comments).filter(
        is_plausible_time() & F.col("subreddit").isNotNull()
    )
    return valid_posts.groupBy("community", utc_month().alias("created_month")).agg(
        *_counts_by_kind(),
        F.count_distinct(named_author()).alias("authors"),
        F.count_if(F.unix_micros("edited") > 0).alias("edited_rows"),
        F.count_if(is_removed("text")).alias("removed_rows"),
        F.avg(F.when(F.col("kind") == COMMENT, F.col("score"))).alias(
            "mean_comment_score"
        ),
    )


def profile_authors(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return post counts, mean score, communities and activity dates for each named author.

    The activity dates use only plausible timestamps.
    """
    authored_posts = posts(submissions, comments).filter(is_named())
    community_stats = authored_posts.groupBy("author", "community").agg(
        *_counts_by_kind(),
        F.sum(F.col("score").cast("decimal(28,0)")).alias("score_sum"),
        F.count("score").alias("scored"),
    )
    community_sort_key = F.struct(
        -(F.col("submissions") + F.col("comments")), "community"
    )
    post_stats = community_stats.groupBy("author").agg(
        F.sum("submissions").alias("submissions"),
        F.sum("comments").alias("comments"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("scored")).alias(
            "mean_score"
        ),
        F.count("community").alias("communities"),
        F.min(F.when(F.col("community").isNotNull(), community_sort_key))[
            "community"
        ].alias("top_community"),
    )
    date_stats = authored_posts.groupBy("author").agg(
        F.min(to_plausible_seconds()).alias("first_created"),
        F.max(to_plausible_seconds()).alias("last_created"),
        F.count_distinct(F.when(is_plausible_time(), utc_day())).alias("active_days"),
    )
    return post_stats.join(date_stats, "author")


def compute_cohort_retention(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by community and month of first post there."""
    valid_posts = posts(submissions, comments).filter(
        is_plausible_time() & is_named() & F.col("subreddit").isNotNull()
    )
    # The plausible time range spans 1,320 months, which bounds the size of both the set and the window below.
    author_months = valid_posts.groupBy("community", "author").agg(
        F.collect_set(utc_month()).alias("months")
    )
    cohort_activity = author_months.select(
        "community",
        F.array_min("months").alias("cohort_month"),
        F.explode("months").alias("month"),
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month) AS months_since"
    )
    counts = cohort_activity.groupBy("community", "cohort_month", months_since).agg(
        F.count("*").alias("active_authors")
    )
    cohort_size = F.max("active_authors").over(
        Window.partitionBy("community", "cohort_month")
    )
    return counts.withColumn("cohort_size", cohort_size).selectExpr(
        "*", "active_authors / cohort_size AS retention"
    )


def get_top_submissions(submissions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` submissions by score per community and month, breaking ties by lowest id.

    Spark applies the limit in each task before the shuffle, so even a very large group shuffles only a few rows.
    """
    valid_df = submissions.filter(is_plausible_time()).dropna(
        subset=["subreddit", "score"]
    )
    candidates_df = valid_df.select(
        community(),
        utc_month().alias("created_month"),
        "id",
        "author",
        "title",
        "score",
    )
    rank_no = F.row_number().over(
        Window.partitionBy("community", "created_month").orderBy(F.desc("score"), "id")
    )
    ranked_df = candidates_df.select(
        "community",
        "created_month",
        rank_no.alias("rank_no"),
        "id",
        "author",
        "title",
        "score",
    )
    return ranked_df.filter(F.col("rank_no") <= top_n)


def subreddit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly post, author, edit and removal counts for each subreddit."""
    dataset = Dataset(spark, data_dir)
    return monthly_activity(dataset.submissions, dataset.comments)


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each author's posts, communities and active period."""
    dataset = Dataset(spark, data_dir)
    return profile_authors(dataset.submissions, dataset.comments)


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for the monthly cohorts of new authors in each subreddit."""
    dataset = Dataset(spark, data_dir)
    return compute_cohort_retention(dataset.submissions, dataset.comments)


def top_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten highest-scoring submissions per subreddit and month."""
    return get_top_submissions(Dataset(spark, data_dir).submissions)
