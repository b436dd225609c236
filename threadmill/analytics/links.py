"""Domain rankings and repost detection for link submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.functions.forum import community
from threadmill.functions.times import is_plausible_time
from threadmill.operators.skew import lookup, running_total
from threadmill.sources.dataset import Dataset
from threadmill.workspace import materialize

# Running totals over a group's distinct scores are computed in blocks of 2^12 consecutive values.
_SCORE_BLOCK_BITS = 12


def rank_domains(submissions: DataFrame) -> DataFrame:
    """Return the link count, link share, exact median score and rank per community and lowercased domain.

    Medians are computed from a histogram of scores and ranks from a histogram of link counts, so
    a popular domain or a large community is never sorted in a single task.
    """
    domain_keys = ["community", "domain"]
    links = submissions.filter("NOT is_self AND subreddit IS NOT NULL AND domain != ''")
    score_counts = materialize(
        links.groupBy(community(), F.lower("domain").alias("domain"), "score").count()
    )
    domain_counts = score_counts.groupBy(*domain_keys).agg(
        F.sum("count").alias("links")
    )

    community_window = Window.partitionBy("community")
    ranks = (
        domain_counts.groupBy("community", "links")
        .count()
        .select(
            "community",
            "links",
            (
                F.col("links")
                / F.sum(F.col("links") * F.col("count")).over(community_window)
            ).alias("link_share"),
            (
                F.sum("count").over(community_window.orderBy(F.desc("links")))
                - F.col("count")
                + 1
            ).alias("rank_no"),
        )
    )
    stats = domain_counts.join(
        _compute_medians(score_counts.filter("score IS NOT NULL"), domain_keys),
        domain_keys,
        "left",
    )
    ranked = lookup(
        stats, ranks, ["community", "links"], spread_by=["domain"], probe=domain_counts
    )
    return ranked.select(*domain_keys, "links", "link_share", "median_score", "rank_no")


def _compute_medians(histogram: DataFrame, keys: list[str]) -> DataFrame:
    cumulative = running_total(
        histogram,
        keys,
        ["score"],
        F.col("count"),
        F.shiftright("score", _SCORE_BLOCK_BITS),
    )
    median_rows = cumulative.filter(
        "2 * running_total >= group_total AND 2 * (running_total - count) <= group_total"
    )
    return median_rows.groupBy(*keys).agg(
        F.avg(F.col("score").cast("decimal(20,0)")).cast("double").alias("median_score")
    )


def find_reposts(submissions: DataFrame) -> DataFrame:
    """Return reposted links with their original submission and delay, ignoring missing or implausible timestamps."""
    links = submissions.filter(
        F.expr("NOT is_self AND url != ''") & is_plausible_time()
    )
    dated_links = links.select(
        "id", "url", community(), F.unix_seconds("created_utc").alias("created")
    )
    originals = dated_links.groupBy("url").agg(
        F.min(F.struct("created", "id", "community")).alias("first"),
        F.count("*").alias("uses"),
    )
    with_original = lookup(
        dated_links, originals.filter("uses > 1"), ["url"], "inner", spread_by=["id"]
    )
    return with_original.filter("id != first.id").selectExpr(
        "id",
        "url",
        "community",
        "first.id AS original_id",
        "first.community AS original_community",
        "created - first.created AS delay_seconds",
    )


def domain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the domains that each subreddit links to and report their median scores."""
    return rank_domains(Dataset(spark, data_dir).submissions)


def reposted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reposted links to their original submission across all subreddits."""
    return find_reposts(Dataset(spark, data_dir).submissions)
