"""Score accounts for bot-like behaviour. Each signal ranges from 0 (human-like) to 1 (automated)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.analytics.posts import posts
from threadmill.functions.forum import is_named, is_removed
from threadmill.functions.times import HOUR, to_plausible_seconds
from threadmill.sources.dataset import Dataset

SIGNAL_WEIGHTS = {"repetition": 0.4, "regularity": 0.2, "all_hours": 0.2, "spread": 0.2}
# Shrinks the scores of authors with few posts. At this post count, the score is halved.
SMOOTHING_POSTS = 10
AUTOMATION_THRESHOLD = 0.45

# The spread signal reaches 1 when posts are evenly distributed over this many communities.
_MAX_SPREAD = 50
# To bound window partition size, intervals are computed within 2^20-second periods (about 12 days), then between them.
_PERIOD_BITS = 20
_MIN_INTERVALS = 5


def score_automation(submissions_df: DataFrame, comments_df: DataFrame) -> DataFrame:
    """Compute four signals, their weighted ``automation_score`` and a ``likely_automated`` flag per named author.

    repetition
        Fraction of the author's texts that duplicate another of their texts, ignoring case and numbers.
    regularity
        Consistency of the intervals between their posts; 0 for random or bursty timing.
    all_hours
        Normalized entropy of their posts over the hours of the day. Lower for humans, who sleep.
    spread
        Normalized entropy of their posts over communities.
    """
    posts_df = (
        posts(submissions_df, comments_df)
        .filter(is_named())
        .withColumn("second", to_plausible_seconds())
    )
    signals_df = (
        _compute_diversity_signals(posts_df)
        .join(_compute_regularity(posts_df), "author", "left")
        .fillna(0.0, list(SIGNAL_WEIGHTS))
    )
    confidence = F.col("n_posts") / (F.col("n_posts") + SMOOTHING_POSTS)
    score = confidence * sum(
        weight * F.col(name) for name, weight in SIGNAL_WEIGHTS.items()
    )
    rounded_signals = (F.round(name, 6).alias(name) for name in SIGNAL_WEIGHTS)
    scored_df = signals_df.select(
        "author",
        "n_posts",
        *rounded_signals,
        F.round(score, 6).alias("automation_score"),
    )
    return scored_df.withColumn(
        "likely_automated", F.col("automation_score") >= AUTOMATION_THRESHOLD
    )


def _compute_diversity_signals(posts_df: DataFrame) -> DataFrame:
    """Compute signals from the distribution of each author's posts over text templates, hours and communities."""
    text = F.nullif(
        F.concat_ws(" ", "title", F.when(~is_removed("text"), F.col("text"))), F.lit("")
    )
    features_df = posts_df.select(
        "author",
        "community",
        F.md5(F.regexp_replace(F.lower(text), "[0-9]+", "0")).alias("template"),
        F.pmod(F.floor(F.col("second") / HOUR), F.lit(24)).cast("string").alias("hour"),
    )
    counts_df = (
        features_df.unpivot("author", None, "trait", "value")
        .groupBy("author", "trait", "value")
        .count()
    )

    def value_count(feature: str) -> Column:
        return F.when(
            (F.col("trait") == feature) & F.col("value").isNotNull(), F.col("count")
        )

    def normalized_entropy(feature: str, n_categories: int) -> Column:
        entropy = F.ln(F.sum(value_count(feature))) - F.sum(
            value_count(feature) * F.ln(value_count(feature))
        ) / F.sum(value_count(feature))
        return F.least(
            F.greatest(entropy / math.log(n_categories), F.lit(0.0)), F.lit(1.0)
        )

    return counts_df.groupBy("author").agg(
        F.sum(F.when(F.col("trait") == "hour", F.col("count"))).alias("n_posts"),
        (1 - F.count(value_count("template")) / F.sum(value_count("template"))).alias(
            "repetition"
        ),
        normalized_entropy("hour", 24).alias("all_hours"),
        normalized_entropy("community", _MAX_SPREAD).alias("spread"),
    )


def _compute_regularity(posts_df: DataFrame) -> DataFrame:
    timestamps_df = posts_df.select("author", "second").dropna().distinct()
    timestamps_df = timestamps_df.withColumn(
        "period", F.shiftright("second", _PERIOD_BITS)
    )
    period_window = Window.partitionBy("author", "period").orderBy("second")
    within_period_df = timestamps_df.select(
        "author", (F.col("second") - F.lag("second").over(period_window)).alias("pause")
    )
    periods_df = timestamps_df.groupBy("author", "period").agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    between_periods_df = periods_df.select(
        "author",
        F.col("first")
        - F.lag("last").over(Window.partitionBy("author").orderBy("period")),
    )
    raw_regularity = F.greatest(1 - F.stddev("pause") / F.avg("pause"), F.lit(0.0))
    regularity = F.when(F.count("pause") >= _MIN_INTERVALS, raw_regularity).alias(
        "regularity"
    )
    return within_period_df.union(between_periods_df).groupBy("author").agg(regularity)


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score authors on bot-like timing, repetition and community spread, so that analyses can exclude bots."""
    dataset = Dataset(spark, data_dir)
    return score_automation(dataset.submissions, dataset.comments)
