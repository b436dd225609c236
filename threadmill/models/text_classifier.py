"""Predict a comment's community from its text, using naive Bayes."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.forum import community, is_removed
from threadmill.functions.text import words
from threadmill.models.holdout import is_held_out
from threadmill.operators.keys import first_per_key, union_all
from threadmill.operators.skew import lookup, spread
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace, materialize_with_metrics

log = logging.getLogger(__name__)

# A term is discriminative for a community if no other community uses it, or if its count exceeds the
# expected count both by this factor and by this many standard deviations.
MIN_LIFT = 2.0
MIN_Z_SCORE = 2.0
# Additive smoothing for the observed and expected counts, which reduces the weight of rare terms.
PSEUDO_COUNT = 0.5

# Sentinel term added to every text. It provides document counts and guarantees each text a candidate class.
_ALL_TEXTS_TERM = ""


@dataclass(frozen=True)
class NaiveBayes:
    """A naive Bayes model stored as a DataFrame, so neither the vocabulary nor the classes must fit on one machine.

    ``evidence`` has one row per community and discriminative ``term``. Other communities are assumed to use
    the term at the overall rate, which adds nothing to their score. The best community therefore either has a
    discriminative term in the text or is the majority class (``commonest``), and only those are scored.
    """

    evidence: DataFrame
    commonest: str | None

    @classmethod
    def learn(cls, train_df: DataFrame, scratch: ScratchSpace) -> NaiveBayes:
        """Fit the model on rows of ``community`` and ``body``."""
        count = F.col("count")
        is_sentinel = F.col("term") == _ALL_TEXTS_TERM
        n_terms = F.sum(F.when(~is_sentinel, count))
        term_counts_df, metrics = scratch.save_measured(
            _explode_distinct_terms(train_df).groupBy("community", "term").count(),
            n_terms=n_terms,
            commonest=F.min(F.when(is_sentinel, F.struct(-count, "community")))[
                "community"
            ],
        )
        log_prior = _fixed_point_log(F.max(F.when(is_sentinel, count)))
        class_stats_df = term_counts_df.groupBy("community").agg(
            log_prior.alias("prior"), n_terms.alias("n_terms")
        )

        majority_class_df = class_stats_df.filter(
            F.col("community") == F.lit(metrics["commonest"])
        )
        weight_dfs = [
            _select_discriminative_terms(
                term_counts_df.filter(~is_sentinel), class_stats_df, metrics["n_terms"]
            ),
            majority_class_df.withColumns(
                {"term": F.lit(_ALL_TEXTS_TERM), "points": F.lit(0)}
            ),
        ]
        evidence_df = union_all(weight_dfs).selectExpr(
            "term", "community AS predicted", "prior", "points"
        )
        return cls(scratch.save(evidence_df), metrics["commonest"])

    def predict(self, texts_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Classify rows of ``id`` and ``body``, replacing ``body`` with ``predicted`` (null if the model is empty).

        Each distinct body is scored once. Term weights are repartitioned by text, so a single stage sums them
        and selects the highest-scoring class.
        """
        keyed_df = texts_df.withColumn("text_key", F.unhex(F.md5("body")))
        terms_df = _explode_distinct_terms(
            keyed_df.select("text_key", "body").distinct()
        ).drop("body")
        weights_df = lookup(
            terms_df, self.evidence, ["term"], "inner", spread_by=["text_key"]
        ).repartition("text_key")
        scored_df = weights_df.groupBy("text_key", "predicted").agg(
            (F.max("prior") + F.sum("points")).alias("score")
        )
        predictions_df = scratch.save(
            first_per_key(scored_df, ["text_key"], [-F.col("score"), "predicted"]).drop(
                "score"
            )
        )
        return lookup(
            keyed_df.drop("body"), predictions_df, ["text_key"], spread_by=["id"]
        ).drop("text_key")


def _explode_distinct_terms(texts_df: DataFrame) -> DataFrame:
    """Explode each text into one row per distinct word, lowercased as ``term``, plus a sentinel row."""
    term = F.explode(F.array_append(F.array_distinct(words("body")), _ALL_TEXTS_TERM))
    return texts_df.withColumn("term", term).withColumn("term", F.lower("term"))


def _select_discriminative_terms(
    term_counts_df: DataFrame, class_stats_df: DataFrame, n_terms_overall: int | None
) -> DataFrame:
    """Return each community's discriminative terms, with their smoothed log lift as ``points``."""
    term_totals_df = term_counts_df.groupBy("term").agg(F.sum("count").alias("total"))
    with_class_stats_df = lookup(
        term_counts_df, class_stats_df, ["community"], spread_by=["term"]
    )
    term_stats_df = lookup(
        with_class_stats_df,
        term_totals_df,
        ["term"],
        spread_by=["community"],
        probe=term_counts_df,
    )

    count = F.col("count")
    expected = F.col("n_terms") * (F.col("total") / F.lit(n_terms_overall))
    is_overrepresented = count > F.greatest(
        MIN_LIFT * expected, expected + MIN_Z_SCORE * F.sqrt(expected)
    )
    discriminative_df = term_stats_df.filter(
        is_overrepresented | (count == F.col("total"))
    )
    return discriminative_df.withColumn(
        "points", _fixed_point_log((count + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))
    )


def _fixed_point_log(ratio: Column) -> Column:
    """Return the natural log in integer millionths, so that sums and ties do not depend on summation order."""
    return F.floor(F.ln(ratio) * 1_000_000)


def classify_held_out(comments_df: DataFrame) -> DataFrame:
    """Fit on the training split, predict the community of each held-out comment and log the accuracy."""
    valid_df = comments_df.filter(
        F.expr("subreddit IS NOT NULL AND body != ''") & ~is_removed("body")
    )
    examples_df = spread(valid_df, "id").select("id", community(), "body")
    held_out_df = examples_df.filter(is_held_out())
    with ScratchSpace(comments_df.sparkSession) as scratch:
        model = NaiveBayes.learn(examples_df.filter(~is_held_out()), scratch)
        predictions_df, metrics = materialize_with_metrics(
            model.predict(held_out_df, scratch),
            accuracy=F.avg((F.col("community") == F.col("predicted")).cast("int")),
            baseline=F.avg((F.col("community") == F.lit(model.commonest)).cast("int")),
        )
    log.info(
        "held-out accuracy is %(accuracy)s, against %(baseline)s for naming the commonest community",
        metrics,
    )
    return predictions_df


def predict_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier to predict a comment's subreddit from its text, and evaluate it on held-out comments."""
    return classify_held_out(Dataset(spark, data_dir).comments)
