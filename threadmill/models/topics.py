"""Topic modeling of submissions with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

import math
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.forum import community, is_removed
from threadmill.functions.text import terms
from threadmill.functions.times import is_plausible_time, utc_month
from threadmill.models.topic_likelihood import log_likelihood
from threadmill.operators.audit import empty_frame
from threadmill.operators.keys import first_per_key
from threadmill.operators.skew import lookup, spread
from threadmill.sources.dataset import Dataset
from threadmill.workspace import ScratchSpace, run_concurrently, materialize

# Every task holds the topic-by-feature matrix, so terms are hashed into a fixed number of features to bound its size.
N_FEATURES = 1 << 16
# Terms above this document frequency are treated as stop words, regardless of language.
MAX_DOC_FREQUENCY = 0.1
# A single submission is too short to show term co-occurrence, so the model is trained on pools of
# about this many submissions from the same community (Mehrotra, Sanner, Buntine and Xie, 2013).
TEXTS_PER_POOL = 25

_TEXTS_PER_TASK = 100_000
# Every iteration uses all pools. The first also fully replaces the random initialization, and the prior is small,
# because unused features would otherwise outweigh the data.
_LDA_PARAMS = {
    "subsamplingRate": 1.0,
    "learningOffset": 1e-6,
    "topicConcentration": 1e-3,
}
_TERMS_PER_LABEL = 8
_RESULT_TYPES = {
    "community": "string",
    "created_month": "date",
    "topic": "int",
    "top_terms": "string",
    "submissions": "bigint",
    "share": "double",
}


def compute_topic_shares(
    submissions: DataFrame, n_topics: int = 12, steps: int = 15, attempts: int = 3
) -> DataFrame:
    """Return each topic's top terms and mean ``share`` across submissions, per community and month.

    Includes every submission with a plausible timestamp and a subreddit. Those containing only stop words
    get a uniform topic distribution. Shares sum to 1 per community and month. Every training iteration uses
    all documents, and partitioning depends only on the document count, so topics are reproducible on any cluster.
    """
    spark = submissions.sparkSession
    eligible = spread(
        submissions.filter(is_plausible_time() & F.col("subreddit").isNotNull()), "id"
    )
    text = F.concat_ws(" ", "title", F.when(~is_removed("selftext"), F.col("selftext")))
    docs = eligible.select(
        "id",
        community(),
        utc_month().alias("created_month"),
        terms(text).alias("terms"),
    )
    with ScratchSpace(spark) as scratch:
        docs, metrics = scratch.save_measured(docs, texts=F.count("*"))
        if not metrics["texts"]:
            return empty_frame(spark, _RESULT_TYPES)
        docs = _remove_stop_words(docs, metrics["texts"])
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=N_FEATURES
        )
        estimators = [
            LDA(k=n_topics, maxIter=steps, seed=seed, **_LDA_PARAMS)
            for seed in range(attempts)
        ]
        model = _fit_best_model(
            estimators,
            hashing_tf.transform(_pool_texts(docs, metrics["texts"], scratch)),
        )

        distribution = F.when(F.size("terms") > 0, vector_to_array("topicDistribution"))
        shares = F.posexplode(
            distribution.otherwise(F.lit([1 / n_topics] * n_topics))
        ).alias("topic", "share")
        top_terms = F.lit(
            _build_topic_labels(
                model.topicsMatrix().toArray(), _feature_names(docs, hashing_tf)
            )
        )[F.col("topic")]
        return materialize(
            model.transform(hashing_tf.transform(docs))
            .select("community", "created_month", shares)
            .groupBy("community", "created_month", "topic")
            .agg(
                top_terms.alias("top_terms"),
                F.count("*").alias("submissions"),
                F.avg("share").alias("share"),
            )
        )


def _remove_stop_words(docs: DataFrame, n_docs: int) -> DataFrame:
    """Remove terms with a high document frequency.

    The collected list is bounded by the mean number of distinct terms per document divided by ``MAX_DOC_FREQUENCY``.
    """
    doc_counts = (
        docs.select(F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    stop_words = [
        row.term
        for row in doc_counts.filter(
            F.col("count") > max(MAX_DOC_FREQUENCY * n_docs, 2)
        ).collect()
    ]
    return docs.withColumn(
        "terms", F.filter("terms", lambda term: ~term.isin(stop_words))
    )


def _feature_names(docs: DataFrame, hashing_tf: HashingTF) -> dict[int, str]:
    """Map each used feature index to the most frequent term that hashes to it."""
    term_counts = docs.select(F.explode("terms").alias("term")).groupBy("term").count()
    hashed = hashing_tf.transform(term_counts.withColumn("terms", F.array("term")))
    indexed = hashed.select(
        F.unwrap_udt("features")["indices"][0].alias("feature"), "term", "count"
    )
    return dict(
        first_per_key(indexed, ["feature"], [-F.col("count"), "term"])
        .drop("count")
        .collect()
    )


def _pool_texts(docs: DataFrame, n_docs: int, scratch: ScratchSpace) -> DataFrame:
    """Pool ``terms`` within each community, in a fixed order because LDA initialization depends on row position."""
    pool_counts = docs.groupBy("community").agg(
        F.ceil(F.count("*") / TEXTS_PER_POOL).alias("n_pools")
    )
    joined = lookup(docs, pool_counts, ["community"], spread_by=["id"])
    pools = joined.groupBy(
        F.xxhash64("community", F.pmod(F.xxhash64("id"), "n_pools")).alias("pool")
    )
    pooled = scratch.save(pools.agg(F.flatten(F.collect_list("terms")).alias("terms")))
    return pooled.repartition(
        math.ceil(n_docs / _TEXTS_PER_TASK), "pool"
    ).sortWithinPartitions("pool")


def _fit_best_model(estimators: list[LDA], pools: DataFrame) -> LDAModel:
    """Return the fitted model with the highest log-likelihood.

    A single fit can get stuck in a local optimum that merges two themes into one topic.
    """

    def fit_and_score(estimator: LDA) -> tuple[float, LDAModel]:
        model = estimator.fit(pools)
        return log_likelihood(model, pools), model

    results = run_concurrently(
        pools.sparkSession, {lda.uid: partial(fit_and_score, lda) for lda in estimators}
    )
    return max(results.values(), key=itemgetter(0))[1]


def _build_topic_labels(
    weights: np.ndarray, feature_names: dict[int, str]
) -> list[str]:
    """Label each topic with the terms that are frequent in it and rare in other topics."""
    features = sorted(feature_names)
    topic_probs = weights[features] / weights.sum(axis=0)
    corpus_probs = weights[features].sum(axis=1, keepdims=True) / weights.sum()
    top_indices = np.argsort(
        -np.round(topic_probs * np.log(topic_probs / corpus_probs), 12),
        axis=0,
        kind="stable",
    )[:_TERMS_PER_LABEL]
    return [
        " ".join(feature_names[features[i]] for i in indices)
        for indices in top_indices.T
    ]


def submission_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit topics to submission titles and text, and compute their shares per subreddit and month."""
    return compute_topic_shares(Dataset(spark, data_dir).submissions)
