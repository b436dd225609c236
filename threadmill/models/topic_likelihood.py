"""Estimate a topic model's corpus log-likelihood using the variational bound of Hoffman, Blei and Bach (2010)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.clustering import LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# For x >= _SERIES_START, this asymptotic series in 1 / x^2 approximates digamma to 13 decimal places.
_SERIES_START = 10
_SERIES_COEFFICIENTS = [1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12, 0]


def log_likelihood(model: LDAModel, documents_df: DataFrame) -> float:
    """Compute an online LDA model's log-likelihood bound over sparse ``features``; empty documents contribute 0.

    Equivalent to ``model.logLikelihood``, which exponentiates the entire topic matrix for every row. Here the
    cost of a row depends only on its own terms. Topic distributions come from ``model.transform``, which runs
    the same inference from a different random initialization, so the results agree up to convergence error.
    """
    topics = model.topicsMatrix().toArray().T
    prior = model.estimatedDocConcentration().toArray()
    term_prior = (
        model.getTopicConcentration()
        if model.isDefined("topicConcentration")
        else 1 / len(topics)
    )
    term_counts = F.unwrap_udt(model.getFeaturesCol())
    inferred_df = model.transform(documents_df).select(
        term_counts["indices"].alias("features"),
        term_counts["values"].alias("counts"),
        vector_to_array(model.getTopicDistributionCol()).alias("mixture"),
    )
    broadcast_log_topics = documents_df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(_dirichlet_expectation(topics).T)
    )
    bounds_df = inferred_df.mapInArrow(
        partial(_row_likelihood_bounds, prior=prior, by_feature=broadcast_log_topics),
        "bound double",
    )
    (total,) = bounds_df.agg(F.sum("bound")).first()
    broadcast_log_topics.destroy()
    return float(
        (total or 0)
        - _kl_divergence(topics, np.full(topics.shape[1], term_prior)).sum()
    )


def _row_likelihood_bounds(
    batches: Iterable[pa.RecordBatch], prior: np.ndarray, by_feature: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the variational bound of each non-empty document.

    Topic distributions are normalized to sum to 1, so the posterior parameters are recovered by multiplying
    by their original total: the sum of the prior plus the document's token count.
    """
    for batch in batches:
        non_empty = batch.filter(pc.greater(pc.list_value_length(batch["counts"]), 0))
        features, counts = (
            non_empty[name].to_numpy(zero_copy_only=False)
            for name in ("features", "counts")
        )
        posterior_sums = prior.sum() + np.array(
            [doc_counts.sum() for doc_counts in counts]
        )
        posteriors = (
            non_empty["mixture"].flatten().to_numpy().reshape(-1, len(prior))
            * posterior_sums[:, None]
        )
        term_log_likelihoods = [
            term_counts
            @ np.logaddexp.reduce(by_feature.value[term_ids] + log_mixture, axis=1)
            for term_ids, term_counts, log_mixture in zip(
                features, counts, _dirichlet_expectation(posteriors)
            )
        ]
        yield pa.record_batch(
            {
                "bound": np.array(term_log_likelihoods)
                - _kl_divergence(posteriors, prior)
            }
        )


def _kl_divergence(posteriors: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return the Kullback-Leibler divergence of each row's Dirichlet distribution from the prior."""
    return (
        ((posteriors - prior) * _dirichlet_expectation(posteriors)).sum(axis=1)
        + _log_beta(prior)
        - _log_beta(posteriors)
    )


def _dirichlet_expectation(posteriors: np.ndarray) -> np.ndarray:
    """Return the expected log of each component under its row's Dirichlet distribution."""
    return _digamma(posteriors) - _digamma(posteriors.sum(axis=1, keepdims=True))


def _log_beta(values: np.ndarray) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(values).sum(axis=-1) - log_gamma(values.sum(axis=-1))


def _digamma(values: np.ndarray) -> np.ndarray:
    shifted = values + _SERIES_START
    shifted_digamma = (
        np.log(shifted)
        - 0.5 / shifted
        - np.polyval(_SERIES_COEFFICIENTS, 1 / np.square(shifted))
    )
    return shifted_digamma - sum(1 / (values + step) for step in range(_SERIES_START))
