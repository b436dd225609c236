"""Predict whether a submission will generate discussion, using logistic regression."""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.functions.forum import community
from threadmill.functions.times import (
    DAY,
    to_plausible_seconds,
    is_plausible_time,
    utc_day,
)
from threadmill.models.holdout import is_held_out
from threadmill.sources.dataset import Dataset
from threadmill.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

MIN_DISCUSSION_COMMENTS = 5

# The variance of the Gaussian prior on each coefficient, which keeps rare authors and domains near 0.
_PRIOR_VARIANCE = 0.2
# Each categorical feature is hashed into its own fixed index range, regardless of table size.
HASH_RANGES = {"community": 1 << 18, "poster": 1 << 19, "site": 1 << 18}
# Lengths are normalized by this value, since features near 0 speed up convergence.
_TYPICAL_LENGTH = 40


def _categorical_features() -> dict[str, Column]:
    """Return a submission's categorical features: community, author and link domain."""
    return {
        "community": community(),
        "poster": F.col("author"),
        "site": F.lower("domain"),
    }


def _numeric_features() -> dict[str, Column]:
    """Return the numeric features available at posting time, with nulls replaced by 0."""
    time_of_day = to_plausible_seconds() * (2 * math.pi / DAY)
    features = {
        "is_text_post": F.col("is_self"),
        "asks_question": F.col("title").contains("?"),
        "title_length": F.log10((F.length("title") + 1) / _TYPICAL_LENGTH),
        "text_length": F.log10((F.length("selftext") + 1) / _TYPICAL_LENGTH),
        "daytime_sin": F.sin(time_of_day),
        "daytime_cos": F.cos(time_of_day),
        **{
            f"weekday_{day}": F.when(is_plausible_time(), F.weekday(utc_day()) == day)
            for day in range(7)
        },
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }


def _feature_vector() -> Column:
    """Build a vector of the numeric features followed by a hashed one-hot encoding of each non-null category.

    The sparse vector is built manually because VectorAssembler would add schema metadata for a million features.
    """
    values = list(_numeric_features().values())
    indices = [F.lit(index) for index in range(len(values))]
    size = len(values)
    for feature_name, column in _categorical_features().items():
        indices.append(size + F.pmod(F.hash(column), F.lit(HASH_RANGES[feature_name])))
        values.append(column.isNotNull().cast("double"))
        size += HASH_RANGES[feature_name]
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": F.array(*indices),
        "values": F.array(*values),
    }
    sparse_struct = F.struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    return F.from_json(
        F.to_json(F.struct(sparse_struct)), StructType().add("vector", VectorUDT())
    )["vector"]


def predict_discussion_probability(
    train_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Train on submissions with a ``discussed`` label and add a ``probability`` column to the candidates."""
    n_rows, n_discussed = train_df.agg(F.count("*"), F.count_if("discussed")).first()
    if n_discussed in (0, n_rows):
        return candidates_df.withColumn(
            "probability", F.lit((n_discussed + 1) / (n_rows + 2))
        )

    features = {"features": _feature_vector()}
    estimator = LogisticRegression(
        regParam=1 / (_PRIOR_VARIANCE * n_rows),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = estimator.fit(
        train_df.withColumns(features | {"label": F.col("discussed").cast("double")})
    )
    _drop_training_summary(model, train_df.sparkSession)
    # Round away floating-point noise, which depends on the order in which gradients were summed.
    probability = F.round(vector_to_array("probability")[1], 6).alias("probability")
    return model.transform(candidates_df.withColumns(features)).select(
        *candidates_df.columns, probability
    )


def _drop_training_summary(model: LogisticRegressionModel, spark: SparkSession) -> None:
    # The summary would serialize the session into tasks, which fails in Spark 4.1 once it has observed metrics.
    model._java_obj.setSummary(spark.sparkContext._jvm.scala.Option.empty())


def predict_held_out(submissions_df: DataFrame) -> DataFrame:
    """Learn from most submissions and predict for the rest. The area under the ROC curve is logged."""
    valid_df = submissions_df.filter("num_comments IS NOT NULL")
    labelled_df = valid_df.withColumn(
        "discussed", F.col("num_comments") >= MIN_DISCUSSION_COMMENTS
    )
    scored_df = predict_discussion_probability(
        labelled_df.filter(~is_held_out()), labelled_df.filter(is_held_out())
    )
    predictions_df, counts = materialize_with_metrics(
        scored_df.select("id", "discussed", "probability"),
        rows=F.count("*"),
        discussed=F.count_if("discussed"),
    )
    if 0 < counts["discussed"] < counts["rows"]:
        eval_df = predictions_df.selectExpr(
            "probability AS rawPrediction", "double(discussed) AS label"
        )
        log.info(
            "the held-out area under the ROC curve is %.3f",
            BinaryClassificationEvaluator().evaluate(eval_df),
        )
    else:
        log.info(
            "the %d held-out rows do not have both outcomes, so they have no ROC curve",
            counts["rows"],
        )
    return predictions_df


def predict_discussion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each held-out submission gets at least five comments, using features known at posting time."""
    return predict_held_out(Dataset(spark, data_dir).submissions)
