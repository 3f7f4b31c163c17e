"""Training, scoring and evaluation of linear models on a ``features`` array column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    when,
)

_PRIOR_WEIGHT = 0.001


def assign_split(is_labelled: Column, digest: Column, unlabelled_split: str) -> Column:
    """Split labelled rows 75/25 into train/test by hex digest; others get ``unlabelled_split``."""
    split = when(digest.rlike("^[0-3]"), "test").otherwise("train")
    return when(is_labelled, split).otherwise(unlabelled_split)


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble the ``features`` array in the given order, replacing nulls with 0."""
    values = (coalesce(value.cast("double"), lit(0.0)) for value in features.values())
    return array(*values).alias("features")


def log_odds(successes: Column, trials: Column) -> Column:
    """Return Laplace-smoothed log odds, which shrink towards 0 when there are few trials."""
    return log((successes + 1) / (trials - successes + 1))


def fit_classifier(
    examples: DataFrame, label: Column, num_features: int
) -> LogisticRegressionModel:
    """Fit a logistic regression model to predict a boolean ``label``."""
    estimator = LogisticRegression(
        regParam=0.01, tol=1e-4, weightCol="weight", family="binomial"
    )
    return estimator.fit(_add_prior_rows(examples, label, num_features, [0.0, 1.0]))


def fit_regression(
    examples: DataFrame, label: Column, num_features: int
) -> LinearRegressionModel:
    """Fit a ridge regression model to predict ``label``."""
    estimator = LinearRegression(regParam=0.001, weightCol="weight", solver="normal")
    return estimator.fit(_add_prior_rows(examples, label, num_features, [-1.0, 1.0]))


def prediction(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the linear predictor as a native expression, which Spark compiles with the query."""
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def probability(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability of the positive class."""
    return 1 / (1 + exp(-prediction(model)))


def area_under_roc(df: DataFrame, score: str, label: str) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    predictions = df.select(score, col(label).cast("double").alias("label"))
    if predictions.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=score).evaluate(predictions)


def _add_prior_rows(
    examples: DataFrame, label: Column, num_features: int, prior_labels: list[float]
) -> DataFrame:
    """Add two rows of negligible weight so fitting succeeds on single-class or empty input."""
    prior_df = examples.sparkSession.range(0, 1, numPartitions=1).select(
        array_repeat(lit(0.0), num_features),
        explode(lit(prior_labels)),
        lit(_PRIOR_WEIGHT),
    )
    weighted_df = examples.select("features", label.cast("double"), lit(1.0))
    training_df = weighted_df.union(prior_df).toDF("features", "label", "weight")
    return training_df.withColumn("features", array_to_vector(col("features")))
