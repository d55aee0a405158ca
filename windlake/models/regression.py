"""Fit MLlib regression models and return them as column expressions.

Unlike a model's `transform`, a column expression is evaluated within whole-stage codegen.
"""

import logging
from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

logger = logging.getLogger(__name__)

# A small ridge penalty keeps the fit stable on short histories and collinear features.
_RIDGE_PENALTY = 0.01


def fit_linear(training: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a linear regression without an intercept and return its prediction of `label`.

    The prediction is 0 if the training set is empty or the label is constant.
    """
    examples = _to_labeled_vectors(training, features, label)
    if _get_constant_label(examples, if_empty=0.0) is not None:
        return lit(0.0)
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, fitIntercept=False
    ).fit(examples)
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic(training: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return the probability that the boolean `label` is true.

    The probability is 0.5 if the training set is empty.
    """
    examples = _to_labeled_vectors(training, features, label)
    constant_label = _get_constant_label(examples, if_empty=0.5)
    if constant_label is not None:
        return lit(constant_label)
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(examples)
    if model.summary.totalIterations >= model.getMaxIter():
        logger.warning(
            "The regression did not converge in %d iterations", model.getMaxIter()
        )
    return 1 / (
        1 + exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def _to_labeled_vectors(
    training: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    return training.select(
        array_to_vector(array(*features)).alias("features"),
        col(label).cast("double").alias("label"),
    )


def _get_constant_label(examples: DataFrame, if_empty: float) -> float | None:
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return if_empty
    return min_label if min_label == max_label else None


def _linear_predictor(
    features: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(float(intercept)))
