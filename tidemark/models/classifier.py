"""A logistic regression that predicts an entity's label from its features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.scratch import materialize

# L2 regularization strength: the objective is the mean log loss plus this times the sum of squared coefficients.
REG_PARAM = 0.005
_INDICATOR_EVENT_TYPE = 3


def build_model_inputs(features: Column) -> list[Column]:
    """Build the model inputs from a feature struct. Shared by training and scoring to prevent training-serving skew."""
    return [
        F.log1p(F.abs(features.total_amount)),
        (features.event_type == _INDICATOR_EVENT_TYPE).cast("double"),
    ]


def train_classifier(
    examples: DataFrame, features: Column, reg_param: float = REG_PARAM
) -> LogisticRegressionModel | None:
    """Fit the model to rows whose ``label`` is 0 or 1. Return None if either class is missing."""
    # Collapse duplicate examples into one weighted row, since the solver scans its input on every iteration.
    weighted_examples = materialize(
        examples.groupBy(
            "label", F.array(*build_model_inputs(features)).alias("inputs")
        ).agg(F.count("*").alias("weight")),
        "examples",
    )
    if tuple(weighted_examples.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        return None
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=2 * reg_param,
        standardization=False,
        tol=1e-12,
        maxIter=200,
    )
    return estimator.fit(
        weighted_examples.withColumn("features", array_to_vector("inputs"))
    )


def predict_probability(
    model: LogisticRegressionModel | None, features: Column
) -> Column:
    """Return the probability of label 1, or null if ``model`` is None."""
    return 1 / (1 + F.exp(-_log_odds(model, features)))


def log_loss(
    model: LogisticRegressionModel | None, features: Column, label: Column
) -> Column:
    """Return the per-example log loss (natural logarithm), or null if ``model`` is None."""
    negated_margin = (1 - 2 * label) * _log_odds(model, features)
    return F.log1p(F.exp(-F.abs(negated_margin))) + F.greatest(
        negated_margin, F.lit(0.0)
    )


def _log_odds(model: LogisticRegressionModel | None, features: Column) -> Column:
    if model is None:
        return F.lit(None).cast("double")
    terms = (
        float(weight) * value
        for weight, value in zip(
            model.coefficients.toArray(), build_model_inputs(features)
        )
    )
    return sum(terms, F.lit(model.intercept))
