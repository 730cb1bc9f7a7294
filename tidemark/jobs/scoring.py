"""Train, apply and evaluate the label classifier on point-in-time features."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.models.classifier import (
    REG_PARAM,
    log_loss,
    predict_probability,
    train_classifier,
)
from tidemark.operators.lookups import decode_store
from tidemark.operators.training import build_training_rows, with_asof_and_latest
from tidemark.schemas import ENTITY_KEY_COLUMNS, FEATURE_VALUE_COLUMNS
from tidemark.sources.scratch import materialize

# Minimal regularization to keep the coefficients finite when the classes are linearly separable.
_WEAK_REG_PARAM = 1e-6


def score_later_labels(
    labels: DataFrame, history: DataFrame, split_ms: int, model_path: str
) -> DataFrame:
    """Train on labels before ``split_ms`` and score each entity and timestamp in the remaining labels.

    If the training split is missing a class, no model is trained and every score defaults to 0.5.
    """
    examples = materialize(_build_examples(labels, history), "examples")
    is_train = F.col("label_ts") < split_ms
    model = _train_and_save(examples.filter(is_train), model_path, _WEAK_REG_PARAM)
    score = F.coalesce(predict_probability(model, _features()), F.lit(0.5))
    return (
        examples.filter(~is_train)
        .groupBy(*ENTITY_KEY_COLUMNS, "label_ts")
        .agg(F.max(score).alias("score"))
    )


def score_online_entities(
    labels: DataFrame, history: DataFrame, hashes: DataFrame, model_path: str
) -> DataFrame:
    """Train on all labels and score each entity with a readable online hash. Scores are null if a class is missing."""
    model = _train_and_save(_build_examples(labels, history), model_path, REG_PARAM)
    online_features = decode_store(hashes).filter(~F.col("unreadable"))
    return online_features.select(
        *ENTITY_KEY_COLUMNS, predict_probability(model, _features()).alias("score")
    )


def compare_leaky_model(
    labels: DataFrame, history: DataFrame, split_ms: int
) -> DataFrame:
    """Measure leakage by comparing models trained on point-in-time and latest features over a time-based split.

    ``offline_loss`` evaluates a model on the feature set it was trained on, as offline validation would.
    ``production_loss`` evaluates it on point-in-time features, the only ones available at prediction time.
    """
    matched = with_asof_and_latest(_filter_valid_labels(labels), history).filter(
        F.col("as_of").isNotNull()
    )
    examples = materialize(matched.drop(*ENTITY_KEY_COLUMNS), "examples")
    is_train = F.col("label_ts") < split_ms

    def train_and_evaluate(train_column: str) -> Column:
        model = train_classifier(examples.filter(is_train), F.col(train_column))
        losses = [
            F.avg(
                F.when(~is_train, log_loss(model, F.col(eval_column), F.col("label")))
            ).alias(name)
            for name, eval_column in (
                ("offline_loss", train_column),
                ("production_loss", "as_of"),
            )
        ]
        row_counts = [
            F.count_if(is_train).alias("train_rows"),
            F.count_if(~is_train).alias("test_rows"),
        ]
        return F.struct(F.lit(train_column).alias("trained_on"), *row_counts, *losses)

    return examples.agg(
        F.array(train_and_evaluate("as_of"), train_and_evaluate("latest")).alias(
            "outcomes"
        )
    ).select(F.inline("outcomes"))


def _train_and_save(
    examples: DataFrame, path: str, reg_param: float
) -> LogisticRegressionModel | None:
    """Train, save and reload the model, so that scoring uses the persisted version."""
    model = train_classifier(examples, _features(), reg_param)
    if model is None:
        return None
    model.save(path)
    return LogisticRegressionModel.load(path)


def _build_examples(labels: DataFrame, history: DataFrame) -> DataFrame:
    return build_training_rows(_filter_valid_labels(labels), history).filter(
        F.col("feature_timestamp").isNotNull()
    )


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(F.col("label").isin(0, 1))


def _features() -> Column:
    return F.struct(*FEATURE_VALUE_COLUMNS)
