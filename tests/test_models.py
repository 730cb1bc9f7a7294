"""Validate the models against a reference logistic regression (Newton's method) and injected faults."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.rows import assert_rows, read_input_rows
from tidemark.functions.times import DAY_MS
from tidemark.jobs.scoring import (
    compare_leaky_model,
    score_later_labels,
    score_online_entities,
)
from tidemark.models.corruption import flag_anomalies, fit_baseline
from tidemark.plans import estimates
from tidemark.plans.serving import kv_decode
from tidemark.schemas import FEATURE_SCHEMA, HASH_SCHEMA, LABEL_SCHEMA, UPDATE_SCHEMA


def inputs(amount: float, event_type: int) -> list[float]:
    return [1.0, np.log1p(abs(amount)), float(event_type == 3)]


def load_examples(data_dir: str) -> list[dict]:
    """Return the usable labels with their point-in-time (``as_of``) and ``latest`` feature vectors."""
    history = defaultdict(list)
    for row in read_input_rows(data_dir, "feature_history"):
        history[row["entity_id"]].append(
            (row["feature_timestamp"], row["total_amount"], row["event_type"])
        )
    examples = []
    for label in read_input_rows(data_dir, "entity_labels"):
        entity_rows = history[label["entity_id"]]
        as_of_rows = [
            row
            for row in entity_rows
            if label["label_ts"] is not None and row[0] <= label["label_ts"]
        ]
        if as_of_rows and label["label"] in (0, 1):
            examples.append(
                label
                | {
                    "as_of": inputs(*max(as_of_rows)[1:]),
                    "latest": inputs(*max(entity_rows)[1:]),
                }
            )
    return examples


def split(examples: list[dict]) -> tuple[list[dict], list[dict]]:
    cutoff_ms = estimates.TRAINING_ENDS_MS
    return [e for e in examples if e["label_ts"] < cutoff_ms], [
        e for e in examples if e["label_ts"] >= cutoff_ms
    ]


def column(examples: list[dict], name: str) -> np.ndarray:
    return np.array([example[name] for example in examples])


def predict_probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(x @ weights)))


def fit(examples: list[dict], feature_set: str, l2_penalty: float) -> np.ndarray:
    x = column(examples, feature_set)
    y = column(examples, "label")
    weights = np.zeros(3)
    ridge = np.diag([0, 2 * l2_penalty, 2 * l2_penalty])
    for _ in range(30):
        p = predict_probability(x, weights)
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + ridge,
            x.T @ (p - y) / len(y) + ridge @ weights,
        )
    return weights


def mean_log_loss(examples: list[dict], feature_set: str, weights: np.ndarray) -> float:
    p = predict_probability(column(examples, feature_set), weights)
    return -np.log(np.where(column(examples, "label") == 1, p, 1 - p)).mean()


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (
        np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1
    ) / 2


def test_leakage_gap_matches_reference_model(spark, any_dir):
    train, holdout = split(load_examples(any_dir))
    expected = {}
    for feature_set in ("as_of", "latest"):
        weights = fit(train, feature_set, 0.005)
        losses = mean_log_loss(holdout, feature_set, weights), mean_log_loss(
            holdout, "as_of", weights
        )
        expected[feature_set] = pytest.approx(
            [len(train), len(holdout), *losses], abs=1e-6
        )
    assert {
        feature_set: metrics
        for feature_set, *metrics in estimates.leakage_model_gap(
            spark, any_dir
        ).collect()
    } == expected


def test_online_scores_match_reference_model(spark, any_dir):
    weights = fit(load_examples(any_dir), "as_of", 0.005)
    online_rows = kv_decode(spark, any_dir).collect()
    expected = {
        row.entity_id: predict_probability(
            np.array(inputs(row.total_amount, row.event_type)), weights
        )
        for row in online_rows
    }
    assert dict(
        estimates.online_model_scoring(spark, any_dir).collect()
    ) == pytest.approx(expected, abs=1e-6)


def test_holdout_auc_is_comparable_to_unregularized_baseline(spark, any_dir):
    train, holdout = split(load_examples(any_dir))
    rows = estimates.label_model_scores(spark, any_dir).collect()
    keys = [(example["entity_id"], example["label_ts"]) for example in holdout]
    assert sorted(row[:2] for row in rows) == sorted(set(keys))

    scores = {row[:2]: row.score for row in rows}
    labels = column(holdout, "label")
    baseline_scores = predict_probability(
        column(holdout, "as_of"), fit(train, "as_of", 0)
    )
    assert (
        area_under_roc(np.array([scores[key] for key in keys]), labels)
        >= area_under_roc(baseline_scores, labels) - 0.02
    )


def test_scores_ignore_holdout_labels_and_future_features(table, tmp_path):
    history = [("low", 1.0, 1, 0), ("high", 500.0, 3, 0)]
    train_labels = (
        [("low", 5, 0)] * 3 + [("low", 5, 1), ("high", 5, 0)] + [("high", 5, 1)] * 3
    )
    for label, future_rows in ((0, []), (1, [("low", 900.0, 3, 21)])):
        labels_df = table(LABEL_SCHEMA, [*train_labels, ("low", 20, label)])
        model_path = str(tmp_path / str(label))
        scored_df = score_later_labels(
            labels_df, table(FEATURE_SCHEMA, history + future_rows), 10, model_path
        )
        assert scored_df.first().score == pytest.approx(0.25, abs=1e-4)
        assert LogisticRegressionModel.load(model_path).numFeatures == 2


def test_single_class_labels_produce_no_model(table, tmp_path):
    labels_df = table(LABEL_SCHEMA, [("a", 5, 1), ("a", 20, 1)])
    history_df = table(FEATURE_SCHEMA, [("a", 1.0, 1, 0)])
    hashes_df = table(HASH_SCHEMA, [("features:a", {})])
    assert_rows(
        score_online_entities(
            labels_df, history_df, hashes_df, str(tmp_path / "model")
        ),
        [("a", None)],
    )
    assert_rows(
        compare_leaky_model(labels_df, history_df, 10),
        [(feature_set, 1, 1, None, None) for feature_set in ("as_of", "latest")],
    )


def test_flags_injected_corruption_and_passes_valid_rows(table):
    rng, now_ms = random.Random(11), 1_743_206_400_000
    log_means = {f"e{i}": rng.gauss(3, 1.5) for i in range(100)}

    def make_row(entity):
        return (
            entity,
            rng.lognormvariate(log_means[entity], 0.4),
            rng.randint(1, 3),
            now_ms - rng.randrange(DAY_MS),
        )

    # Synthetic faults, keyed by the expected finding.
    faults = {
        None: lambda entity, amount, event_type, ts: (entity, amount, event_type, ts),
        "amount_too_large": lambda entity, amount, event_type, ts: (
            entity,
            amount * 100,
            event_type,
            ts,
        ),
        "amount_too_small": lambda entity, amount, event_type, ts: (
            entity,
            amount / 100,
            event_type,
            ts,
        ),
        "unusual_event_type": lambda entity, amount, event_type, ts: (
            entity,
            amount,
            99,
            ts,
        ),
        "time_in_seconds": lambda entity, amount, event_type, ts: (
            entity,
            amount,
            event_type,
            ts // 1000,
        ),
        "clock_behind": lambda entity, amount, event_type, ts: (
            entity,
            amount,
            event_type,
            -5,
        ),
        "clock_ahead": lambda entity, amount, event_type, ts: (
            entity,
            amount,
            event_type,
            ts + 400 * DAY_MS,
        ),
    }
    cases = [
        (name, inject_fault(*make_row(entity)))
        for name, inject_fault in faults.items()
        for entity in log_means
    ]
    updates_df = table(
        UPDATE_SCHEMA,
        [(write_seq, *values, now_ms) for write_seq, (_, values) in enumerate(cases)],
    )
    baseline = fit_baseline(
        table(
            FEATURE_SCHEMA,
            [make_row(entity) for entity in log_means for _ in range(20)],
        )
    )

    findings = (
        flag_anomalies(updates_df, baseline).select("write_seq", "finding").collect()
    )
    correct_counts = Counter(
        finding for write_seq, finding in findings if finding == cases[write_seq][0]
    )
    assert all(correct_counts[name] >= 98 for name in faults), correct_counts


def test_corruption_detector_returns_one_row_per_update(spark, any_dir):
    result_df = estimates.feature_corruption_detector(spark, any_dir).select(
        "write_seq"
    )
    assert_rows(
        result_df,
        [(row["write_seq"],) for row in read_input_rows(any_dir, "feature_updates")],
    )
