"""Test evaluation metrics against manually computed values."""

import random
from statistics import mean

import pytest

from encore.operators import metrics
from tests.compare import collect_sorted

GROUP_COLUMNS = ["group"]


def create_predictions_df(spark, **groups):
    rows = [
        (group, f"p{i:03}", *sample)
        for group, samples in groups.items()
        for i, sample in enumerate(samples)
    ]
    return spark.createDataFrame(
        rows, "group string, external_link_id string, probability double, target int"
    )


def test_auc_matches_pairwise_concordance(spark):
    rng = random.Random(0)
    samples = [
        (prob, int(rng.random() < prob))
        for prob in (round(rng.random(), 1) for _ in range(200))
    ]
    negative_probs, positive_probs = (
        [prob for prob, target in samples if target == label] for label in (0, 1)
    )
    pair_scores = [
        (positive > negative) + (positive == negative) / 2
        for positive in positive_probs
        for negative in negative_probs
    ]
    metrics_df = metrics.probability_auc(
        create_predictions_df(
            spark, mixed=samples, one_class=[(0.2, 1)], tied=[(0.5, 0), (0.5, 1)]
        ),
        GROUP_COLUMNS,
    )
    assert collect_sorted(metrics_df, "group", "auc", "brier") == [
        (
            "mixed",
            pytest.approx(mean(pair_scores)),
            pytest.approx(mean((prob - target) ** 2 for prob, target in samples)),
        ),
        ("one_class", None, pytest.approx(0.64)),
        ("tied", 0.5, 0.25),
    ]


def test_zero_denominators_return_zero_and_single_class_auc_is_null(spark):
    predictions_df = create_predictions_df(
        spark,
        mixed=[(0.9, 1), (0.6, 0), (0.5, 1), (0.1, 0), (0.2, 0), (0.3, 0)],
        nobody=[(0.5, 0)],
    )
    metrics_df = metrics.classification_metrics(predictions_df, GROUP_COLUMNS)
    assert collect_sorted(metrics_df) == [
        ("mixed", 1, 1, 1, 3, 0.5, 0.5, 4 / 6, 0.625),
        ("nobody", 0, 0, 0, 1, 0, 0, 1, None),
    ]
    unpivoted_df = metrics.unpivot_metrics(metrics_df, GROUP_COLUMNS).filter(
        "group = 'nobody'"
    )
    assert dict(collect_sorted(unpivoted_df, "metric", "value")) == {
        "recall": 0,
        "precision": 0,
        "accuracy": 1,
        "auc": None,
    }


def test_churn_probability_equal_to_threshold_predicts_churn(spark):
    report_df = metrics.threshold_report(
        create_predictions_df(spark, only=[(0.9, 1)]),
        GROUP_COLUMNS,
        percents=[5, 10, 15],
    )
    assert collect_sorted(report_df, "threshold_percent", "tp", "fn") == [
        (5, 0, 1),
        (10, 0, 1),
        (15, 1, 0),
    ]


def test_decile_lift_omits_empty_deciles_and_breaks_ties_by_id(spark):
    lift_df = metrics.decile_lift(
        create_predictions_df(
            spark, few=[(0.1, 0), (0.1, 1), (0.9, 0), (0.95, 1)], loyal=[(0.5, 1)]
        ),
        GROUP_COLUMNS,
    )
    assert collect_sorted(lift_df, "group", "decile", "lift", "cumulative_capture") == [
        ("few", 1, 2, 0.5),
        ("few", 3, 0, 0.5),
        ("few", 6, 2, 1),
        ("few", 8, 0, 1),
        ("loyal", 1, None, None),
    ]
