"""Test vectorized tree ensemble traversal against Spark ML predictions on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from encore.columns import LABEL
from encore.model.encoding import DesignEncoder
from encore.model.importance import permutation_importance
from encore.model.renewal_model import RenewalModel
from encore.model.tree_paths import compute_permuted_margins
from encore.sources.scratch import materialize
from tests.compare import physical_plan, total_shuffle_bytes
from tests.test_model import (
    NUMERIC_FEATURES,
    predict_probabilities,
    collect_feature_matrix,
    generate_synthetic_panel,
)

NOISE_FEATURES = [f"noise_{i}" for i in range(40)]
NUM_ROWS = 4000


@pytest.fixture(scope="module")
def rows(spark):
    panel_pdf = generate_synthetic_panel(
        customers=NUM_ROWS // 2, seasons=[2019], periods=2
    )
    panel_pdf[NOISE_FEATURES] = np.random.default_rng(2).random(
        (NUM_ROWS, len(NOISE_FEATURES))
    )
    return materialize(
        spark.createDataFrame(pa.Table.from_pandas(panel_pdf)).coalesce(2), "planted"
    )


@pytest.fixture(scope="module")
def model(rows):
    """Fit a model whose trees each have too many leaves for a single 32-bit mask."""
    encoder = DesignEncoder(
        {"gender": ["F", "M"]}, [*NUMERIC_FEATURES, *NOISE_FEATURES], ["gift"]
    )
    fitted_model = RenewalModel(
        encoder,
        GBTClassifier(labelCol=LABEL, maxIter=2, maxDepth=7).fit(
            encoder.transform(rows)
        ),
    )
    assert all(len(tree.leaves) > 32 for tree in fitted_model.plain_trees())
    return fitted_model


def test_predictions_match_spark_ml_without_per_row_vectors(model, rows):
    predictions_df = model.predict(rows, "chance")
    comparison_df = model.trees.transform(model.encoder.transform(predictions_df))
    actual, expected = (
        comparison_df.select("chance", vector_to_array("probability")[1])
        .toArrow()
        .columns
    )
    np.testing.assert_allclose(actual, expected, atol=1e-14, rtol=0)
    assert "UDF(" not in physical_plan(predictions_df)
    assert model.predict(rows.where("noise < 0")).collect() == []


def test_permuted_margins_match_brute_force_for_deep_trees_across_slices(
    spark, model, rows, monkeypatch
):
    features = collect_feature_matrix(rows, model.encoder)[::80]
    permutations = np.stack(
        [np.random.default_rng(seed).permutation(len(features)) for seed in range(2)]
    )
    permuted_features = np.where(
        np.eye(features.shape[1], dtype=bool),
        features[permutations][:, :, None, :],
        features[None, :, None, :],
    )
    expected = predict_probabilities(spark, model, permuted_features)
    monkeypatch.setattr("encore.model.tree_paths._SLICE_WORDS", 100)
    _, permuted_margins = compute_permuted_margins(
        model.plain_trees(), features, permutations
    )
    np.testing.assert_allclose(1 / (1 + np.exp(-2 * permuted_margins)), expected)


def test_permutation_importance_shuffles_less_than_half_the_input_bytes(
    spark, model, rows
):
    bytes_before = total_shuffle_bytes(spark)
    assert len(permutation_importance(model, rows).collect()) == 5 * len(
        model.encoder.feature_names()
    )
    assert (
        total_shuffle_bytes(spark) - bytes_before
        < NUM_ROWS * len(NOISE_FEATURES) * 8 / 2
    )
