"""Tests for how rows are passed to binning tasks, using synthetic panel data."""

import numpy as np
import pyarrow as pa

from encore.model.binning import Feature, compute_binned_runs
from encore.model.boosting import compute_loss_curve
from encore.model.encoding import DesignEncoder
from encore.settings import BoostingParams
from tests.compare import capture_arrow_input_columns
from tests.test_model import NUMERIC_FEATURES, generate_synthetic_panel


def test_feature_groups_are_binned_once_per_run_of_equal_source_values():
    source_values = np.array([[1.0, 2], [1, 3], [1, 3], [9, 3]])
    feature_groups = [
        [Feature(0, 0, None, np.array([1.0, 5.0]))],
        [Feature(1, 1, 3, np.array([0.5]))],
    ]
    runs = [
        (bins.ravel().tolist(), lengths.tolist())
        for bins, lengths in compute_binned_runs(source_values, feature_groups)
    ]
    assert runs == [([0, 2], [3, 1]), ([0, 1], [1, 3])]


def test_training_sends_all_features_to_python_in_one_column(spark, monkeypatch):
    panel_df = spark.createDataFrame(
        pa.Table.from_pandas(
            generate_synthetic_panel(customers=100, seasons=[2019], periods=2)
        )
    )
    input_columns = capture_arrow_input_columns(spark, monkeypatch)
    compute_loss_curve(
        panel_df,
        DesignEncoder(numbers=NUMERIC_FEATURES),
        BoostingParams(max_trees=1, max_depth=1),
    )
    assert input_columns == [["sources", "kind"]]
