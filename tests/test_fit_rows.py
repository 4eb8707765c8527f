"""Test training row sampling on a synthetic panel."""

from dataclasses import replace

import pyarrow as pa

from encore.model.boosting import compute_loss_curve
from encore.model.encoding import DesignEncoder
from encore.settings import BoostingParams
from tests.test_model import NUMERIC_FEATURES, generate_synthetic_panel


def test_fit_samples_only_when_max_fit_rows_is_set(spark, monkeypatch):
    df = spark.createDataFrame(
        pa.Table.from_pandas(
            generate_synthetic_panel(customers=400, seasons=[2019], periods=1)
        )
    )
    encoder = DesignEncoder(numbers=NUMERIC_FEATURES)
    stump_params = BoostingParams(max_trees=1, max_depth=1)
    unsampled_curve = compute_loss_curve(df, encoder, stump_params)
    assert (
        compute_loss_curve(df, encoder, replace(stump_params, max_fit_rows=200))
        != unsampled_curve
    )
    monkeypatch.setattr(type(df), "count", lambda _: 100_000_000)
    assert compute_loss_curve(df, encoder, stump_params) == unsampled_curve
