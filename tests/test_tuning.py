"""Tests for reuse of binned data across tuning trials, using a synthetic panel."""

from dataclasses import replace

import pyarrow as pa
import pytest

from encore.model.boosting import model_fitter
from encore.model.encoding import DesignEncoder
from encore.model.holdout import Holdout
from encore.model.tuning import cross_validate
from encore.settings import BoostingParams
from tests.compare import capture_arrow_input_columns, collect_sorted
from tests.test_model import NUMERIC_FEATURES, generate_synthetic_panel

STUMP_BOOSTING = BoostingParams(max_trees=2, max_depth=1)


@pytest.fixture(scope="module")
def holdout(spark):
    synthetic_holdout = Holdout(
        spark.createDataFrame(
            pa.Table.from_pandas(generate_synthetic_panel(customers=100, periods=1))
        ),
        "HALL",
    )
    synthetic_holdout.encoder = DesignEncoder(numbers=NUMERIC_FEATURES)
    return synthetic_holdout


def test_each_fold_is_binned_once_and_trials_are_independent(
    spark, holdout, monkeypatch
):
    arrow_inputs = capture_arrow_input_columns(spark, monkeypatch)
    first_auc, second_auc = collect_sorted(
        cross_validate(
            holdout, [STUMP_BOOSTING, replace(STUMP_BOOSTING, patience=5)], folds=2
        ),
        "cv_auc",
    )
    assert len(arrow_inputs) == 2 and first_auc == second_auc


def test_fitter_rejects_params_that_change_binning(holdout):
    fit = model_fitter(holdout.fit_rows, holdout.encoder, STUMP_BOOSTING)
    with pytest.raises(ValueError, match="other settings"):
        fit(replace(STUMP_BOOSTING, max_bins=7))
