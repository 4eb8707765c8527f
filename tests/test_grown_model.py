"""Test a newly fitted model on a synthetic panel."""

import pyarrow as pa

from encore.model.boosting import fit_model
from encore.model.encoding import DesignEncoder
from encore.model.renewal_model import RenewalModel
from encore.settings import BoostingParams
from tests.compare import collect_sorted
from tests.test_model import NUMERIC_FEATURES, generate_synthetic_panel


def test_fitted_model_matches_spark_ml_without_building_a_spark_model(
    spark, monkeypatch
):
    df = spark.createDataFrame(
        pa.Table.from_pandas(
            generate_synthetic_panel(customers=200, seasons=[2019], periods=2)
        )
    )
    with monkeypatch.context() as patch:
        patch.delattr("encore.model.boosting.as_model")
        model = fit_model(
            df,
            DesignEncoder(numbers=NUMERIC_FEATURES),
            BoostingParams(max_trees=3, max_depth=2, validation_share=0),
        )
        actual = collect_sorted(model.predict(df))
    assert actual == collect_sorted(
        RenewalModel(model.encoder, model.trees).predict(df)
    )
