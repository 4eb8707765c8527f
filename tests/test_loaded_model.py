"""Test a model loaded from disk on a synthetic panel."""

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel

from encore.model.boosting import fit_model
from encore.model.encoding import DesignEncoder
from encore.model.renewal_model import RenewalModel
from encore.settings import BoostingParams
from tests.compare import collect_sorted
from tests.test_model import NUMERIC_FEATURES, generate_synthetic_panel


def test_loaded_model_predicts_without_being_saved_again(spark, workspace, monkeypatch):
    df = spark.createDataFrame(
        pa.Table.from_pandas(
            generate_synthetic_panel(customers=100, seasons=[2019], periods=2)
        )
    )
    model = fit_model(
        df,
        DesignEncoder(numbers=NUMERIC_FEATURES),
        BoostingParams(max_trees=2, max_depth=2, validation_share=0),
    )
    model.save(workspace.model("Broadway", "HALL"))
    monkeypatch.setattr(GBTClassificationModel, "save", None)
    assert collect_sorted(
        RenewalModel.load(workspace.model("Broadway", "HALL")).predict(df)
    ) == collect_sorted(model.predict(df))
