"""Test the Spark job count of a fit and that its optimizations do not change the trees. Uses synthetic panels."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from encore.columns import IDENTITY, LABEL
from encore.model.boosting import fit_model
from encore.model.encoding import DesignEncoder
from encore.model.renewal_model import RenewalModel
from encore.settings import BoostingParams
from encore.sources.scratch import materialize
from tests.test_model import NUMERIC_FEATURES, FAST_BOOSTING, generate_synthetic_panel

WEEKLY_FEATURES = ("count_of_scans", "cumulative_count_of_scans")


@pytest.fixture(scope="module")
def panel(spark):
    panel_pdf = generate_synthetic_panel(customers=300, seasons=[2019, 2020])
    panel_pdf["count_of_scans"] = np.random.default_rng(1).poisson(
        0.2 + 0.6 * panel_pdf[LABEL]
    )
    panel_pdf["cumulative_count_of_scans"] = panel_pdf.groupby(
        IDENTITY
    ).count_of_scans.cumsum()
    return materialize(
        spark.createDataFrame(pa.Table.from_pandas(panel_pdf)), "planted"
    )


def test_early_stopping_trains_no_extra_trees(spark, panel):
    sc = spark.sparkContext
    encoder = DesignEncoder.learn(panel, NUMERIC_FEATURES, ["gender"])
    sc.setLocalProperty("spark.jobGroup.id", "impatient")
    try:
        model = fit_model(panel, encoder, BoostingParams(patience=2, learning_rate=0.9))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(sc.statusTracker().getJobIdsForGroup("impatient"))
        < 20 + 5 * (model.trees.getNumTrees + 2)
    )


def test_fit_with_static_and_weekly_features_matches_gbt_classifier(panel):
    encoder = DesignEncoder.learn(
        panel, (*NUMERIC_FEATURES, *WEEKLY_FEATURES), ["gender"]
    )
    model = fit_model(
        panel,
        encoder,
        replace(FAST_BOOSTING, max_trees=4, max_bins=31, validation_share=0),
    )

    positive_rate = panel.agg(F.avg(LABEL)).first()[0]
    weighted_df = panel.withColumn(
        "weight",
        F.when(F.col(LABEL) == 1, 0.5 / positive_rate).otherwise(
            0.5 / (1 - positive_rate)
        ),
    )
    gbt_params = {
        "maxIter": 4,
        "stepSize": 0.3,
        "maxDepth": 3,
        "maxBins": 31,
        "minInstancesPerNode": 20,
    }
    gbt_model = GBTClassifier(labelCol=LABEL, weightCol="weight", **gbt_params).fit(
        encoder.transform(weighted_df)
    )
    predictions_pdf = model.predict(
        RenewalModel(encoder, gbt_model).predict(panel), "fitted"
    ).toPandas()
    np.testing.assert_allclose(predictions_pdf.fitted, predictions_pdf.probability)
