"""Tests for how training rows are cached between tree levels, using synthetic panel data."""

import pyarrow as pa
from pyspark import RDD

from encore.model.boosting import fit_model
from encore.model.encoding import DesignEncoder
from encore.settings import BoostingParams
from tests.test_model import NUMERIC_FEATURES, generate_synthetic_panel


def test_blocks_are_cached_deserialized_and_can_spill_to_disk(spark, monkeypatch):
    storage_levels, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: storage_levels.append(level) or original_persist(rdd, level),
    )
    panel_df = spark.createDataFrame(
        pa.Table.from_pandas(
            generate_synthetic_panel(customers=100, seasons=[2019], periods=2)
        )
    )
    fit_model(
        panel_df,
        DesignEncoder(numbers=NUMERIC_FEATURES),
        BoostingParams(max_trees=2, max_depth=1),
    )
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )
