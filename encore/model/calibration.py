"""Calibrate a class-weighted model's probabilities to observed renewal rates."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import LABEL


def with_calibrated_probability(
    df: DataFrame, holdout_df: DataFrame, probability_col: str = "model_probability"
) -> DataFrame:
    """Add ``calibrated_probability`` using an isotonic regression on ``probability_col``, fitted to ``holdout_df``.

    ``holdout_df`` contains the same model's probabilities for labelled rows it was not trained on. The calibration
    curve is linearly interpolated between those probabilities and constant outside their range.
    """
    rates = holdout_df.groupBy(probability_col).agg(
        F.avg(LABEL).alias("rate"), F.count("*").alias("rows")
    )
    regression = IsotonicRegression(
        featuresCol=probability_col,
        labelCol="rate",
        weightCol="rows",
        predictionCol="calibrated_probability",
    )
    return regression.fit(rates).transform(df)
