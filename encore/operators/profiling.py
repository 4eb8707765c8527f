"""Profile model inputs to detect constant, missing or drifting features before they reach a model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import CATEGORY_INPUTS, FEATURE_SET, LABEL, NUMERIC_INPUTS, TENANT
from encore.functions.values import all_not_null
from encore.operators.cohorts import SCORE, TRAIN
from encore.operators.joins import Dimension
from encore.operators.moments import partial_moments
from encore.operators.ranking import with_running_totals
from encore.sources.scratch import materialize


def numeric_inputs() -> Column:
    """Return all numeric features as one array column, ordered by name."""
    return F.array(*NUMERIC_INPUTS).alias("numeric_inputs")


def _explode_numeric_inputs(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.select(
        *id_cols, F.posexplode(numeric_inputs()).alias("position", "value")
    )


def _feature_name_at(position_col: str) -> Column:
    return F.get(F.lit(list(NUMERIC_INPUTS)), position_col).alias("feature")


def feature_statistics(feature_sets: DataFrame) -> DataFrame:
    """Compute each numeric feature's missing count, moments, range and class means, per tenant and feature set."""
    keys = [TENANT, FEATURE_SET, "position"]
    count = F.col("n_values")
    is_renewed = F.col(LABEL) == 1
    moments = partial_moments(
        feature_sets,
        [TENANT, FEATURE_SET, LABEL],
        numeric_inputs().cast("array<double>"),
    )
    grand_mean = F.try_divide(
        *(F.sum(name).over(Window.partitionBy(*keys)) for name in ("total", "n_values"))
    )
    moments = moments.withColumn(
        "squares",
        F.col("squares") + count * (F.try_divide("total", count) - grand_mean) ** 2,
    )
    min_value = F.min(F.when(count > 0, F.col("low")))
    max_value = F.max(F.when(count > 0, F.col("high")))
    # Floating-point error in the means must not give a constant feature a nonzero standard deviation.
    stddev = F.when(max_value - min_value == 0, 0.0).otherwise(
        F.sqrt(F.sum("squares") / (F.sum(count) - 1))
    )

    def mean_if(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("total"))), F.sum(F.when(condition, count))
        )

    statistics = moments.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - count).alias("n_missing"),
        mean_if(F.lit(True)).alias("mean_value"),
        F.when(F.sum(count) > 1, stddev).alias("stddev_value"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
        mean_if(is_renewed).alias("mean_if_renewed"),
        mean_if(~is_renewed).alias("mean_if_not"),
    )
    return statistics.select(
        *(
            _feature_name_at(name) if name == "position" else name
            for name in statistics.columns
        )
    )


def category_drift(season_rows: DataFrame) -> DataFrame:
    """Compare category level frequencies in the training and scoring sets, flagging levels unseen in training.

    Each row of ``season_rows`` is weighted by its ``train_rows`` and ``score_rows`` counts.
    """
    count_cols = [f"{name}_rows" for name in (TRAIN, SCORE)]
    in_any_set = season_rows.filter(F.greatest(*count_cols) > 0)
    levels = in_any_set.unpivot(
        [TENANT, *count_cols], list(CATEGORY_INPUTS), "feature", "feature_level"
    )
    agg_df = levels.groupBy(TENANT, "feature", "feature_level").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    counts = materialize(agg_df, "levels")
    totals = counts.groupBy(TENANT, "feature").agg(
        *(F.sum(f"{name}_rows").alias(name) for name in (TRAIN, SCORE))
    )
    shares = (
        F.try_divide(f"{name}_rows", name).alias(f"{name}_share")
        for name in (TRAIN, SCORE)
    )
    is_unseen = (F.col("train_rows") == 0).alias("unseen_in_training")
    return (
        Dimension(totals)
        .attach(counts, [TENANT, "feature"])
        .select(*counts.columns, *shares, is_unseen)
    )


def compute_quantile_bins(df: DataFrame, num_bins: int = 255) -> DataFrame:
    """Compute the inner edges of equal-frequency bins for each numeric feature, per tenant.

    Edge k is the smallest value with at least k / ``num_bins`` of the values at or below it. Feature values repeat
    across dozens of periods, so exact value counts are as cheap as a quantile sketch, and no single task has to merge
    all of a tenant's sketches.
    """
    counts = (
        _explode_numeric_inputs(df, TENANT)
        .filter(all_not_null("value"))
        .groupBy(TENANT, "position", "value")
        .count()
    )
    cumulative_counts = with_running_totals(
        counts, [TENANT, "position"], [F.col("value")], {"up_to": F.col("count")}
    )
    first_edge = F.expr(f"int((up_to - `count`) * {num_bins} div up_to_overall) + 1")
    last_edge = F.expr(
        f"int(least(up_to * {num_bins} div up_to_overall, {num_bins - 1}))"
    )
    return cumulative_counts.filter(first_edge <= last_edge).select(
        TENANT,
        _feature_name_at("position"),
        F.explode(F.sequence(first_edge, last_edge)).alias("edge_index"),
        F.col("up_to_overall").alias("n_values"),
        F.col("value").alias("edge_value"),
    )
