"""Queries for training data splits, feature encoding and feature distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import (
    CATEGORY_INPUTS,
    CUSTOMER,
    FEATURE_SET,
    LABEL,
    PANEL_KEY,
    TARGET,
)
from encore.model import splits
from encore.model.encoding import with_dummies
from encore.operators import profiling
from encore.operators.cohorts import is_training_row, with_set_sizes
from encore.queries.common import build_feature_plan
from encore.sources.scratch import materialize


def _labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's keys and labels, which require only purchase data."""
    panel = build_feature_plan(spark, data_dir).panel(
        with_activity=False, with_profile=False
    )
    return panel.filter(is_training_row()).select(
        *PANEL_KEY, LABEL, F.col(LABEL).alias(TARGET)
    )


def weighted_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's holdout role (fit, test or unused) and class-balancing weights."""
    split_df = splits.with_holdout_roles(_labelled_rows(spark, data_dir))
    return split_df.select(
        *PANEL_KEY, TARGET, "holdout_role", "weight_all", "weight_fit"
    )


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training customers, flagging the random 10% used as the validation set for early stopping."""
    plan = build_feature_plan(spark, data_dir)
    row_count = F.col("train_rows")
    by_customer = (
        with_set_sizes(plan.season_rows, plan.frequency)
        .filter(row_count > 0)
        .groupBy(*CUSTOMER)
    )
    counts = by_customer.agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(row_count * F.col(LABEL)).alias("positives"),
    )
    return counts.withColumn("is_validation", splits.is_validation())


def importance_row_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample training rows for feature importance: all rows for small tenants and 60% for large tenants."""
    return splits.sample_for_importance(_labelled_rows(spark, data_dir)).select(
        *PANEL_KEY, TARGET
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training and scoring sets numerically, with dummy levels taken from each tenant's training set."""
    plan = build_feature_plan(spark, data_dir)
    subscribers = materialize(plan.subscriber_rows, "subscribers")
    training_set = with_set_sizes(subscribers, plan.frequency).filter(
        F.col("train_rows") > 0
    )
    encoded = plan.sets_of(with_dummies(subscribers, training_set))
    dummy_columns = (f"{name}_dummies" for name in CATEGORY_INPUTS)
    return encoded.select(
        FEATURE_SET,
        *PANEL_KEY,
        F.col(LABEL).alias(TARGET),
        profiling.numeric_inputs(),
        *dummy_columns,
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each numeric feature in the training and scoring sets."""
    return profiling.feature_statistics(
        build_feature_plan(spark, data_dir).feature_sets()
    )


def category_level_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category levels between the training and scoring sets, flagging levels unseen in training."""
    plan = build_feature_plan(spark, data_dir)
    return profiling.category_drift(with_set_sizes(plan.profiled_rows, plan.frequency))


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of 255 quantile bins for each numeric feature in the training set."""
    return profiling.compute_quantile_bins(
        build_feature_plan(spark, data_dir).panel().filter(is_training_row())
    )
