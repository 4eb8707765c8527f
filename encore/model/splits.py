"""Training set splits and class weights.

A customer's periods are near-duplicates that share a label, so random splits are grouped by customer.
Otherwise training data would leak into the validation set.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import (
    CUSTOMER,
    IDENTITY,
    LABEL,
    PANEL_KEY,
    SEASON,
    TENANT,
    TENANT_SEASON,
)
from encore.functions.values import deterministic_uniform
from encore.operators.joins import Dimension

FIT, TEST, UNUSED = "fit", "test", "unused"

# The test season is this many years before the latest training season, which contains only renewers.
HOLDOUT_LAG = 2

# Importances are computed on SAMPLE_FRACTION of a tenant's rows once its row count exceeds SAMPLING_THRESHOLD.
SAMPLING_THRESHOLD = 100_000
SAMPLE_FRACTION = 0.6


def build_holdout_plan(training_set: DataFrame) -> DataFrame:
    """Return the row count (``rows``), holdout role and class weights for each tenant, season and label.

    The weights balance the two classes: ``weight_all`` over all rows and ``weight_fit`` over fit rows.
    """
    tenant_window = Window.partitionBy(TENANT)
    class_window = Window.partitionBy(TENANT, LABEL)
    is_fit = F.col(SEASON) < F.col("test_season")
    is_test = F.col(SEASON) == F.col("test_season")

    def compute_class_weight(row_count: Column) -> Column:
        return F.sum(row_count).over(tenant_window) / (
            2 * F.sum(row_count).over(class_window)
        )

    return (
        training_set.groupBy(*TENANT_SEASON, LABEL)
        .agg(F.count("*").alias("rows"))
        .withColumn("test_season", F.max(SEASON).over(tenant_window) - HOLDOUT_LAG)
        .withColumn(
            "holdout_role", F.when(is_fit, FIT).when(is_test, TEST).otherwise(UNUSED)
        )
        .withColumn("weight_all", compute_class_weight(F.col("rows")))
        .withColumn(
            "weight_fit",
            F.when(is_fit, compute_class_weight(F.when(is_fit, F.col("rows")))),
        )
    )


def with_holdout_roles(training_set: DataFrame) -> DataFrame:
    """Add each row's ``holdout_role`` and class weights."""
    plan = Dimension.stored(
        build_holdout_plan(training_set).drop("rows", "test_season"), "holdout"
    )
    return plan.attach(training_set, (*TENANT_SEASON, LABEL))


def is_validation(fraction: float = 0.1, seed: int = 0) -> Column:
    """Return a predicate selecting the random ``fraction`` of customers held out for early stopping."""
    return deterministic_uniform(CUSTOMER, "validation", seed) < fraction


def is_fallback_validation_customer(df: DataFrame, seed: int = 0) -> Column:
    """Return a predicate selecting one random customer whose removal leaves both labels in single-tenant ``df``."""
    customer_counts = df.groupBy(LABEL).agg(F.count_distinct(IDENTITY)).collect()
    is_needed = F.bool_or(
        F.col(LABEL).isin([label for label, count in customer_counts if count == 1])
    )
    eligible_df = (
        df.groupBy(*CUSTOMER).agg(is_needed.alias("is_needed")).filter("NOT is_needed")
    )
    selected = eligible_df.orderBy(
        deterministic_uniform(CUSTOMER, "validation", seed)
    ).take(1)
    return F.col(IDENTITY).isin([customer[IDENTITY] for customer in selected])


def assign_fold(n_folds: int, seed: int = 0) -> Column:
    """Return the zero-based cross-validation fold of each row's customer."""
    return F.floor(deterministic_uniform(CUSTOMER, "fold", seed) * n_folds)


def sample_for_importance(
    df: DataFrame, seed: int = 0, threshold: int = SAMPLING_THRESHOLD
) -> DataFrame:
    """Randomly sample 60% of the rows of tenants with more than ``threshold`` rows; keep other tenants in full."""
    tenant_counts = Dimension.stored(
        df.groupBy(TENANT).agg(F.count("*").alias("_rows")), "sizes"
    )
    in_sample = (F.col("_rows") <= threshold) | (
        deterministic_uniform(PANEL_KEY, "importance", seed) < SAMPLE_FRACTION
    )
    return tenant_counts.attach(df, [TENANT]).filter(in_sample).drop("_rows")
