"""Shared helpers and defaults for the built-in queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from encore.columns import CATEGORY_INPUTS
from encore.operators.profiling import numeric_inputs
from encore.plans.features import FeaturePlan
from encore.plans.train import Trainer
from encore.settings import Settings
from encore.sources.extracts import Extracts
from encore.sources.workspace import Workspace

AS_OF = datetime(2025, 10, 15, 12)
PRIOR_YEAR_AS_OF = datetime(2024, 10, 15, 12)

# Default settings for single-tenant queries.
SINGLE_TENANT_SETTINGS = Settings(tenants=("OPAL",), as_of=AS_OF, publish=True)


def build_feature_plan(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> FeaturePlan:
    """Build a feature plan for the extracts in ``data_dir``."""
    return FeaturePlan(Extracts(spark, data_dir), settings)


def build_trainer(plan: FeaturePlan) -> Trainer:
    """Write a single-tenant plan's feature sets to a temporary workspace and return a trainer for them."""
    if len(plan.settings.tenants or ()) != 1:
        raise ValueError("this query is about one tenant; name it in settings.tenants")
    workspace = Workspace.temporary(plan.extracts.spark)
    plan.store_sets(workspace)
    return Trainer(workspace, plan.settings, plan.settings.tenants[0])


def pack_features(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select ``leading_columns``, the numeric features as one array, and the four categorical features."""
    return df.select(*leading_columns, numeric_inputs(), *CATEGORY_INPUTS)
