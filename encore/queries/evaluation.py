"""Queries that evaluate logged scores against actual renewal outcomes."""

from pyspark.sql import DataFrame, SparkSession

from encore.columns import TENANT, TENANT_SEASON
from encore.operators import metrics, scores
from encore.queries.common import build_feature_plan
from encore.settings import Settings
from encore.sources.extracts import Extracts
from encore.sources.scratch import materialize
from encore.sources.workspace import Workspace


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's latest valid probability per completed season, with the renewal outcome."""
    plan = build_feature_plan(spark, data_dir)
    scores_df = scores.to_scores(plan.extracts["score_log"])
    return scores.join_outcomes(
        plan.grid, scores.get_latest_per_season(scores_df, plan.settings.product_line)
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall, precision, accuracy and class AUC per tenant and season, and also write them in long format."""
    outcomes_df = score_outcomes(spark, data_dir)
    metrics_df = materialize(
        metrics.classification_metrics(outcomes_df, TENANT_SEASON), "metrics"
    )
    report = Workspace.temporary(spark).report(
        Settings.product_line, "logged_score_metrics"
    )
    report.replace(metrics.unpivot_metrics(metrics_df, TENANT_SEASON))
    return metrics_df


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, accuracy and the confusion matrix at each churn probability threshold."""
    return metrics.threshold_report(score_outcomes(spark, data_dir), [TENANT])


def roc_precision_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tenant's full ROC and precision-recall curves."""
    return metrics.roc_curves(score_outcomes(spark, data_dir), [TENANT])


def probability_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC and the Brier score of the predicted probabilities per tenant and season."""
    return metrics.probability_auc(score_outcomes(spark, data_dir), TENANT_SEASON)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged probabilities with observed renewal rates in ten bins."""
    return metrics.calibration(score_outcomes(spark, data_dir), [TENANT])


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of churned subscribers captured by targeting the lowest score deciles first."""
    return metrics.decile_lift(score_outcomes(spark, data_dir), TENANT_SEASON)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between consecutive scoring runs, as an early warning before outcomes are known."""
    return scores.run_drift(scores.to_scores(Extracts(spark, data_dir)["score_log"]))
