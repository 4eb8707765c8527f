"""Queries that publish scores from the score log to downstream tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import RISK_SCORE, SEASON
from encore.functions.times import timestamp_literal
from encore.operators import scores
from encore.plans import publish
from encore.queries.common import SINGLE_TENANT_SETTINGS
from encore.settings import Settings
from encore.sources.database import ParquetDatabase
from encore.sources.extracts import Extracts
from encore.sources.workspace import Workspace


def latest_scores_replace(
    spark: SparkSession, data_dir: str, *, settings: Settings = SINGLE_TENANT_SETTINGS
) -> DataFrame:
    """Publish every tenant's earliest run, then one tenant's latest run, and return the latest-scores table."""
    logged_scores = scores.to_scores(Extracts(spark, data_dir)["score_log"])
    workspace = Workspace.temporary(spark)
    publish.publish_latest(
        workspace, scores.get_earliest_runs(logged_scores), Settings(publish=True)
    )
    latest_runs = scores.get_latest_runs(logged_scores)
    publish.publish_latest(workspace, latest_runs, settings)
    publish.publish_latest(
        workspace, latest_runs, replace(settings, tenants=None, publish=False)
    )
    return workspace.latest_scores.read()


def score_attribute_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest score and return the profile attributes with the action taken on each row."""
    extracts = Extracts(spark, data_dir)
    workspace = Workspace.temporary(spark)
    logged_scores = scores.to_scores(extracts["score_log"])
    initial_attributes = extracts["profile_attributes"]
    publish.open_attribute_store(workspace, initial_attributes)
    publish.publish_attributes(workspace, logged_scores)
    workspace.attributes.compact()
    return publish.with_publish_action(
        workspace.attributes.read(), initial_attributes, logged_scores
    )


def score_history_append(
    spark: SparkSession,
    data_dir: str,
    *,
    second_delivery_from: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Append two batches, replay the second, and return the dashboard history with each row's previous score."""
    logged_scores = scores.to_scores(Extracts(spark, data_dir)["score_log"])
    workspace = Workspace.temporary(spark)
    is_recent = F.col("scoring_date") >= timestamp_literal(second_delivery_from)
    for batch_filter in (~is_recent, is_recent, is_recent):
        publish.append_history(workspace, logged_scores.filter(batch_filter))
    history = scores.with_previous_score(workspace.score_history.read())
    return history.select(
        *scores.SCORE_KEY, "client", SEASON, RISK_SCORE, "previous_score"
    )


def update_db_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every tenant's latest run, load it into the product's score table and return that table."""
    logged_scores = scores.to_scores(Extracts(spark, data_dir)["score_log"])
    workspace = Workspace.temporary(spark)
    publish.publish_latest(
        workspace, scores.get_latest_runs(logged_scores), Settings(publish=True)
    )
    publish.update_db_stage(workspace, ParquetDatabase(workspace.product_scores))
    return (
        workspace.product_scores.read()
        if workspace.product_scores.exists()
        else logged_scores.limit(0)
    )
