"""Queries for the dense customer-season-period panel and its feature subsets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import (
    ACTIVITY_INPUTS,
    CUSTOMER_SEASON,
    LABEL,
    PANEL_CONTEXT,
    PANEL_KEY,
    RUNNING_INPUTS,
    TENANT_SEASON,
    TIMING_INPUTS,
)
from encore.operators import season_to_date
from encore.operators.panel import attach_period_aggregates
from encore.operators.purchases import season_rollup
from encore.queries.common import AS_OF, pack_features, build_feature_plan
from encore.settings import Settings


def activity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly donation, message, scan and staff contact aggregates per subscriber and season."""
    return (
        build_feature_plan(spark, data_dir)
        .panel(with_profile=False)
        .select(*PANEL_KEY, "start_of_freq", *ACTIVITY_INPUTS)
    )


def cumulative_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime and season-to-date totals of all nine activities for each panel week."""
    return (
        build_feature_plan(spark, data_dir)
        .panel(with_profile=False)
        .select(*PANEL_KEY, *RUNNING_INPUTS)
    )


def purchase_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's purchase week and each week's offset from the customer's usual purchase week."""
    panel = build_feature_plan(spark, data_dir).panel(
        with_activity=False, with_profile=False
    )
    return panel.select(
        *PANEL_KEY, "bought_next_season_this_week", "freq_of_purchase", *TIMING_INPUTS
    )


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full panel with all 58 features and the renewal label."""
    return pack_features(
        build_feature_plan(spark, data_dir).panel(), *PANEL_KEY, *PANEL_CONTEXT
    )


def scoring_snapshot(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each current subscriber's features for the last complete week at ``as_of``."""
    return pack_features(
        build_feature_plan(spark, data_dir).snapshot(as_of),
        *PANEL_KEY,
        "start_of_freq",
        "scoring_date",
        LABEL
    )


def custom_period_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quarterly panel with custom aggregates: payment count, largest payment and mean pledge."""
    plan = build_feature_plan(spark, data_dir, Settings(frequency="Q"))
    aggregates = {
        "payments": F.count("payment_amount"),
        "largest_payment": F.max("payment_amount"),
        "mean_pledge": F.avg("pledge_amount"),
    }
    customer_seasons = plan.spans.attach(
        plan.grid.select(*CUSTOMER_SEASON), TENANT_SEASON, "left"
    )
    panel = attach_period_aggregates(
        customer_seasons,
        plan.spans,
        plan.extracts["donor"],
        "received_date",
        aggregates,
        plan.frequency,
        {"payments": 0},
    )
    return panel.select(*PANEL_KEY, "start_of_freq", *aggregates)


def message_engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season-to-date message view and engagement rates per subscriber."""
    plan = build_feature_plan(spark, data_dir)
    season_purchases = season_rollup(plan.purchases)
    messages = plan.extracts["mobile_comms"]
    return season_to_date.engagement_rates(
        season_purchases, plan.spans, messages, plan.frequency
    )


def point_in_time_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season spend as of the end of each week, flagging weeks where the panel leaks future purchases."""
    plan = build_feature_plan(spark, data_dir)
    return season_to_date.purchases_known_by_period(
        plan.purchases, plan.spans, plan.frequency
    )
