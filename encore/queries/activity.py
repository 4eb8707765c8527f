"""Weekly customer activity queries."""

from pyspark.sql import DataFrame, SparkSession

from encore.functions.periods import WEEKLY
from encore.operators import activity, audits
from encore.queries.common import build_feature_plan
from encore.sources.extracts import Extracts
from encore.sources.schemas import FACT_TABLES


def _aggregate_weekly(measures_df: DataFrame) -> DataFrame:
    return activity.with_period_start(activity.aggregate_by_period(measures_df), WEEKLY)


def weekly_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate donation payments and pledges per customer and week."""
    return _aggregate_weekly(
        activity.gift_marks(Extracts(spark, data_dir)["donor"], WEEKLY)
    )


def weekly_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct messages sent, viewed and engaged with per customer and week."""
    return _aggregate_weekly(
        activity.message_marks(Extracts(spark, data_dir)["mobile_comms"], WEEKLY)
    )


def weekly_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct subscription tickets scanned per customer and week."""
    return _aggregate_weekly(
        activity.scan_indicators(build_feature_plan(spark, data_dir).scans, WEEKLY)
    )


def weekly_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct staff contacts per customer and week, split by whether the customer was reached."""
    return _aggregate_weekly(
        activity.contact_marks(Extracts(spark, data_dir)["touchpoints"], WEEKLY)
    )


def lost_activity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the donations, messages and contacts excluded from the panel, by reason."""
    plan = build_feature_plan(spark, data_dir)
    fact_dfs = {
        table: plan.extracts[table]
        for table in ("donor", "mobile_comms", "touchpoints")
    }
    return audits.activity_exclusions(
        fact_dfs, plan.purchases, plan.spans.rows, plan.frequency
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of fact rows in weeks, which shows how complete a week is at scoring time."""
    extracts = Extracts(spark, data_dir)
    return audits.arrival_delays(
        {table: extracts[table] for table in FACT_TABLES}, WEEKLY
    )


def approx_message_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers reached and engaged by messages per week, per year and overall."""
    return audits.message_reach(Extracts(spark, data_dir)["mobile_comms"])
