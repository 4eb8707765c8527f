"""Renewal and retention reports for subscription sales teams."""

from pyspark.sql import DataFrame, SparkSession

from encore.columns import CUSTOMER, CUSTOMER_SEASON, LABEL, RISK_SCORE
from encore.functions.codes import PRODUCT_LINES
from encore.operators import history, outreach, retention, scores
from encore.operators.tickets import ticket_use
from encore.plans.features import FeaturePlan
from encore.queries.common import build_feature_plan
from encore.sources.scratch import materialize


def _current_scores(plan: FeaturePlan) -> DataFrame:
    latest_scores = scores.get_latest_per_season(
        scores.to_scores(plan.extracts["score_log"]), plan.settings.product_line
    )
    return scores.current_scores(
        history.with_purchase_history(plan.grid), latest_scores
    )


def known_renewal_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current subscribers' logged scores, overridden to 1 for those who have already renewed."""
    current_scores = _current_scores(build_feature_plan(spark, data_dir))
    return current_scores.select(
        *CUSTOMER_SEASON, LABEL, "price", "logged_probability", RISK_SCORE
    )


def at_risk_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's top 100 unrenewed subscribers by revenue at risk, with their last successful contact."""
    plan = build_feature_plan(spark, data_dir)
    calls = outreach.call_list(_current_scores(plan), plan.extracts["touchpoints"])
    return calls.select(
        *CUSTOMER,
        "call_rank",
        "price",
        RISK_SCORE,
        "revenue_at_risk",
        "last_connected_at"
    )


def expected_renewal_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next season's expected renewals and revenue by subscription tenure."""
    return outreach.expected_revenue(
        _current_scores(build_feature_plan(spark, data_dir))
    )


def season_renewal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriber renewal rate for each season."""
    return retention.renewal_rates(build_feature_plan(spark, data_dir).grid)


def renewal_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewal rates by gender, marital status, education and income."""
    plan = build_feature_plan(spark, data_dir)
    return retention.renewal_by_segment(plan.grid, plan.extracts["customer_profiles"])


def renewal_by_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewal rates by subscribers' ticket usage rate."""
    plan = build_feature_plan(spark, data_dir)
    return retention.renewal_by_attendance(
        plan.grid, plan.purchases, ticket_use(plan.extracts["ticket_history"])
    )


def renewal_by_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewal rates by season-over-season change in the price paid per ticket."""
    return retention.renewal_by_price_change(build_feature_plan(spark, data_dir).grid)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by season for each annual cohort of new subscribers."""
    return retention.cohort_retention(build_feature_plan(spark, data_dir).grid)


def subscriber_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each season's change in subscribers and revenue by new, renewed, returned and lapsed customers."""
    return retention.subscriber_flows(build_feature_plan(spark, data_dir).grid)


def renewal_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative renewals for each week of each season."""
    plan = build_feature_plan(spark, data_dir)
    return retention.renewal_pace(plan.grid, plan.calendar, plan.frequency)


def product_line_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return migrations between the Broadway and Concert product lines, which each line's model counts as churn."""
    states = materialize(
        retention.product_line_states(
            build_feature_plan(spark, data_dir).purchases_of(*PRODUCT_LINES)
        ),
        "states",
    )
    return retention.line_migration(history.build_season_grid(states))


def last_contact_before_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last staff contact before each renewal purchase."""
    plan = build_feature_plan(spark, data_dir)
    return outreach.last_contact_before_renewal(plan.grid, plan.extracts["touchpoints"])
