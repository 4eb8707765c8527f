"""Queries that replay a full input table through a streaming job, with restarts, and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from encore.plans.publish import open_attribute_store
from encore.queries.common import build_feature_plan
from encore.sources.extracts import Extracts
from encore.sources.workspace import Workspace
from encore.streaming.activity import ContactTotals, WeeklyDonations, WeeklyMessages
from encore.streaming.inbox import replay
from encore.streaming.job import StreamJob
from encore.streaming.purchases import RenewalOverride, SeasonRollup
from encore.streaming.tickets import HistoryLanding, SubscriptionScans


def _replay_and_read(job: StreamJob, extracts: Extracts, table: str) -> DataFrame:
    replay(extracts, table, job.catch_up)
    return job.read()


def stream_history_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate a stream of ticket transactions."""
    job = HistoryLanding(Workspace.temporary(spark).stream("history"))
    return _replay_and_read(job, Extracts(spark, data_dir), "ticket_history")


def stream_weekly_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly message counts from a stream, including late-arriving statuses."""
    job = WeeklyMessages(Workspace.temporary(spark).stream("messages"))
    return _replay_and_read(job, Extracts(spark, data_dir), "mobile_comms")


def stream_weekly_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly donation totals from a stream, counting each input row exactly once."""
    job = WeeklyDonations(Workspace.temporary(spark).stream("donations"))
    return _replay_and_read(job, Extracts(spark, data_dir), "donor")


def stream_subscription_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly subscription admissions from a single stream of sales and scans that may arrive out of order."""
    extracts = Extracts(spark, data_dir)
    job = SubscriptionScans(
        Workspace.temporary(spark).stream("scans"), extracts["identity_map"]
    )
    return _replay_and_read(job, extracts, "ticket_history")


def stream_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscriber's season spend from a stream of purchases."""
    plan = build_feature_plan(spark, data_dir)
    job = SeasonRollup(Workspace.temporary(spark).stream("rollup"), plan)
    return _replay_and_read(job, plan.extracts, "ticket_purchaser").drop(
        "average_ticket_price"
    )


def stream_contact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime contact totals and latest contacts from a stream of staff notes."""
    job = ContactTotals(Workspace.temporary(spark).stream("contacts"))
    return _replay_and_read(job, Extracts(spark, data_dir), "touchpoints")


def stream_renewal_override(
    spark: SparkSession, data_dir: str, *, season_on_sale: int = 2026
) -> DataFrame:
    """Return published renewal scores, overridden to 1 as purchases for ``season_on_sale`` stream in."""
    plan = build_feature_plan(spark, data_dir)
    workspace = Workspace.temporary(spark)
    open_attribute_store(workspace, plan.extracts["profile_attributes"])
    job = RenewalOverride(
        workspace.stream("renewals"), plan, workspace.attributes, season_on_sale
    )
    replay(plan.extracts, "ticket_purchaser", job.catch_up)
    return job.scores()
