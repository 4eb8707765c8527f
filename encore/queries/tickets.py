"""Queries for performances, tickets and ticketing accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import ACCOUNT, CUSTOMER, IDENTITY, SEASON
from encore.functions.text import concat_key
from encore.operators import audits, identities, tickets
from encore.operators.performances import categorise
from encore.queries.common import build_feature_plan
from encore.sources.extracts import Extracts


def performance_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each performance with its season, its category from the category sheet and the parent category."""
    extracts = Extracts(spark, data_dir)
    return categorise(extracts["performances"], extracts["event_categories"])


def subscription_history_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subscription ticket transaction and identity linked to its account."""
    extracts = Extracts(spark, data_dir)
    transactions = identities.resolve_identities(
        tickets.subscriptions(extracts["ticket_history"]), extracts["identity_map"]
    )
    return transactions.select(
        *tickets.TICKET_ACCOUNT_KEY,
        IDENTITY,
        "event_id",
        "status",
        "transaction_datetime",
        F.year("transaction_datetime").alias("transaction_datetime_year"),
        concat_key(F.col("ticket_id"), F.col(ACCOUNT)).alias("ticket_id_customer_id"),
    )


def subscription_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription ticket scans recorded under the subscriber's own account."""
    return build_feature_plan(spark, data_dir).scans.select(
        *tickets.TICKET_ACCOUNT_KEY, IDENTITY, "event_id", "transaction_datetime"
    )


def subscription_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription purchases with their season and lead time in days before the performance."""
    return build_feature_plan(spark, data_dir).purchases.select(
        *CUSTOMER,
        "ticket_id",
        "event_id",
        SEASON,
        "start_datetime",
        "transaction_datetime",
        "price",
        "purchase_days",
    )


def purchase_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of purchases excluded from the features, by exclusion reason."""
    plan = build_feature_plan(spark, data_dir)
    performances = categorise(
        plan.extracts["performances"], plan.extracts["event_categories"]
    )
    purchases = plan.extracts["ticket_purchaser"]
    return audits.purchase_exclusions(
        purchases, plan.tickets, performances, plan.settings.product_line
    )


def subscription_ticket_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscription tickets per performance: used by the subscriber, used by someone else and unused."""
    extracts = Extracts(spark, data_dir)
    return tickets.usage_by_performance(
        extracts["ticket_history"], extracts["performances"]
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster identities linked by shared accounts, which split or double-count one person's attendance."""
    return identities.cluster_identities(Extracts(spark, data_dir)["identity_map"])


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find house and broker accounts, defined as those with at least 1% of their tenant's ticket history."""
    return audits.heavy_accounts(Extracts(spark, data_dir)["ticket_history"])
