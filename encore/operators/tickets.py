"""Derive subscription tickets and their usage from the ticket history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import ACCOUNT, PERFORMANCE, TICKET
from encore.functions.codes import is_scan, is_subscription
from encore.functions.values import all_not_null
from encore.operators.joins import join_lookup

TICKET_ACCOUNT_KEY = (*TICKET, ACCOUNT)


def subscriptions(history: DataFrame) -> DataFrame:
    """Return history rows with a subscription price code, regardless of status."""
    return history.filter(is_subscription())


def admissions(history: DataFrame) -> DataFrame:
    """Return history rows that record an admission scan, regardless of price code."""
    return history.filter(is_scan())


def subscription_keys(history: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Select ``keys`` from subscription rows where none is null. A semi-join does not need them deduplicated."""
    return subscriptions(history).filter(all_not_null(*keys)).select(*keys)


def distinct_subscription_keys(history: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the distinct non-null ``keys`` of subscription rows, such as ticket or performance keys."""
    return subscription_keys(history, keys).distinct()


def subscription_scans(history: DataFrame) -> DataFrame:
    """Return admissions where a subscription ticket was scanned under the account that holds it.

    Scans rarely have a price code, so they are matched to subscription rows on ticket and account.
    """
    return join_lookup(
        admissions(history),
        subscription_keys(history, TICKET_ACCOUNT_KEY),
        TICKET_ACCOUNT_KEY,
        "left_semi",
    )


def ticket_use(history: DataFrame) -> DataFrame:
    """Return one row per scanned ticket, with ``by_subscriber`` true if any scan was under its subscriber's account."""
    account_counts = (
        history.filter(all_not_null(*TICKET) & (is_subscription() | is_scan()))
        .groupBy(*TICKET_ACCOUNT_KEY)
        .agg(
            F.count_if(is_subscription()).alias("sales"),
            F.count_if(is_scan()).alias("scans"),
        )
    )
    is_holder = F.col(ACCOUNT).isNotNull() & (F.col("sales") > 0)
    return (
        account_counts.filter(F.col("scans") > 0)
        .groupBy(*TICKET)
        .agg(F.bool_or(is_holder).alias("by_subscriber"))
    )


def usage_by_performance(history: DataFrame, performances: DataFrame) -> DataFrame:
    """Count each performance's subscription tickets that were used by the subscriber, used by others or unused."""
    tickets = join_lookup(
        distinct_subscription_keys(history, (*TICKET, "event_id")),
        ticket_use(history),
        TICKET,
        "left",
    )
    by_subscriber = F.col("by_subscriber")
    usage = tickets.groupBy(*PERFORMANCE).agg(
        F.count("*").alias("tickets"),
        F.count_if(by_subscriber).alias("used_by_subscriber"),
        F.count_if(~by_subscriber).alias("used_by_other"),
        F.count_if(by_subscriber.isNull()).alias("unused"),
    )
    return performances.select(*PERFORMANCE, "start_datetime").join(
        usage, list(PERFORMANCE)
    )
