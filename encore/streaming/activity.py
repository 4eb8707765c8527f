"""Streaming aggregations of donations, messages and staff contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import CUSTOMER, CUSTOMER_WEEK
from encore.functions.codes import is_connected
from encore.functions.periods import WEEKLY
from encore.functions.values import total
from encore.operators import activity
from encore.operators.joins import union_by_name
from encore.streaming.job import UpsertJob
from encore.streaming.state import deduplicate_indicators


def aggregate_weekly(indicators: DataFrame) -> DataFrame:
    """Sum weekly activity indicators per customer and week."""
    return activity.with_period_start(activity.sum_measures(indicators), WEEKLY)


class WeeklyDonations(UpsertJob):
    """Aggregates payments and pledges per customer and week from the ``donor`` stream."""

    keys = CUSTOMER_WEEK

    def current_rows(self, stream: DataFrame) -> DataFrame:
        return aggregate_weekly(activity.gift_marks(stream, WEEKLY))


class WeeklyMessages(UpsertJob):
    """Counts distinct messages sent, viewed and engaged with per customer and week from ``mobile_comms``."""

    keys = CUSTOMER_WEEK

    def current_rows(self, stream: DataFrame) -> DataFrame:
        return aggregate_weekly(
            deduplicate_indicators(activity.message_marks(stream, WEEKLY))
        )


class ContactTotals(UpsertJob):
    """Maintains lifetime contact counts and last contact timestamps per customer from the ``touchpoints`` stream.

    As in the panel, a note is counted once for each week in which it appears.
    """

    keys = CUSTOMER

    def current_rows(self, stream: DataFrame) -> DataFrame:
        indicators = deduplicate_indicators(activity.contact_marks(stream, WEEKLY))
        # A duplicate note can still advance the last contact time, so timestamps bypass deduplication.
        timestamps = activity.assign_periods(stream, "create_datetime", WEEKLY).select(
            *CUSTOMER,
            "create_datetime",
            F.when(is_connected(), F.col("create_datetime")).alias("connected_at")
        )
        by_customer = union_by_name([indicators, timestamps]).groupBy(*CUSTOMER)
        return by_customer.agg(
            total("num_touchpoints").alias("total_touchpoints"),
            total("num_connected_touchpoints").alias("total_connected"),
            total("num_non_connected_touchpoints").alias("total_non_connected"),
            F.max("create_datetime").alias("last_contact_at"),
            F.max("connected_at").alias("last_connected_at"),
        )
