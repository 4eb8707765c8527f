"""Aggregate gifts, messages, scans and staff contacts per customer and period.

Each source is first converted to measure rows (``marks``), which hold one fact's contribution to each measure, or
null where the measure does not apply. Rows with an ``item`` column are deduplicated by item, so their totals are
exact distinct counts. Batch and streaming jobs share these transformations to keep measure definitions consistent.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.columns import (
    ACTIVITY_INPUTS,
    CONTACT_MEASURES,
    CUSTOMER,
    CUSTOMER_PERIOD,
    GIFT_MEASURES,
    IDENTITY,
    MESSAGE_MEASURES,
    PERIOD,
    SCAN_MEASURES,
)
from encore.functions.codes import is_connected, is_engaged, is_viewed
from encore.functions.periods import Frequency
from encore.functions.values import all_not_null, fill_null
from encore.operators.joins import union_by_name

ITEM = "item"

# Default for each measure in a period with no matching activity. Message counts stay null because many customers
# receive no messages at all, which is not the same as ignoring them.
ACTIVITY_DEFAULTS = {
    name: None if name in MESSAGE_MEASURES else 0 for name in ACTIVITY_INPUTS
}


def assign_periods(facts: DataFrame, time_col: str, frequency: Frequency) -> DataFrame:
    """Drop facts with a null customer identity or timestamp and add the period number."""
    return facts.filter(all_not_null(IDENTITY, time_col)).withColumn(
        PERIOD, frequency.period_of(F.col(time_col))
    )


def _item_indicators(
    facts: DataFrame, item_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    item_count = F.col(item_col).isNotNull().cast("long")
    indicators = (
        F.when(condition, item_count).alias(name)
        for name, condition in conditions.items()
    )
    return facts.select(*CUSTOMER_PERIOD, F.col(item_col).alias(ITEM), *indicators)


def gift_marks(donor: DataFrame, frequency: Frequency) -> DataFrame:
    """Return payment and pledge measure rows. Gifts have no ID, so duplicate rows all contribute to the totals."""
    return assign_periods(donor, "received_date", frequency).select(
        *CUSTOMER_PERIOD, *GIFT_MEASURES
    )


def message_marks(messages: DataFrame, frequency: Frequency) -> DataFrame:
    """Return indicators for all messages regardless of status, viewed messages and messages with engagement."""
    conditions = dict(zip(MESSAGE_MEASURES, (F.lit(True), is_viewed(), is_engaged())))
    return _item_indicators(
        assign_periods(messages, "datetime", frequency), "communication_id", conditions
    )


def scan_indicators(scans: DataFrame, frequency: Frequency) -> DataFrame:
    """Return ticket usage indicators. Accounts in ``scans`` must already be resolved to identities."""
    conditions = dict.fromkeys(SCAN_MEASURES, F.lit(True))
    return _item_indicators(
        assign_periods(scans, "transaction_datetime", frequency),
        "ticket_id",
        conditions,
    )


def contact_marks(touchpoints: DataFrame, frequency: Frequency) -> DataFrame:
    """Return indicators for all, connected and unconnected staff contacts. Untyped notes count as unconnected."""
    conditions = dict(
        zip(CONTACT_MEASURES, (F.lit(True), is_connected(), ~is_connected()))
    )
    return _item_indicators(
        assign_periods(touchpoints, "create_datetime", frequency), "note_id", conditions
    )


def get_measure_columns(marks: DataFrame) -> list[str]:
    """Return the names of the activity measure columns in ``marks``."""
    return [name for name in marks.columns if name in ACTIVITY_DEFAULTS]


def _deduplicate_items(marks: DataFrame) -> DataFrame:
    if ITEM not in marks.columns:
        return marks
    return marks.groupBy(*CUSTOMER_PERIOD, ITEM).agg(
        *(F.max(name).alias(name) for name in get_measure_columns(marks))
    )


def sum_measures(marks: DataFrame) -> DataFrame:
    """Sum measures per customer and period without deduplicating. ``marks`` may be a streaming DataFrame."""
    sums = (
        fill_null(F.sum(name), ACTIVITY_DEFAULTS[name]).alias(name)
        for name in get_measure_columns(marks)
    )
    return marks.groupBy(*CUSTOMER_PERIOD).agg(*sums)


def aggregate_by_period(*sources: DataFrame, tasks: int | None = None) -> DataFrame:
    """Aggregate measure rows into one row per customer and period with activity in any source.

    Sources are deduplicated by item, then unioned and summed, which avoids joins. The unioned rows are mostly null
    and take many times their shuffle size in memory, so set ``tasks`` (the partition count) for large sources.
    Deduplication and aggregation then run after a single shuffle, which spreads a high-volume customer's rows
    across partitions by period.
    """
    if tasks:
        sources = [source.repartition(tasks, *CUSTOMER_PERIOD) for source in sources]
    return sum_measures(union_by_name(map(_deduplicate_items, sources)))


def with_period_start(totals: DataFrame, frequency: Frequency) -> DataFrame:
    """Replace the period number with the period start for users and downstream systems."""
    value_cols = [name for name in totals.columns if name not in CUSTOMER_PERIOD]
    return totals.select(
        *CUSTOMER, frequency.start(F.col(PERIOD)).alias("start_of_freq"), *value_cols
    )
