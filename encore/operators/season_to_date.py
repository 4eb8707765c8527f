"""Season-to-date views that complement the model features, with one row per purchased season and period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import (
    CUSTOMER_SEASON,
    INDEX,
    MESSAGE_MEASURES,
    PANEL_KEY,
    TENANT_SEASON,
)
from encore.functions.periods import Frequency
from encore.functions.values import fill_null
from encore.operators.activity import message_marks, aggregate_by_period
from encore.operators.joins import Dimension
from encore.operators.panel import lay_out, assign_seasons
from encore.sources.scratch import materialize


def engagement_rates(
    rollup: DataFrame, spans: Dimension, messages: DataFrame, frequency: Frequency
) -> DataFrame:
    """Compute season-to-date message view and engagement rates. Both are null before the season's first message."""
    season_rows = spans.attach(rollup.select(*CUSTOMER_SEASON), TENANT_SEASON)
    activity = assign_seasons(
        aggregate_by_period(message_marks(messages, frequency)), spans
    )
    panel = lay_out(
        season_rows,
        activity,
        frequency,
        dict.fromkeys(MESSAGE_MEASURES, 0),
        running=MESSAGE_MEASURES,
    )
    sent, viewed, engaged = (
        F.col(f"cumulative_season_{name}") for name in MESSAGE_MEASURES
    )
    return panel.select(
        *PANEL_KEY,
        sent.alias("messages"),
        viewed.alias("viewed"),
        engaged.alias("engaged"),
        F.try_divide(viewed, sent).alias("mobile_comms_view_rate"),
        F.try_divide(engaged, sent).alias("mobile_comms_engagement_rate"),
    )


def purchases_known_by_period(
    purchases: DataFrame, spans: Dimension, frequency: Frequency
) -> DataFrame:
    """Compute each season's point-in-time spend and ticket count as of the end of each period.

    The feature panel repeats the season's final totals in every period. ``sees_future`` flags the periods where those
    totals leak a later purchase. Purchases with a null timestamp are never counted.
    """
    index = frequency.period_of(F.col("transaction_datetime")) - F.col("first_period")
    indexed_purchases = spans.attach(purchases, TENANT_SEASON).withColumn(
        INDEX, F.when(index < 0, 0).otherwise(index)
    )
    by_period = indexed_purchases.groupBy(*PANEL_KEY, "first_period", "period_count")
    totals = materialize(
        by_period.agg(F.sum("price").alias("price"), F.count("price").alias("tickets")),
        "spend",
    )

    season_rows = totals.groupBy(*CUSTOMER_SEASON, "first_period", "period_count").agg(
        F.max(INDEX).alias("last_step")
    )
    activity = totals.filter(F.col(INDEX) < F.col("period_count"))
    panel = lay_out(
        season_rows,
        activity,
        frequency,
        {"price": 0, "tickets": 0},
        running=["price", "tickets"],
    )
    return panel.select(
        *PANEL_KEY,
        F.col("cumulative_season_price").alias("price_to_date"),
        F.col("cumulative_season_tickets").alias("tickets_to_date"),
        fill_null(F.col("last_step") > F.col(INDEX), False).alias("sees_future"),
    )
