"""Select subscription purchases and aggregate spend per customer and season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import (
    CATEGORY,
    CUSTOMER,
    CUSTOMER_SEASON,
    IDENTITY,
    PERFORMANCE,
    PRODUCT_LINE,
    SEASON,
    TICKET,
)
from encore.functions.times import elapsed_days
from encore.functions.values import all_not_null, total
from encore.operators.joins import Dimension, join_lookup


def subscription_purchases(
    purchases: DataFrame, tickets: DataFrame, performances: Dimension
) -> DataFrame:
    """Return identified customers' purchases of subscription ``tickets`` for the given product ``performances``.

    Each purchase gets its season and ``purchase_days``, the lead time to the performance in whole days. It appears
    once per listing of its performance; rows are exploded after the last join, so the copies are never shuffled.
    ``tickets`` may contain duplicates.
    """
    return explode_listings(
        join_lookup(
            product_purchases(purchases, performances), tickets, TICKET, "left_semi"
        )
    )


def product_purchases(purchases: DataFrame, performances: Dimension) -> DataFrame:
    """Join identified customers' purchases to the given product ``performances``. Supports streaming ``purchases``."""
    return performances.attach(purchases.filter(all_not_null(IDENTITY)), PERFORMANCE)


def explode_listings(purchases: DataFrame) -> DataFrame:
    """Add ``purchase_days`` and explode product purchases to one row per listing. Supports streaming ``purchases``."""
    return (
        purchases.withColumn(
            "purchase_days",
            elapsed_days(F.col("transaction_datetime"), F.col("start_datetime")),
        )
        .withColumn("listing", F.explode(F.sequence(F.lit(1), "listings")))
        .drop("listing", "listings")
    )


def season_rollup(purchases: DataFrame) -> DataFrame:
    """Aggregate spend, priced ticket count, mean lead time and first purchase time per customer and season.

    A season with only null prices still counts as purchased, with 0 tickets. Supports streaming ``purchases``.
    """
    total_price = total("price")
    ticket_count = F.count("price")
    return purchases.groupBy(*CUSTOMER_SEASON).agg(
        total_price.alias("price"),
        ticket_count.alias("tickets_bought"),
        F.avg("purchase_days").alias("purchase_days"),
        F.try_divide(total_price, ticket_count).alias("average_ticket_price"),
        F.min("transaction_datetime").alias("date_purchased"),
    )


def product_line_rollup(purchases: DataFrame) -> DataFrame:
    """Aggregate spend per customer, product line and season, and count the tickets included only through recoding."""
    is_recoded = F.col("price").isNotNull() & (F.col(CATEGORY) != F.col(PRODUCT_LINE))
    return purchases.groupBy(*CUSTOMER, PRODUCT_LINE, SEASON).agg(
        total("price").alias("price"),
        F.count("price").alias("tickets_bought"),
        F.count_if(is_recoded).alias("recoded_tickets"),
        F.min("transaction_datetime").alias("date_purchased"),
    )
