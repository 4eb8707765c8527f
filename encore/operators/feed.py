"""Parse, validate and deduplicate the text change feed of new and corrected purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import IDENTITY, TICKET
from encore.functions.text import empty_to_null, parse_price, parse_time
from encore.functions.values import all_not_null

PURCHASE_VALUES = ("event_id", IDENTITY, "price", "transaction_datetime")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse prices and timestamps, and record each row's validation status in ``verdict``.

    The original strings are kept as ``raw_price`` and ``raw_time``. Blank strings are accepted as missing values.
    Unparseable strings become null and mark the row as rejected.
    """
    price_text, time_text = (
        empty_to_null(F.trim(name)) for name in ("raw_price", "raw_time")
    )
    status = (
        F.when(empty_to_null(F.col("ticket_id")).isNull(), "no_ticket")
        .when(F.col("has_bad_time"), "bad_time")
        .when(price_text.isNotNull() & F.isnull("price"), "bad_price")
        .otherwise("ok")
    )
    return (
        feed.withColumnsRenamed(
            {"price": "raw_price", "transaction_datetime": "raw_time"}
        )
        .withColumns(
            {
                "price": parse_price(price_text),
                "transaction_datetime": parse_time(time_text),
            }
        )
        .withColumn(
            "has_bad_time", time_text.isNotNull() & F.isnull("transaction_datetime")
        )
        .withColumn("verdict", status)
    )


def get_latest_changes(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest valid feed row per ticket, unless ``existing`` already contains that row or a newer one."""
    latest = (
        parsed.filter(F.col("verdict") == "ok")
        .groupBy(*TICKET)
        .agg(F.max_by(F.struct(*PURCHASE_VALUES, "feed_id"), "feed_id").alias("change"))
        .select(*TICKET, "change.*")
    )
    applied = existing.filter(all_not_null("feed_id")).select(
        *TICKET, F.col("feed_id").alias("applied_id")
    )
    is_newer = F.isnull("applied_id") | (F.col("feed_id") > F.col("applied_id"))
    return (
        latest.join(applied, list(TICKET), "left").filter(is_newer).drop("applied_id")
    )
