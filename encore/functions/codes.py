"""Code values and mappings for the source extracts. All matching is exact, including case and whitespace."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

PRODUCT_LINES = ("Broadway", "Concert")
UNKNOWN = "Unknown"

# Ticket history codes that identify season tickets and admission scans.
SUBSCRIPTION_PRICE_CODE = "Subscription"
SCANNED_STATUS = "SCANNED"

# Message statuses that count as viewed and as engaged. Engaged does not imply viewed.
VIEWED_STATUSES = ("VIEWED", "RECEIVED")
ENGAGED_STATUSES = ("READ", "CLICKED", "RESPONDED", "PLAYED", "LIKED")

# Touchpoint types where staff reached the customer.
CONNECTED_TYPES = (
    "EMAIL_CONNECTED",
    "INBOUND_CALL",
    "OUTBOUND_CALL_CONNECTED",
    "APPOINTMENT",
    "FACE_TO_FACE",
)

# Maps each broad category to its subcategories in the event sheet.
CATEGORY_GROUPS = {
    "Broadway": ("Movies", "Musicals", "Stand Up Comedy"),
    "Concert": ("Special Guest", "Chamber Music", "Uncategorized"),
    "Other": ("Visual Arts",),
}

# Household income bands, each INCOME_STEP wide except the last.
INCOME_STEP = 25_000
INCOME_BANDS = (
    "0-25k",
    "25-50k",
    "50-75k",
    "75-100k",
    "100-125k",
    "125-150k",
    "150-175k",
    "175-200k",
    "200k+",
)


def is_one_of(column: Column, values: Iterable[str]) -> Column:
    """Null-safe ``isin``: return false for nulls, so a negated filter keeps them."""
    return column.isNotNull() & column.isin(*values)


def is_subscription() -> Column:
    """Return whether a ticket history row has the subscription price code."""
    return F.col("price_code") == SUBSCRIPTION_PRICE_CODE


def is_scan() -> Column:
    """Return whether a ticket history row is an admission scan."""
    return F.col("status") == SCANNED_STATUS


def is_viewed() -> Column:
    """Return whether the status indicates that the message was viewed."""
    return is_one_of(F.col("status"), VIEWED_STATUSES)


def is_engaged() -> Column:
    """Return whether the status indicates that the customer engaged with the message."""
    return is_one_of(F.col("status"), ENGAGED_STATUSES)


def is_connected() -> Column:
    """Return whether a staff touchpoint reached the customer."""
    return is_one_of(F.col("touchpoint_type"), CONNECTED_TYPES)


def broad_category(category: Column) -> Column:
    """Map a category to its broad category, leaving unmapped values unchanged."""
    cases = (
        F.when(category.isin(*members), group)
        for group, members in CATEGORY_GROUPS.items()
    )
    return F.coalesce(*cases, category)


def income_band(income: Column) -> Column:
    """Bucket household income into bands (lower bound inclusive). Missing or negative values map to 'Unknown'."""
    capped = F.least(income, F.lit(INCOME_STEP * (len(INCOME_BANDS) - 1)))
    band = F.get(F.lit(list(INCOME_BANDS)), F.floor(capped / INCOME_STEP).cast("int"))
    return F.when((income >= 0) & ~F.isnan(income), band).otherwise(UNKNOWN)
