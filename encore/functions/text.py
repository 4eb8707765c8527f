"""Conversions between raw strings and typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.values import nan_to_null

# Spark's casts accept many other formats ('2024', '1e3', 'NaN'), so validate the format before casting.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?\z"
)
PRICE_PATTERN = r"\A-?\d+(\.\d+)?\z"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def parse_time(text: Column) -> Column:
    """Parse an ISO date with an optional time, returning null for other formats and invalid dates."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_price(text: Column) -> Column:
    """Parse a plain decimal number, returning null for other formats."""
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("double"))


def event_id_text(number: Column) -> Column:
    """Truncate a spreadsheet number to an event ID string: 101.0 and 101.7 both become '101'.

    Null and NaN become '0'. Values that overflow a 64-bit integer become null.
    """
    number = F.coalesce(nan_to_null(number), F.lit(0.0))
    in_long_range = (number >= -(2.0**63)) & (number < 2.0**63)
    return F.when(in_long_range, number.try_cast("long").cast("string"))


def concat_key(left: Column, right: Column) -> Column:
    """Concatenate two IDs with an underscore, or return null if either is null. For display only: keys can collide."""
    return F.concat(left, F.lit("_"), right)
