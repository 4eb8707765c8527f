"""Enrich performances with their season and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import CATEGORY, PERFORMANCE, PRODUCT_LINE, SEASON
from encore.functions.codes import broad_category
from encore.functions.text import event_id_text
from encore.functions.values import nan_to_null


def normalise_sheet(category_sheet: DataFrame) -> DataFrame:
    """Convert the category sheet's numeric event IDs to the string format used by other tables."""
    numeric_id = F.col("new_event_id")
    return category_sheet.select(
        event_id_text(numeric_id).alias("event_id"),
        CATEGORY,
        nan_to_null(numeric_id).isNull().alias("id_was_missing"),
    )


def _with_season(performances: DataFrame) -> DataFrame:
    return performances.select(
        *PERFORMANCE, "start_datetime", F.year("start_datetime").alias(SEASON)
    )


def categorise(performances: DataFrame, category_sheet: DataFrame) -> DataFrame:
    """Return each performance once per matching sheet row, or once with a null category if unmatched."""
    with_season = _with_season(performances)
    joined = with_season.join(normalise_sheet(category_sheet), "event_id", "left")
    return joined.select(
        *with_season.columns,
        CATEGORY,
        broad_category(F.col(CATEGORY)).alias("recoded_category")
    )


def product_performances(
    performances: DataFrame,
    category_sheet: DataFrame,
    *product_lines: str,
    recode: bool = False
) -> DataFrame:
    """Return the performances in ``product_lines`` that have a start time, once per product line and sheet category.

    ``listings`` is the number of matching sheet rows, because a purchase is counted once for each. With ``recode``,
    subcategories such as 'Musicals' map to their broad product line; otherwise they match no product line.
    """
    product_line = broad_category(F.col(CATEGORY)) if recode else F.col(CATEGORY)
    listing_counts = (
        normalise_sheet(category_sheet)
        .withColumn(PRODUCT_LINE, product_line)
        .filter(F.col(PRODUCT_LINE).isin(*product_lines))
        .groupBy("event_id", PRODUCT_LINE, CATEGORY)
        .agg(F.count("*").alias("listings"))
    )
    return (
        _with_season(performances)
        .filter(F.col("start_datetime").isNotNull())
        .join(listing_counts, "event_id")
    )
