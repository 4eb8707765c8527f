"""Build the season calendar that all features are aligned to."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import INDEX, PERFORMANCE, SEASON, TENANT, TENANT_SEASON
from encore.functions.periods import Frequency
from encore.functions.times import plus_days, elapsed_days
from encore.operators.tickets import distinct_subscription_keys

DEFAULT_SEASON_DAYS = 365.0


def subscribed_performances(performances: DataFrame, history: DataFrame) -> DataFrame:
    """Return the performances with at least one subscription ticket."""
    return performances.join(
        distinct_subscription_keys(history, PERFORMANCE), list(PERFORMANCE), "left_semi"
    )


def season_bounds(performances: DataFrame) -> DataFrame:
    """Compute each season's first and last performance times and the start of the tenant's next season.

    The latest season's length is estimated as the mean of the tenant's earlier seasons, or one year if there are
    none. The window functions run on only one row per season.
    """
    window = Window.partitionBy(TENANT)
    start = F.col("current_season_start")
    next_start = F.col("next_season_start")
    return (
        performances.groupBy(*TENANT_SEASON)
        .agg(
            F.min("start_datetime").alias("current_season_start"),
            F.max("start_datetime").alias("current_season_end"),
        )
        .withColumn("next_season_start", F.lead(start).over(window.orderBy(SEASON)))
        .withColumn(
            "mean_gap_days",
            F.coalesce(
                F.avg(elapsed_days(start, next_start)).over(window),
                F.lit(DEFAULT_SEASON_DAYS),
            ),
        )
        .withColumn("is_estimated", next_start.isNull())
        .withColumn(
            "next_season_start",
            F.coalesce(next_start, plus_days(start, F.col("mean_gap_days"))),
        )
    )


def season_spans(bounds: DataFrame, frequency: Frequency) -> DataFrame:
    """Compute the first full period and the number of full periods between each season's start and the next.

    A period that straddles two seasons belongs to neither, and seasons without a full period are dropped.
    """
    first_period = frequency.first_period_from(F.col("current_season_start"))
    period_count = frequency.period_of(F.col("next_season_start")) - first_period
    return bounds.select(
        *TENANT_SEASON,
        "current_season_start",
        "current_season_end",
        first_period.alias("first_period"),
        period_count.alias("period_count"),
    ).filter(F.col("period_count") > 0)


def period_columns(frequency: Frequency) -> dict[str, Column]:
    """Return the calendar columns derived from a row's period index and its season's ``first_period``.

    A period's data is complete only after it ends, so it is used for predictions in the following period.
    """
    period = F.col("first_period") + F.col(INDEX)
    return {
        "season_freq_index_prediction_freq": F.col(INDEX) + 1,
        "start_of_freq": frequency.start(period),
        "end_of_freq": frequency.end(period),
    }


def expand_to_periods(season_rows: DataFrame, frequency: Frequency) -> DataFrame:
    """Explode to one row per period of each season span. A row without a span is kept once, with null periods."""
    indexes = F.sequence(F.lit(0), F.col("period_count") - 1)
    return season_rows.withColumn(INDEX, F.explode_outer(indexes)).withColumns(
        period_columns(frequency)
    )
