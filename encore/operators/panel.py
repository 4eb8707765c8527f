"""Build the dense panel of customers, seasons and periods.

The panel has hundreds of rows per customer, nearly all for periods without activity, so it is never joined, sorted or
shuffled. Those operations run on season-level rows and active periods, and the inactive periods are generated in the
final step.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import (
    CUSTOMER_PERIOD,
    CUSTOMER_SEASON,
    CUSTOMER_SORT_KEY,
    INDEX,
    PANEL_KEY,
    PERIOD,
    SEASON,
    TENANT,
)
from encore.functions.periods import Frequency
from encore.functions.values import fill_null, flag
from encore.operators.activity import assign_periods
from encore.operators.history import cumulative_season_window
from encore.operators.joins import Dimension, union_by_name
from encore.operators.seasons import period_columns
from encore.parallel import get_shuffle_partitions


def repartition_by_customer(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash-partition rows by customer before they are exploded.

    The partition count is explicit because adaptive query execution would size partitions from the unexploded rows.
    """
    return rows.repartition(
        tasks or get_shuffle_partitions(rows.sparkSession), *CUSTOMER_SORT_KEY
    )


def assign_seasons(period_totals: DataFrame, spans: Dimension) -> DataFrame:
    """Map per-period totals to their season and period index, dropping periods outside any season."""
    value_cols = [name for name in period_totals.columns if name not in CUSTOMER_PERIOD]
    periods = F.sequence(
        "first_period", F.col("first_period") + F.col("period_count") - 1
    )
    calendar = Dimension(
        spans.rows.select(TENANT, SEASON, F.posexplode(periods).alias(INDEX, PERIOD))
    )
    return calendar.attach(period_totals, [TENANT, PERIOD]).select(
        *PANEL_KEY, *value_cols
    )


def lay_out(
    season_rows: DataFrame,
    activity: DataFrame,
    frequency: Frequency,
    quiet_values: Mapping[str, object],
    running: Sequence[str] = (),
    only: Column | None = None,
    tasks: int | None = None,
    all_activity: bool = False,
) -> DataFrame:
    """Expand each season row to one row per period of its span, with the measures from ``activity``.

    Each season gets a header row at index 0, plus one row per active period. Running totals are computed on these
    sparse rows, and each row is then forward-filled up to the next.

    Args:
        season_rows: One row per customer and season, with its span columns. A row without a span is kept once,
            with null period columns.
        activity: At most one row per panel key.
        frequency: The period frequency of the panel.
        quiet_values: Maps each measure in ``activity`` to its default where it has no value.
        running: Measures to accumulate. Each measure X gets ``cumulative_X`` over the customer's whole panel and
            ``cumulative_season_X`` within the season. Both are null where X is null, and resume afterwards.
        only: If set, emit only the period at this index for each season row, or no row where it is null.
        tasks: Overrides the session's shuffle partition count.
        all_activity: If true, ``cumulative_X`` also includes activity from seasons missing from ``season_rows``,
            so the caller can omit seasons whose periods it does not need.
    """
    season_cols = [name for name in season_rows.columns if name not in CUSTOMER_SEASON]
    headers = season_rows.select(
        *CUSTOMER_SEASON, F.struct(*season_cols).alias("_season")
    )
    sparse_df = repartition_by_customer(
        union_by_name([headers, activity.select(*PANEL_KEY, *quiet_values)]), tasks
    )
    sparse_df = sparse_df.withColumns(
        {
            name: fill_null(F.col(name), default)
            for name, default in quiet_values.items()
        }
    )

    # A header row's index is still null, so it sorts before its season's activity.
    season_window = Window.partitionBy(*CUSTOMER_SORT_KEY, SEASON).orderBy(INDEX)
    lifetime_window = Window.partitionBy(*CUSTOMER_SORT_KEY).orderBy(SEASON, INDEX)
    season_to_date, lifetime_to_date = (
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for window in (season_window, lifetime_window)
    )
    season_exprs = {
        "_season": F.first("_season").over(season_to_date),
        "_next_step": F.lead(INDEX).over(season_window),
        **{
            f"cumulative_season_{name}": F.sum(name).over(season_to_date)
            for name in running
        },
    }
    lifetime_exprs = {
        f"cumulative_{name}": F.sum(name).over(lifetime_to_date) for name in running
    }
    has_season_row = F.col("_season").isNotNull()
    if all_activity:
        sparse_df = (
            sparse_df.withColumns(lifetime_exprs)
            .withColumns(season_exprs)
            .filter(has_season_row)
        )
    else:
        sparse_df = (
            sparse_df.withColumns(season_exprs)
            .filter(has_season_row)
            .withColumns(lifetime_exprs)
        )
    sparse_df = sparse_df.select("*", "_season.*").withColumnRenamed(INDEX, "_step")

    # Drop the header row if its season has activity in period 0.
    sparse_df = sparse_df.filter(~F.col("_next_step").eqNullSafe(0))
    first_index = fill_null(F.col("_step"), 0)
    last_index = F.coalesce("_next_step", "period_count") - 1
    if only is None:
        panel = sparse_df.withColumn(
            INDEX, F.explode_outer(F.sequence(first_index, last_index))
        )
    else:
        panel = sparse_df.filter(only.between(first_index, last_index)).withColumn(
            INDEX, only
        )
    measures = _mask_inactive_periods(quiet_values, running)
    return panel.withColumns({**measures, **period_columns(frequency)}).drop(
        "_season", "_step", "_next_step"
    )


def _mask_inactive_periods(
    quiet_values: Mapping[str, object], running: Sequence[str]
) -> dict[str, Column]:
    """Reset forward-filled measures to their defaults, and null out running totals wherever the measure is null."""
    is_active = F.col(INDEX) == F.col("_step")
    columns = {
        name: F.when(is_active, F.col(name)).otherwise(default)
        for name, default in quiet_values.items()
    }
    for name in running:
        if quiet_values[name] is None:
            for cumulative_col in (f"cumulative_{name}", f"cumulative_season_{name}"):
                columns[cumulative_col] = F.when(
                    is_active & F.col(name).isNotNull(), F.col(cumulative_col)
                )
    return columns


def attach_period_aggregates(
    season_rows: DataFrame,
    spans: Dimension,
    facts: DataFrame,
    timestamp_col: str,
    aggregates: Mapping[str, Column],
    frequency: Frequency,
    fill_values: Mapping[str, object] | None = None,
) -> DataFrame:
    """Expand ``season_rows`` to periods and add custom aggregates from any timestamped fact table.

    ``aggregates`` maps output names to aggregate expressions over ``facts``, whose ``timestamp_col`` determines the
    period. ``fill_values`` maps output names to the values that replace their nulls.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    period_totals = (
        assign_periods(facts, timestamp_col, frequency)
        .groupBy(*CUSTOMER_PERIOD)
        .agg(*agg_exprs)
    )
    defaults = {name: (fill_values or {}).get(name) for name in aggregates}
    return lay_out(
        season_rows, assign_seasons(period_totals, spans), frequency, defaults
    )


def with_purchase_period(season_rows: DataFrame, frequency: Frequency) -> DataFrame:
    """Add the period index of each season's purchase, and its running mean over the customer's seasons.

    A purchase at or before the season start is assigned to period 0. For any other purchase outside the season's
    periods, both the index and that season's mean are null.
    """
    purchased_at = F.col("date_purchased")
    index = frequency.period_of(purchased_at) - F.col("first_period")
    purchase_index = F.when(purchased_at <= F.col("current_season_start"), 0).when(
        index.between(0, F.col("period_count") - 1), index
    )
    mean_index = F.when(
        F.col("purchase_index").isNotNull(),
        F.avg("purchase_index").over(cumulative_season_window()),
    )
    return season_rows.withColumn("purchase_index", purchase_index).withColumn(
        "rolling_mean_freq_of_purchase", mean_index
    )


def with_purchase_timing(panel: DataFrame) -> DataFrame:
    """Flag the purchase period and add each period's distance from the customer's mean purchase period.

    Despite its name, ``bought_next_season_this_week`` refers to the purchase of the row's own season.
    """
    purchased_in_period = F.col("date_purchased").between(
        F.col("start_of_freq"), F.col("end_of_freq")
    )
    return panel.withColumns(
        {
            "bought_next_season_this_week": flag(purchased_in_period),
            "freq_of_purchase": flag(F.col(INDEX) == F.col("purchase_index")),
            "freq_distance_from_average_purchase_freq": F.abs(
                F.col(INDEX) - F.col("rolling_mean_freq_of_purchase")
            ),
        }
    )
