"""Renewal and retention reports over the customer-by-season grid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import (
    BOUGHT,
    CATEGORY_INPUTS,
    CUSTOMER_SEASON,
    INDEX,
    LABEL,
    PERIOD,
    PRODUCT_LINE,
    SEASON,
    TENANT,
    TENANT_SEASON,
    TICKET,
)
from encore.functions.periods import Frequency
from encore.functions.values import all_not_null, fill_null, total
from encore.operators.cohorts import is_past_subscriber
from encore.operators.history import customer_season_window, cumulative_season_window
from encore.operators.joins import join_lookup, union_by_name
from encore.operators.profiles import with_profiles


def _renewal_aggregates() -> list[Column]:
    return [
        F.count("*").alias("subscribers"),
        F.sum(LABEL).alias("renewed"),
        F.avg(LABEL).alias("renewal_rate"),
    ]


def renewal_rates(grid: DataFrame) -> DataFrame:
    """Aggregate subscribers, revenue and renewals per season. The latest season has no renewals yet, so gets null."""
    by_season = grid.filter(F.col(BOUGHT) == 1).groupBy(*TENANT_SEASON)
    return by_season.agg(*_renewal_aggregates(), F.sum("price").alias("revenue"))


def renewal_by_segment(grid: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute renewal rates in completed seasons for each level of each categorical profile feature."""
    subscribers = with_profiles(grid.filter(is_past_subscriber()), profiles)
    segments = subscribers.unpivot(
        [*TENANT_SEASON, LABEL], list(CATEGORY_INPUTS), "feature", "feature_level"
    )
    return segments.groupBy(*TENANT_SEASON, "feature", "feature_level").agg(
        *_renewal_aggregates()
    )


def renewal_by_attendance(
    grid: DataFrame, purchases: DataFrame, ticket_usage: DataFrame
) -> DataFrame:
    """Compute renewal rates in completed seasons by attendance band.

    The band (0 to 4) is the share of tickets that the subscriber used personally, rounded down to whole quarters.
    """
    tickets = purchases.select(*CUSTOMER_SEASON, "ticket_id").distinct()
    band = F.expr("int(4 * count_if(by_subscriber) div count(*))").alias(
        "attendance_band"
    )
    attendance = (
        join_lookup(tickets, ticket_usage, TICKET, "left")
        .groupBy(*CUSTOMER_SEASON)
        .agg(band)
    )
    subscribers = grid.filter(is_past_subscriber()).join(
        attendance, list(CUSTOMER_SEASON)
    )
    return subscribers.groupBy(*TENANT_SEASON, "attendance_band").agg(
        *_renewal_aggregates()
    )


def renewal_by_price_change(grid: DataFrame) -> DataFrame:
    """Compute renewal rates in completed seasons by the customer's season-over-season change in average ticket price.

    ``change_percent`` is the lower bound of a 10-percentage-point band; the bands at -50 and 50 are open-ended.
    Customers without a positive average price in both seasons are excluded.
    """
    price = F.col("average_ticket_price")
    previous_price = F.col("previous_price")
    band_index = F.floor(10 * (price - previous_price) / previous_price)
    band = (
        (10 * F.greatest(F.least(band_index, F.lit(5)), F.lit(-5)))
        .cast("int")
        .alias("change_percent")
    )
    return (
        grid.withColumn("previous_price", F.lag(price).over(customer_season_window()))
        .filter(is_past_subscriber() & (price > 0) & (previous_price > 0))
        .groupBy(TENANT, band)
        .agg(*_renewal_aggregates())
    )


def cohort_retention(grid: DataFrame) -> DataFrame:
    """Count retained and never-lapsed subscribers per season and ``cohort_season``, the season of first purchase."""
    first_season = F.min(F.when(F.col(BOUGHT) == 1, F.col(SEASON))).over(
        cumulative_season_window()
    )
    return (
        grid.withColumn("cohort_season", first_season)
        .filter(all_not_null("cohort_season"))
        .withColumn("never_paused", F.min(BOUGHT).over(cumulative_season_window()))
        .groupBy(TENANT, "cohort_season", SEASON)
        .agg(
            F.count("*").alias("cohort_size"),
            F.sum(BOUGHT).alias("subscribers"),
            F.sum("never_paused").alias("unbroken"),
            F.avg(BOUGHT).alias("retention_rate"),
        )
    )


def subscriber_flows(grid: DataFrame) -> DataFrame:
    """Count new, renewed, returned and lapsed customers per season, with their current and previous season revenue."""
    bought = F.col(BOUGHT) == 1
    bought_previous = F.lag(BOUGHT).over(customer_season_window()) == 1
    flow = (
        F.when(bought_previous & bought, "renewed")
        .when(bought_previous, "lapsed")
        .when(bought & (F.sum(BOUGHT).over(cumulative_season_window()) == 1), "new")
        .when(bought, "returned")
    )
    return (
        grid.withColumns(
            {
                "flow": flow,
                "previous_price": F.lag("price").over(customer_season_window()),
            }
        )
        .filter(all_not_null("flow"))
        .groupBy(*TENANT_SEASON, "flow")
        .agg(
            F.count("*").alias("customers"),
            total("price").alias("revenue"),
            total("previous_price").alias("previous_revenue"),
        )
    )


def renewal_pace(
    grid: DataFrame, calendar: DataFrame, frequency: Frequency
) -> DataFrame:
    """Count each season's subscribers who bought the next season, per period and cumulatively."""
    renewal_period = frequency.period_of(
        F.lead("date_purchased").over(customer_season_window())
    )
    subscribers = grid.withColumn(PERIOD, renewal_period).filter(
        (F.col(BOUGHT) == 1) & all_not_null(LABEL)
    )
    periods = calendar.select(
        *TENANT_SEASON, INDEX, frequency.period_of(F.col("start_of_freq")).alias(PERIOD)
    )

    # The union keeps all calendar periods, renewals outside the calendar, and non-renewers (with a null period).
    timeline = (
        union_by_name([subscribers.select(*TENANT_SEASON, PERIOD, BOUGHT), periods])
        .groupBy(*TENANT_SEASON, PERIOD)
        .agg(F.count(BOUGHT).alias("customers"), F.max(INDEX).alias(INDEX))
    )
    season_window = Window.partitionBy(*TENANT_SEASON)
    total_subscribers = F.sum("customers").over(season_window)
    cumulative_renewals = F.sum(F.when(all_not_null(PERIOD), F.col("customers"))).over(
        season_window.orderBy(PERIOD)
    )
    return timeline.select(
        *TENANT_SEASON,
        INDEX,
        total_subscribers.alias("subscribers"),
        F.col("customers").alias("renewed_this_week"),
        cumulative_renewals.alias("renewed_so_far"),
        F.try_divide(cumulative_renewals, total_subscribers).alias("renewed_share"),
    ).filter(all_not_null(INDEX) & (F.col("subscribers") > 0))


def product_line_states(purchases: DataFrame) -> DataFrame:
    """Return the product line each customer bought per season as ``state``, or 'Both' if they bought two."""
    product_lines = purchases.select(*CUSTOMER_SEASON, PRODUCT_LINE).distinct()
    state = F.when(F.count("*") == 1, F.min(PRODUCT_LINE)).otherwise("Both")
    return product_lines.groupBy(*CUSTOMER_SEASON).agg(state.alias("state"))


def line_migration(state_grid: DataFrame) -> DataFrame:
    """Count customers for each ``state`` transition between consecutive seasons."""
    from_state = F.col("state")
    to_state = F.col("next_state")
    return (
        state_grid.withColumn(
            "next_state", F.lead(from_state).over(customer_season_window())
        )
        .filter(all_not_null(LABEL) & (from_state.isNotNull() | to_state.isNotNull()))
        .withColumns(
            {
                "from_state": fill_null(from_state, "None"),
                "to_state": fill_null(to_state, "None"),
            }
        )
        .groupBy(*TENANT_SEASON, "from_state", "to_state")
        .agg(F.count("*").alias("customers"))
    )
