"""Build the customer-by-season grid with the renewal label and purchase history features.

A customer has one row per season, so every window and list here is bounded by the number of years.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from encore.columns import (
    BOUGHT,
    CUSTOMER_SEASON,
    CUSTOMER_SORT_KEY,
    LABEL,
    SEASON,
    TENANT,
    TENANT_SEASON,
)
from encore.functions.values import flag
from encore.operators.joins import Dimension


def customer_season_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by season."""
    return Window.partitionBy(*CUSTOMER_SORT_KEY).orderBy(SEASON)


def cumulative_season_window() -> WindowSpec:
    """Return a window over a customer's seasons up to and including the current row."""
    return customer_season_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def sold_seasons(rollup: DataFrame) -> DataFrame:
    """Return the distinct seasons in which each tenant had sales."""
    return rollup.select(*TENANT_SEASON).distinct()


def build_season_grid(rollup: DataFrame) -> DataFrame:
    """Build one row per buyer and tenant season, labelled with whether the buyer purchased the next season.

    ``rollup`` has one row per purchased customer season and is read twice; its values are null in seasons the
    customer did not purchase. Years with no sales are skipped. The label is null in the tenant's ``last_season``.
    """
    value_cols = [name for name in rollup.columns if name not in CUSTOMER_SEASON]
    purchases_by_season = F.map_from_entries(
        F.collect_list(F.struct(SEASON, F.struct(*value_cols)))
    )
    buyers = rollup.groupBy(*CUSTOMER_SORT_KEY).agg(purchases_by_season.alias("bought"))
    season_purchase = F.try_element_at("bought", SEASON)
    grid = Dimension.stored(sold_seasons(rollup), "seasons").attach(buyers, [TENANT])
    full_window = customer_season_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return grid.select(
        *CUSTOMER_SEASON,
        *(season_purchase[name].alias(name) for name in value_cols),
        flag(season_purchase.isNotNull()).alias(BOUGHT),
    ).withColumns(
        {
            LABEL: F.lead(BOUGHT).over(customer_season_window()),
            "last_season": F.max(SEASON).over(full_window),
        }
    )


def with_purchase_history(grid: DataFrame) -> DataFrame:
    """Add each customer's cumulative count of purchased seasons, spend, means and sample variances.

    In seasons with no purchase, means and variances carry forward, while spend is null until the next purchase.
    """
    window = cumulative_season_window()
    columns = {
        "rolling_seasons_bought": F.sum(BOUGHT).over(window),
        "rolling_price_sum": F.when(F.col(BOUGHT) == 1, F.sum("price").over(window)),
    }
    for name in ("price", "purchase_days"):
        columns[f"rolling_{name}_mean"] = F.avg(name).over(window)
        columns[f"rolling_{name}_variance"] = F.var_samp(name).over(window)
    return grid.withColumns(columns)


def with_year_over_year(grid: DataFrame, true_lead_delta: bool = False) -> DataFrame:
    """Add the previous season's spend, ticket count and lead time, and their year-over-year deltas.

    By default, the model input ``purchase_days_yearly_delta`` is 0 if the lead time is known and null otherwise.
    Set ``true_lead_delta`` to use the actual delta, which is always available in ``purchase_days_true_delta``.
    """
    price = F.col("price")
    tickets = F.col("tickets_bought")
    days = F.col("purchase_days")
    prev_price, prev_tickets, prev_days = (
        F.lag(value).over(customer_season_window()) for value in (price, tickets, days)
    )
    return grid.withColumns(
        {
            "last_years_price": prev_price,
            "tickets_bought_last_year": prev_tickets,
            "last_years_purchase_days": prev_days,
            "price_yearly_delta": price - prev_price,
            "tickets_bought_yearly_delta": tickets - prev_tickets,
            "purchase_days_yearly_delta": (
                days - prev_days if true_lead_delta else F.when(days.isNotNull(), 0.0)
            ),
            "purchase_days_true_delta": days - prev_days,
        }
    )
