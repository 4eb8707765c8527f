"""Audits of the feature job's inputs: excluded rows, late-arriving data, heavy hitters and message reach."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import (
    ACCOUNT,
    CATEGORY,
    CUSTOMER,
    IDENTITY,
    LOADED_AT,
    PERFORMANCE,
    PERIOD,
    SEASON,
    TENANT,
    TICKET,
)
from encore.functions.codes import is_engaged
from encore.functions.periods import FREQUENCIES, Frequency
from encore.functions.values import all_not_null, total
from encore.operators.joins import Dimension, join_lookup, union_by_name
from encore.operators.ranking import top_n_per_group
from encore.sources.schemas import TIME_COLUMNS

# 2**14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def purchase_exclusions(
    purchases: DataFrame, tickets: DataFrame, categorised: DataFrame, product_line: str
) -> DataFrame:
    """Count purchases and sum their prices by the first reason for exclusion from the product line's features.

    The features count 'kept' purchases once, and 'multiplied' purchases once per matching row in the category sheet.
    """
    listing_count = F.count_if(F.col(CATEGORY) == product_line)
    exclusion_reason = (
        F.when(F.count(CATEGORY) == 0, "no_category")
        .when(listing_count == 0, "other_category")
        .when(F.count("start_datetime") == 0, "undated_performance")
    )
    shows = categorised.groupBy(*PERFORMANCE).agg(
        listing_count.alias("listings"), exclusion_reason.alias("problem")
    )
    joined = join_lookup(
        purchases, tickets.withColumn("subscribed", F.lit(True)), TICKET, "left"
    )
    status = (
        F.when(F.isnull("subscribed"), "not_subscription")
        .when(F.isnull("listings"), "unknown_performance")
        .when(all_not_null("problem"), F.col("problem"))
        .when(F.isnull(IDENTITY), "no_customer")
        .when(F.col("listings") > 1, "multiplied")
        .otherwise("kept")
    )
    grouped = (
        Dimension(shows)
        .attach(joined, PERFORMANCE, "left")
        .groupBy(TENANT, status.alias("verdict"))
    )
    return grouped.agg(
        F.count("*").alias("row_count"), total("price").alias("price_total")
    )


def activity_exclusions(
    facts: Mapping[str, DataFrame],
    subscribers: DataFrame,
    spans: DataFrame,
    frequency: Frequency,
) -> DataFrame:
    """Count each fact table's rows and distinct customers by the first reason for exclusion from the panel."""
    fact_periods = union_by_name(
        df.select(
            F.lit(table).alias("table_name"),
            *CUSTOMER,
            frequency.period_of(F.col(TIME_COLUMNS[table])).alias(PERIOD)
        )
        for table, df in facts.items()
    )
    # Pre-aggregate to a few rows per customer to avoid skew in the subscriber join.
    per_customer = (
        Dimension(_covered_periods(spans))
        .attach(fact_periods, [TENANT, PERIOD], "left")
        .groupBy(
            "table_name",
            *CUSTOMER,
            all_not_null(IDENTITY, PERIOD).alias("has_key"),
            "in_season"
        )
        .agg(F.count("*").alias("rows"))
    )
    subscriber_keys = (
        subscribers.select(*CUSTOMER).distinct().withColumn("subscribed", F.lit(True))
    )
    status = (
        F.when(~F.col("has_key"), "no_key")
        .when(F.isnull("subscribed"), "not_a_subscriber")
        .when(F.isnull("in_season"), "outside_calendar")
        .when(F.col("in_season"), "counted")
        .otherwise("between_seasons")
    )
    grouped = per_customer.join(subscriber_keys, list(CUSTOMER), "left").groupBy(
        "table_name", TENANT, status.alias("verdict")
    )
    return grouped.agg(
        F.sum("rows").alias("row_count"), F.count_distinct(IDENTITY).alias("customers")
    )


def _covered_periods(spans: DataFrame) -> DataFrame:
    """Generate every period from a tenant's first to its last, with ``in_season`` false between seasons."""
    season_end = F.col("first_period") + F.col("period_count")
    next_season_start = F.coalesce(
        F.lead("first_period").over(Window.partitionBy(TENANT).orderBy(SEASON)),
        season_end,
    )
    return (
        spans.withColumn("next_first", next_season_start)
        .withColumn(
            PERIOD, F.explode(F.sequence("first_period", F.col("next_first") - 1))
        )
        .select(TENANT, PERIOD, (F.col(PERIOD) < season_end).alias("in_season"))
    )


def arrival_delays(facts: Mapping[str, DataFrame], frequency: Frequency) -> DataFrame:
    """Count each table's timestamped rows by ingestion delay in periods, with the cumulative share loaded.

    A period is scored during the next one, so rows that are two or more periods late were missing from that score.
    """

    def compute_delays(table: str, df: DataFrame) -> DataFrame:
        time_col = TIME_COLUMNS[table]
        delay = frequency.period_of(F.col(LOADED_AT)) - frequency.period_of(
            F.col(time_col)
        )
        dated = df.filter(all_not_null(time_col))
        return dated.select(
            F.lit(table).alias("table_name"),
            TENANT,
            F.greatest(delay, F.lit(0)).alias("periods_late"),
        )

    delays = union_by_name(compute_delays(table, df) for table, df in facts.items())
    window = Window.partitionBy("table_name", TENANT)
    cum_share = F.sum("row_count").over(window.orderBy("periods_late")) / F.sum(
        "row_count"
    ).over(window)
    return (
        delays.groupBy(*delays.columns)
        .agg(F.count("*").alias("row_count"))
        .withColumn("share_arrived", cum_share)
    )


def heavy_accounts(history: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the accounts with at least ``min_percent`` of their tenant's ticket history rows.

    Counts are exact, since partial aggregation already reduces a hot account to one row per task. Only the top
    accounts that could reach the threshold are compared with the tenant's total.
    """
    with_account = history.filter(all_not_null(ACCOUNT))
    account_counts = with_account.groupBy(TENANT, ACCOUNT).agg(
        F.count("*").alias("estimated_rows")
    )
    tenant_counts = account_counts.groupBy(TENANT).agg(
        F.sum("estimated_rows").alias("tenant_rows")
    )
    top_accounts = top_n_per_group(
        account_counts,
        [TENANT],
        [F.desc("estimated_rows")],
        math.ceil(100 / min_percent),
        "place",
    )
    heavy_hitters = top_accounts.join(tenant_counts, TENANT).filter(
        F.col("estimated_rows") * 100 >= F.col("tenant_rows") * min_percent
    )
    return heavy_hitters.select(TENANT, ACCOUNT, "tenant_rows", "estimated_rows")


def message_reach(messages: DataFrame) -> DataFrame:
    """Estimate the distinct customers reached and engaged per week, per year and overall.

    HyperLogLog sketches are built once per (week, year) pair, then merged to produce each of the three grains.
    """
    event_time = F.col("datetime")
    customer_hash = F.xxhash64(IDENTITY)
    grains = {"week": FREQUENCIES["W"], "year": FREQUENCIES["Y"]}
    sketches = (
        messages.filter(all_not_null(IDENTITY, "datetime"))
        .groupBy(
            TENANT,
            *(
                grain.start(grain.period_of(event_time)).alias(name)
                for name, grain in grains.items()
            )
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(customer_hash, _HLL_LG_CONFIG_K).alias("reached"),
            F.hll_sketch_agg(
                F.when(is_engaged(), customer_hash), _HLL_LG_CONFIG_K
            ).alias("engaged"),
        )
    )
    return (
        sketches.withColumn("all", F.lit(None).cast("timestamp_ntz"))
        .unpivot(
            [TENANT, "rows", "reached", "engaged"],
            [*grains, "all"],
            "grain",
            "period_start",
        )
        .groupBy(TENANT, "grain", "period_start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("reached")).alias(
                "customers_reached"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("engaged")).alias(
                "customers_engaged"
            ),
        )
    )
