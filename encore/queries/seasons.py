"""Queries for season boundaries, season calendars and customer purchases per season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import (
    BOUGHT,
    CUSTOMER_SEASON,
    HISTORY_INPUTS,
    INDEX,
    LABEL,
    SEASON,
    TENANT,
    TENANT_SEASON,
    YEAR_OVER_YEAR_INPUTS,
)
from encore.functions.codes import PRODUCT_LINES
from encore.functions.periods import FREQUENCIES, get_frequency
from encore.operators import history, profiles, purchases, seasons
from encore.operators.joins import union_by_name
from encore.queries.common import build_feature_plan
from encore.settings import Settings
from encore.sources.extracts import Extracts
from encore.sources.scratch import materialize


def season_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's first and last subscribed performance and the next season's known or estimated start."""
    return build_feature_plan(spark, data_dir).bounds


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full weeks of each season, indexed from 0."""
    return build_feature_plan(spark, data_dir).calendar.select(
        *TENANT_SEASON,
        INDEX,
        "season_freq_index_prediction_freq",
        "start_of_freq",
        "end_of_freq",
        "current_season_start",
        "current_season_end",
    )


def season_calendar_frequencies(
    spark: SparkSession, data_dir: str, *, codes: Sequence[str] = tuple(FREQUENCIES)
) -> DataFrame:
    """Return the season calendar at each frequency, to help choose the panel's grain."""
    frequencies = {code: get_frequency(code) for code in codes}
    bounds = materialize(build_feature_plan(spark, data_dir).bounds, "bounds")
    return union_by_name(
        seasons.expand_to_periods(
            seasons.season_spans(bounds, frequency), frequency
        ).select(
            TENANT,
            F.lit(code).alias("freq"),
            SEASON,
            INDEX,
            "start_of_freq",
            "end_of_freq",
        )
        for code, frequency in frequencies.items()
    )


def customer_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, ticket count, lead time and first purchase per subscriber and season."""
    return purchases.season_rollup(build_feature_plan(spark, data_dir).purchases)


def recoded_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season spend for both product lines including subcategories, to show what the default excludes."""
    plan = build_feature_plan(spark, data_dir, Settings(recode_categories=True))
    return purchases.product_line_rollup(plan.purchases_of(*PRODUCT_LINES))


def renewal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current-season and next-season purchase flags for every subscriber and season."""
    return build_feature_plan(spark, data_dir).grid.select(
        *CUSTOMER_SEASON, BOUGHT, LABEL
    )


def purchase_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count, spend, means and variances of each customer's subscriptions."""
    return history.with_purchase_history(
        build_feature_plan(spark, data_dir).grid
    ).select(*CUSTOMER_SEASON, *HISTORY_INPUTS)


def year_over_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features that compare each customer's season with the previous season."""
    yoy_features = history.with_year_over_year(build_feature_plan(spark, data_dir).grid)
    return yoy_features.select(
        *CUSTOMER_SEASON, *YEAR_OVER_YEAR_INPUTS, "purchase_days_true_delta"
    )


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer profile features: flags, imputed categories and income bands."""
    return profiles.profile_features(Extracts(spark, data_dir)["customer_profiles"])
