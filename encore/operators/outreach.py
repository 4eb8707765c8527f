"""Sales outreach reports: call lists, revenue forecasts and last-touch attribution for renewals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import (
    BOUGHT,
    CUSTOMER,
    CUSTOMER_SEASON,
    IDENTITY,
    LABEL,
    RISK_SCORE,
    TENANT,
)
from encore.functions.codes import is_connected
from encore.functions.times import elapsed_days
from encore.functions.values import all_not_null, total
from encore.operators.history import customer_season_window
from encore.operators.joins import join_lookup
from encore.operators.ranking import top_n_per_group


def call_list(
    current_scores: DataFrame, touchpoints: DataFrame, max_calls: int = 100
) -> DataFrame:
    """Return each tenant's top unrenewed subscribers by revenue at risk, with their last successful contact time."""
    unrenewed = current_scores.filter(
        (F.col(LABEL) == 0) & all_not_null(RISK_SCORE)
    ).select(
        *CUSTOMER,
        "price",
        RISK_SCORE,
        (F.col("price") * (1 - F.col(RISK_SCORE))).alias("revenue_at_risk"),
    )
    ranked = top_n_per_group(
        unrenewed,
        [TENANT],
        [F.desc("revenue_at_risk"), F.asc(IDENTITY)],
        max_calls,
        "call_rank",
    )
    contacts = touchpoints.filter(is_connected()).groupBy(*CUSTOMER)
    return ranked.join(
        contacts.agg(F.max("create_datetime").alias("last_connected_at")),
        list(CUSTOMER),
        "left",
    )


def expected_revenue(current_scores: DataFrame) -> DataFrame:
    """Forecast renewals and revenue by number of seasons purchased, assuming renewals are at current spend."""
    score = F.col(RISK_SCORE)
    return current_scores.groupBy(
        TENANT, F.col("rolling_seasons_bought").alias("seasons_bought")
    ).agg(
        F.count("*").alias("subscribers"),
        F.sum(LABEL).alias("renewed"),
        F.count_if(score.isNull()).alias("unscored"),
        F.sum("price").alias("current_revenue"),
        total(score).alias("expected_renewals"),
        total(score * F.col("price")).alias("expected_revenue"),
    )


def last_contact_before_renewal(grid: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Join each dated renewal to the latest staff note strictly before it, breaking ties by highest ID, then type.

    This as-of join uses a max aggregate instead of a sort, so a customer with millions of notes is reduced map-side.
    Each note joins to at most one renewal per season.
    """
    renewals = (
        grid.withColumn("had_previous", F.lag(BOUGHT).over(customer_season_window()))
        .filter((F.col("had_previous") == 1) & all_not_null("date_purchased"))
        .select(*CUSTOMER_SEASON, "date_purchased")
    )
    prior_notes = join_lookup(touchpoints, renewals, CUSTOMER).filter(
        F.col("create_datetime") < F.col("date_purchased")
    )
    note = F.struct("create_datetime", "note_id", "touchpoint_type")
    latest_notes = prior_notes.groupBy(*CUSTOMER_SEASON).agg(F.max(note).alias("note"))
    return renewals.join(latest_notes, list(CUSTOMER_SEASON), "left").select(
        *renewals.columns,
        "note.note_id",
        "note.touchpoint_type",
        "note.create_datetime",
        elapsed_days(F.col("note.create_datetime"), F.col("date_purchased")).alias(
            "days_before"
        ),
    )
