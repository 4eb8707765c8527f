"""Select logged renewal scores, join them to outcomes and format them for publishing.

Despite its name, the published risk score is the probability of renewal: higher is better.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import (
    ATTRIBUTE,
    CUSTOMER,
    CUSTOMER_SEASON,
    LABEL,
    PROBABILITY,
    PRODUCT_LINE,
    RISK_SCORE,
    SEASON,
    TARGET,
    TENANT,
)
from encore.functions.values import probability_bin
from encore.operators.cohorts import is_current_subscriber, is_past_subscriber
from encore.operators.joins import Dimension

SCORE_KEY = (*CUSTOMER, PRODUCT_LINE, "scoring_date")
SCORE_COLUMNS = (*CUSTOMER, PRODUCT_LINE, SEASON, "scoring_date", RISK_SCORE)


def attribute_name(product_line: str) -> str:
    """Return the profile attribute name under which a product line's scores are published."""
    return f"{product_line.lower()}_{RISK_SCORE}"


def override_if_renewed(has_renewed: Column, probability: Column) -> Column:
    """Return the score to publish: 1 for customers who have already renewed, otherwise the predicted probability."""
    return F.when(has_renewed, 1.0).otherwise(probability)


def to_scores(score_log: DataFrame) -> DataFrame:
    """Convert logged probabilities to the schema shared by all score tables."""
    return score_log.withColumnRenamed(PROBABILITY, RISK_SCORE).select(*SCORE_COLUMNS)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep scores between 0 and 1. Failed predictions are logged as null, NaN or -1."""
    return scores.filter(F.col(RISK_SCORE).between(0, 1))


def _select_run(scores: DataFrame, agg_func: Callable[[str], Column]) -> DataFrame:
    runs = scores.groupBy(TENANT, PRODUCT_LINE).agg(
        agg_func("scoring_date").alias("scoring_date")
    )
    return (
        Dimension.stored(runs, "runs")
        .attach(scores, runs.columns, "left_semi")
        .select(*SCORE_COLUMNS)
        .distinct()
    )


def get_earliest_runs(scores: DataFrame) -> DataFrame:
    """Return deduplicated scores from the earliest run of each tenant and product line."""
    return _select_run(scores, F.min)


def get_latest_runs(scores: DataFrame) -> DataFrame:
    """Return deduplicated scores from the latest run of each tenant and product line."""
    return _select_run(scores, F.max)


def get_latest_per_season(scores: DataFrame, product_line: str) -> DataFrame:
    """Return the latest valid score per customer and season as ``probability``, ignoring later failed predictions."""
    valid_scores = filter_valid_scores(scores).filter(
        F.col(PRODUCT_LINE) == product_line
    )
    return valid_scores.groupBy(*CUSTOMER_SEASON).agg(
        F.max("scoring_date").alias("scoring_date"),
        F.max_by(RISK_SCORE, "scoring_date").alias(PROBABILITY),
    )


def join_outcomes(grid: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Join ``latest_scores`` to the renewal outcomes of completed seasons, added as ``target``."""
    outcomes = grid.filter(is_past_subscriber()).select(
        *CUSTOMER_SEASON, F.col(LABEL).alias(TARGET)
    )
    return latest_scores.join(outcomes, list(CUSTOMER_SEASON))


def current_scores(grid: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Left join current subscribers' grid rows to ``latest_scores``, overriding the score for known renewals."""
    logged_scores = latest_scores.select(
        *CUSTOMER_SEASON, F.col(PROBABILITY).alias("logged_probability")
    )
    subscribers = grid.filter(is_current_subscriber()).join(
        logged_scores, list(CUSTOMER_SEASON), "left"
    )
    return subscribers.withColumn(
        RISK_SCORE, override_if_renewed(F.col(LABEL) == 1, F.col("logged_probability"))
    )


def to_profile_attributes(scores: DataFrame) -> DataFrame:
    """Return the latest valid score per customer and product line as a profile attribute.

    Ties on scoring date are broken by the highest score.
    """
    attributes = filter_valid_scores(scores).withColumn(
        "attr_name", F.concat(F.lower(PRODUCT_LINE), F.lit(f"_{RISK_SCORE}"))
    )
    latest_score = F.max(
        F.struct(
            F.col("scoring_date").alias("updated_at"),
            F.col(RISK_SCORE).alias("attr_value"),
        )
    )
    latest_attributes = attributes.groupBy(*ATTRIBUTE).agg(latest_score.alias("winner"))
    return latest_attributes.select(
        *ATTRIBUTE, "winner.attr_value", "winner.updated_at"
    )


def with_previous_score(score_history: DataFrame) -> DataFrame:
    """Add the previous run's score within the same season. Expects at most one row per customer and run."""
    run_window = Window.partitionBy(*CUSTOMER_SEASON, PRODUCT_LINE).orderBy(
        "scoring_date"
    )
    return score_history.withColumn(
        "previous_score", F.lag(RISK_SCORE).over(run_window)
    )


def run_drift(scores: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute each run's scored and failed counts, mean score and score drift from the previous run.

    Drift is the population stability index (PSI) over equal-width bins; values above 0.25 are commonly considered
    large. A pseudocount of 0.5 is added to each bin so that an empty bin does not make the PSI infinite.
    """
    score = F.when(F.col(RISK_SCORE).between(0, 1), F.col(RISK_SCORE))
    score_bin = F.when(score.isNotNull(), probability_bin(score, num_bins))
    shares = (
        (F.count_if(score_bin == i) + 0.5) / (F.count(score) + num_bins / 2)
        for i in range(num_bins)
    )
    run_stats = (
        scores.distinct()
        .groupBy(TENANT, PRODUCT_LINE, "scoring_date")
        .agg(
            F.count(score).alias("scored"),
            F.count_if(score.isNull()).alias("failed"),
            F.avg(score).alias("mean_score"),
            F.array(*shares).alias("shares"),
        )
    )
    lagged_shares = F.lag("shares").over(
        Window.partitionBy(TENANT, PRODUCT_LINE).orderBy("scoring_date")
    )
    current = F.col("shares")
    previous = F.col("earlier_shares")
    psi = sum(
        (current[i] - previous[i]) * F.log(current[i] / previous[i])
        for i in range(num_bins)
    )
    drift_df = run_stats.withColumn("earlier_shares", lagged_shares).withColumn(
        "stability_index", psi
    )
    return drift_df.drop("shares", "earlier_shares")
