"""Training and scoring cohorts, and point-in-time scoring snapshots.

A tenant's latest season with sales is the one on sale, and the year before it is the current season. Earlier seasons
are complete: subscribers who have not renewed them count as lapsed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.columns import BOUGHT, FEATURE_SET, INDEX, LABEL, SEASON, TENANT_SEASON
from encore.functions.periods import Frequency
from encore.functions.times import timestamp_literal
from encore.operators.joins import Dimension

TRAIN, SCORE = "train", "score"


def is_current_subscriber() -> Column:
    """Check whether a grid or panel row is for the current season and has a purchase."""
    return (F.col(BOUGHT) == 1) & (F.col(SEASON) == F.col("last_season") - 1)


def is_past_subscriber() -> Column:
    """Check whether a grid or panel row is for a purchased season whose renewal outcome is final."""
    return (F.col(BOUGHT) == 1) & (F.col(SEASON) <= F.col("last_season") - 2)


def _has_known_label() -> Column:
    """Check whether the label is final. In the current season only renewals are, as others may still renew."""
    return is_past_subscriber() | (is_current_subscriber() & (F.col(LABEL) == 1))


def is_training_row() -> Column:
    """Check whether a panel row has a known label and its period started after the purchase."""
    return _has_known_label() & (F.col("date_purchased") < F.col("start_of_freq"))


def with_set_sizes(season_rows: DataFrame, frequency: Frequency) -> DataFrame:
    """Add the ``train_rows`` and ``score_rows`` counts for each season row without expanding it into periods."""
    period_count = F.col("period_count")
    purchased_at = F.col("date_purchased")
    periods_through_purchase = F.greatest(
        frequency.period_of(purchased_at) - F.col("first_period") + 1, F.lit(0)
    )
    train_count = F.when(
        _has_known_label() & purchased_at.isNotNull(),
        period_count - periods_through_purchase,
    )
    score_count = F.when(
        is_current_subscriber(), F.coalesce(period_count, F.lit(1))
    ).otherwise(0)
    return season_rows.withColumns(
        {"train_rows": F.greatest(train_count, F.lit(0)), "score_rows": score_count}
    )


def feature_sets(panel: DataFrame) -> DataFrame:
    """Build the training and scoring sets in one pass, tagged by ``feature_set``. A row may be in both."""
    set_names = F.array(
        F.when(is_training_row(), TRAIN), F.when(is_current_subscriber(), SCORE)
    )
    # Spark pushes this filter down to the season rows, before they are expanded into periods.
    subscribers = panel.filter(is_past_subscriber() | is_current_subscriber())
    return subscribers.select(F.explode(set_names).alias(FEATURE_SET), "*").filter(
        F.col(FEATURE_SET).isNotNull()
    )


def last_finished_period(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the season and index of the period before the one containing ``as_of``, per tenant.

    A tenant is omitted if ``as_of`` falls in a season's first period or outside ``periods``.
    """
    current = periods.filter(
        timestamp_literal(as_of).between(F.col("start_of_freq"), F.col("end_of_freq"))
        & (F.col(INDEX) > 0)
    )
    return current.select(*TENANT_SEASON, (F.col(INDEX) - 1).alias(INDEX)).distinct()


def snapshot(scoring_set: DataFrame, as_of: datetime) -> DataFrame:
    """Return each current subscriber's row for the last completed period, with ``scoring_date`` set to ``as_of``."""
    last_period = Dimension.stored(last_finished_period(scoring_set, as_of), "finished")
    snapshot_df = last_period.attach(scoring_set, (*TENANT_SEASON, INDEX), "left_semi")
    return snapshot_df.withColumn("scoring_date", timestamp_literal(as_of))
