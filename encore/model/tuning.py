"""Cross-validated hyperparameter tuning for tree depth and learning rate."""

import itertools
import math
import time
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import PROBABILITY, TARGET, TENANT
from encore.errors import InsufficientHistoryError
from encore.model.boosting import binning_of, model_fitter
from encore.model.holdout import Holdout
from encore.model.splits import assign_fold
from encore.operators.joins import union_by_name
from encore.operators.metrics import probability_auc
from encore.parallel import run_concurrently
from encore.settings import BoostingParams

_DEPTHS = (2, 3, 4, 5, 6)
_LEARNING_RATES = (0.4, 0.2, 0.1, 0.05)


def candidate_settings(
    trials: int, base: BoostingParams = BoostingParams()
) -> list[BoostingParams]:
    """Select candidates from the (depth, learning rate) grid by farthest-point sampling, starting with ``base``."""
    selected = [(base.max_depth, base.learning_rate)]
    grid = sorted({*selected, *itertools.product(_DEPTHS, _LEARNING_RATES)})
    if not 1 <= trials <= len(grid):
        raise ValueError(f"the number of trials must be from 1 to {len(grid)}")

    def min_distance(pair: tuple[int, float]) -> float:
        return min(
            math.hypot(pair[0] - depth, math.log2(pair[1] / rate))
            for depth, rate in selected
        )

    while len(selected) < trials:
        selected.append(max(grid, key=min_distance))
    return [
        replace(base, max_depth=depth, learning_rate=rate) for depth, rate in selected
    ]


def cross_validate(
    holdout: Holdout,
    candidates: Sequence[BoostingParams],
    folds: int = 3,
    timeout: float | None = None,
) -> DataFrame:
    """Return each candidate's mean validation AUC, splitting the fit rows into folds by customer.

    Each candidate is one ``trial``, numbered from 1. After ``timeout`` seconds only the first trial continues, and
    incomplete trials are omitted. Each fold is binned once for all candidates with the same binning settings.
    """
    fit_df = holdout.require_history().fit_rows
    encoder = holdout.encoder
    spark = holdout.rows.sparkSession
    fold = assign_fold(folds, candidates[0].seed)
    fold_ids = _usable_folds(fit_df.select(fold, TARGET))
    start_time = time.monotonic()
    fitter_keys = list(
        itertools.product(dict.fromkeys(map(binning_of, candidates)), fold_ids)
    )
    prep_jobs = [
        partial(model_fitter, fit_df.filter(fold != fold_id), encoder, binning)
        for binning, fold_id in fitter_keys
    ]
    fitters = dict(zip(fitter_keys, run_concurrently(spark, prep_jobs)))

    def score_fold(trial: int, fold_id: int) -> DataFrame | None:
        if (
            trial > 1
            and timeout is not None
            and time.monotonic() - start_time > timeout
        ):
            return None
        params = candidates[trial - 1]
        model = fitters[binning_of(params), fold_id](params)
        metadata = {
            "trial": trial,
            "max_depth": params.max_depth,
            "learning_rate": params.learning_rate,
        }
        metadata_cols = (
            F.lit(value).alias(name)
            for name, value in {**metadata, "fold": fold_id}.items()
        )
        return model.predict(fit_df.filter(fold == fold_id)).select(
            TENANT, *metadata_cols, PROBABILITY, TARGET
        )

    jobs = [
        partial(score_fold, trial, fold_id)
        for trial in range(1, len(candidates) + 1)
        for fold_id in fold_ids
    ]
    scored = union_by_name(
        result for result in run_concurrently(spark, jobs) if result is not None
    )
    keys = [TENANT, "trial", "max_depth", "learning_rate"]
    rank = F.row_number().over(
        Window.partitionBy(TENANT).orderBy(F.desc("cv_auc"), "trial")
    )
    return (
        probability_auc(scored, [*keys, "fold"])
        .groupBy(*keys)
        .agg(F.avg("auc").alias("cv_auc"), F.count("*").alias("folds"))
        .filter(F.col("folds") == len(fold_ids))
        .select(
            *keys,
            F.lit(holdout.n_fit).cast("long").alias("n_rows"),
            "cv_auc",
            (rank == 1).alias("is_best"),
        )
    )


def _usable_folds(fold_labels: DataFrame) -> list[int]:
    """Return the folds whose training and validation splits each contain both classes."""
    pairs = {tuple(row) for row in fold_labels.distinct().collect()}
    fold_ids = [
        validation_fold
        for validation_fold in sorted({fold for fold, _ in pairs})
        if len({(fold == validation_fold, label) for fold, label in pairs}) == 4
    ]
    if not fold_ids:
        raise InsufficientHistoryError(
            "too few customers renewed or lapsed to cross-validate"
        )
    return fold_ids
