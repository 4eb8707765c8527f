"""Class-balanced gradient boosting with early stopping.

Training stops once ``patience`` consecutive trees fail to improve the validation loss, and the model is truncated to
the iteration with the lowest loss.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame

from encore.columns import CUSTOMER, LABEL
from encore.errors import InsufficientHistoryError
from encore.functions.values import deterministic_uniform
from encore.model.encoding import DesignEncoder
from encore.model.growing import (
    BinnedDataset,
    BoostingRound,
    as_model,
    to_tree,
    bin_rows,
    boost,
)
from encore.model.renewal_model import RenewalModel
from encore.model.splits import is_fallback_validation_customer, is_validation
from encore.model.tree_paths import Tree
from encore.settings import BoostingParams

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LossCurve:
    """The class-balanced log loss after each completed boosting round."""

    train: list[float]
    validation: list[float]
    best_length: int


class _NativeTreeModel(RenewalModel):
    """A model that predicts directly from the boosting rounds. The equivalent Spark ML model is built lazily."""

    def __init__(
        self, encoder: DesignEncoder, rounds: Sequence[BoostingRound], validated: bool
    ):
        self.encoder = encoder
        self.validated = validated
        self._rounds = rounds

    @cached_property
    def trees(self) -> GBTClassificationModel:
        return as_model(self._rounds, self.encoder)

    @cached_property
    def _read_trees(self) -> list[Tree]:
        return [to_tree(round_) for round_ in self._rounds]


def early_stop(losses: Sequence[float], patience: int) -> tuple[int, int | None]:
    """Return the tree count with the lowest loss and the count that triggers early stopping (``None`` if none does)."""
    best_num_trees = 1
    for num_trees, loss in enumerate(losses, start=1):
        if loss < losses[best_num_trees - 1]:
            best_num_trees = num_trees
        elif num_trees - best_num_trees >= patience:
            return best_num_trees, num_trees
    return best_num_trees, None


def fit_model(
    rows: DataFrame, encoder: DesignEncoder, boosting: BoostingParams = BoostingParams()
) -> RenewalModel:
    """Fit a model on one tenant's labelled panel rows, holding out a fraction of customers for early stopping.

    If the tenant is so small that the holdout is empty or contains every row of one class, a single fallback customer
    is held out instead. If no customer qualifies, all trees are kept, which is logged and recorded in the model.
    """
    return model_fitter(rows, encoder, boosting)(boosting)


def binning_of(boosting: BoostingParams) -> BoostingParams:
    """Return the parameters that control training row selection and binning, with all others reset to defaults."""
    names = "max_bins", "max_fit_rows", "validation_share", "seed"
    return BoostingParams(**{name: getattr(boosting, name) for name in names})


def model_fitter(
    rows: DataFrame, encoder: DesignEncoder, boosting: BoostingParams
) -> Callable[[BoostingParams], RenewalModel]:
    """Bin the rows once and return a fit function for any parameters with the same ``binning_of`` as ``boosting``."""
    rows = _downsample_customers(rows, boosting)
    is_holdout = is_validation(boosting.validation_share, boosting.seed)
    counts = _count_by_class(rows, is_holdout)
    if boosting.validation_share and not (counts[1].any() and counts[0].all()):
        is_holdout = is_fallback_validation_customer(rows, boosting.seed)
        counts = _count_by_class(rows, is_holdout)
    binned = _prepare_binned_data(rows, is_holdout, counts, encoder, boosting)
    validated = bool(counts[1].any())

    def fit(params: BoostingParams) -> RenewalModel:
        if binning_of(params) != binning_of(boosting):
            raise ValueError("the rows were binned for other settings")
        rounds, best_num_trees = _run_boosting(binned, params)
        if not validated:
            log.warning(
                "no customer is held back to stop boosting early, so all %d trees are kept",
                params.max_trees,
            )
        return _NativeTreeModel(encoder, rounds[:best_num_trees], validated)

    return fit


def compute_loss_curve(
    rows: DataFrame, encoder: DesignEncoder, boosting: BoostingParams = BoostingParams()
) -> LossCurve:
    """Compute the training and validation loss per round, using the same customer split as ``fit_model``."""
    rows = _downsample_customers(rows, boosting)
    is_holdout = is_validation(boosting.validation_share, boosting.seed)
    counts = _count_by_class(rows, is_holdout)
    if not counts[1].any():
        raise InsufficientHistoryError(
            "there are no validation rows: too few customers to set any aside"
        )
    rounds, best_num_trees = _run_boosting(
        _prepare_binned_data(rows, is_holdout, counts, encoder, boosting), boosting
    )
    return LossCurve(
        [round_.train_loss for round_ in rounds],
        [round_.validation_loss for round_ in rounds],
        best_num_trees,
    )


def _downsample_customers(rows: DataFrame, boosting: BoostingParams) -> DataFrame:
    """Randomly sample whole customers down to about ``max_fit_rows`` rows, if that limit is set and exceeded."""
    if not boosting.max_fit_rows:
        return rows
    return rows.filter(
        deterministic_uniform(CUSTOMER, "fit", boosting.seed) * rows.count()
        < boosting.max_fit_rows
    )


def _count_by_class(rows: DataFrame, is_holdout: Column) -> np.ndarray:
    """Count the training and validation rows per label, indexed by [is_holdout, label]."""
    counts = np.zeros((2, 2), np.int64)
    for split, label, count in rows.groupBy(is_holdout, LABEL).count().collect():
        counts[int(split), int(label)] = count
    return counts


def _prepare_binned_data(
    rows: DataFrame,
    is_holdout: Column,
    counts: np.ndarray,
    encoder: DesignEncoder,
    boosting: BoostingParams,
) -> BinnedDataset:
    if not counts[0].all():
        raise InsufficientHistoryError(
            "the rows to learn from must hold both renewals and lapses"
        )
    return bin_rows(rows, is_holdout, counts, encoder, boosting)


def _run_boosting(
    binned: BinnedDataset, boosting: BoostingParams
) -> tuple[list[BoostingRound], int]:
    """Run boosting and return the completed rounds and the number of trees to keep."""
    with closing(boost(binned, boosting)) as round_iter:
        if not binned.counts[1].any():
            return list(round_iter), boosting.max_trees
        rounds, best_num_trees = [], 0
        for current_round in round_iter:
            rounds.append(current_round)
            best_num_trees, stopped_at = early_stop(
                [round_.validation_loss for round_ in rounds], boosting.patience
            )
            if stopped_at:
                break
        return rounds, best_num_trees
