"""Run configuration and model hyperparameters."""

from dataclasses import dataclass
from datetime import datetime

from encore.functions.periods import get_frequency


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the gradient-boosted trees.

    Attributes:
        max_trees: Maximum number of trees in a model.
        patience: Stop early after this many consecutive trees fail to reduce the validation loss.
        learning_rate: Weight of each tree after the first.
        max_depth: Maximum depth of each tree.
        min_leaf_rows: Minimum number of rows per leaf.
        max_bins: Number of quantile bins per feature used as split candidates.
        max_fit_rows: Approximate limit on labelled training rows, above which data is sampled by customer.
            0 disables the limit.
        validation_share: Fraction of customers held out for early stopping.
        seed: Seed for all random operations.
    """

    max_trees: int = 100
    patience: int = 15
    learning_rate: float = 0.1
    max_depth: int = 5
    min_leaf_rows: int = 20
    max_bins: int = 255
    max_fit_rows: int = 0
    validation_share: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all stages of a run.

    Attributes:
        tenants: Tenants to process; ``None`` processes every tenant in the input.
        product_line: Event category whose subscribers are modelled.
        frequency: Panel period length, as a key of ``encore.functions.periods.FREQUENCIES``.
        as_of: Timezone-naive timestamp at which subscribers are scored. Required only by the score stage.
        publish: Whether the score stage writes its scores.
        recode_categories: Whether to map subcategories, such as 'Musicals', to their product line.
        true_lead_delta: Whether to use the actual year-over-year change in purchase lead time as a feature.
        save_full_model: Whether to score with the model fitted on all seasons instead of the holdout model.
        diagnostics: Whether the train stage also saves ROC curves, a threshold report and the top features.
        boosting: Gradient boosting hyperparameters.
        trials: Number of tree depth and learning rate combinations to cross-validate before training.
            0 uses ``boosting`` as is.
        tuning_timeout: Time limit in seconds, after which no new trial is started.
    """

    tenants: tuple[str, ...] | None = None
    product_line: str = "Broadway"
    frequency: str = "W"
    as_of: datetime | None = None
    publish: bool = False
    recode_categories: bool = False
    true_lead_delta: bool = False
    save_full_model: bool = False
    diagnostics: bool = False
    boosting: BoostingParams = BoostingParams()
    trials: int = 0
    tuning_timeout: float | None = None

    def __post_init__(self) -> None:
        get_frequency(self.frequency)
        if isinstance(self.tenants, str):
            raise ValueError(
                f"tenants must be a sequence of names, such as ({self.tenants!r},)"
            )
        if self.as_of is not None and self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must have no time zone, like the times in the extracts"
            )
