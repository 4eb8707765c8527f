"""Out-of-time holdout: split a tenant's training set by season so the test season follows the fit seasons."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import LABEL, SEASON, TARGET, TENANT
from encore.errors import InsufficientHistoryError
from encore.model.boosting import fit_model
from encore.model.encoding import DesignEncoder
from encore.model.renewal_model import RenewalModel
from encore.model.splits import FIT, TEST, build_holdout_plan
from encore.settings import BoostingParams


class Holdout:
    """A tenant's ``rows``, with the label copied to ``target``, split into fit and test sets.

    ``counts`` maps (season, label) to a row count. ``test_season`` is ``None`` if there are no rows.
    """

    def __init__(self, training_set: DataFrame, tenant: str):
        self.tenant = tenant
        self.rows = training_set.filter(F.col(TENANT) == tenant).withColumn(
            TARGET, F.col(LABEL)
        )
        plan = (
            build_holdout_plan(self.rows)
            .select(SEASON, LABEL, "rows", "holdout_role", "test_season")
            .collect()
        )
        self.counts = {(row[SEASON], row[LABEL]): row.rows for row in plan}
        self.test_season = plan[0].test_season if plan else None
        self.n_fit, self.n_test = (
            sum(row.rows for row in plan if row.holdout_role == role)
            for role in (FIT, TEST)
        )

    def labels_before(self, season: int) -> set[int]:
        """Return the distinct labels in seasons before ``season``."""
        return {label for label_season, label in self.counts if label_season < season}

    @property
    def shortfall(self) -> str | None:
        """The reason the data is insufficient to fit and test a model, or ``None`` if it is sufficient."""
        if not self.counts:
            return "it has no training rows"
        if not self.n_test:
            return f"it has no test rows in season {self.test_season}"
        if len(self.labels_before(self.test_season)) < 2:
            return f"its seasons before {self.test_season} do not hold both renewals and lapses"
        return None

    def require_history(self) -> "Holdout":
        """Return ``self``, or raise ``InsufficientHistoryError`` describing the missing data."""
        if self.shortfall:
            raise InsufficientHistoryError(
                f"cannot train a model for tenant {self.tenant}: {self.shortfall}"
            )
        return self

    @property
    def fit_rows(self) -> DataFrame:
        return self.rows.filter(F.col(SEASON) < self.test_season)

    @property
    def test_rows(self) -> DataFrame:
        return self.rows.filter(F.col(SEASON) == self.test_season)

    @cached_property
    def encoder(self) -> DesignEncoder:
        """The encoder shared by all of the tenant's models, with category levels from the full training set."""
        return DesignEncoder.learn(self.rows)

    def fit(self, boosting: BoostingParams = BoostingParams()) -> RenewalModel:
        """Fit the holdout model using only seasons before the test season."""
        return fit_model(self.require_history().fit_rows, self.encoder, boosting)
