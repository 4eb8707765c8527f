"""Streaming jobs for ``ticket_purchaser``. Subscription tickets and performances are static inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import (
    ATTRIBUTE,
    CUSTOMER,
    CUSTOMER_SEASON,
    LOADED_AT,
    SEASON,
    TICKET,
)
from encore.functions.values import all_not_null
from encore.operators.purchases import (
    explode_listings,
    product_purchases,
    season_rollup,
)
from encore.operators.scores import attribute_name
from encore.plans.features import FeaturePlan
from encore.sources.files import Location
from encore.sources.scratch import materialize
from encore.sources.tables import KeyedTable
from encore.streaming.job import LookupJob
from encore.streaming.lookup import StaticLookup


class _PurchaseJob(LookupJob):
    """Selects the plan's subscription purchases. Tickets are materialized once, not recomputed per micro-batch."""

    def __init__(self, home: Location, plan: FeaturePlan):
        super().__init__(
            home, StaticLookup(materialize(plan.tickets, "tickets"), TICKET)
        )
        self._performances = plan.performances

    def to_look_up(self, stream: DataFrame) -> DataFrame:
        return product_purchases(stream, self._performances)


class SeasonRollup(_PurchaseJob):
    """Aggregates spend, tickets, lead time and first purchase per subscriber and season."""

    keys = CUSTOMER_SEASON

    def current_rows(self, stream: DataFrame) -> DataFrame:
        return season_rollup(explode_listings(stream))


class RenewalOverride(_PurchaseJob):
    """Sets a customer's published score to 1 as soon as their purchase for the season on sale arrives.

    The output table records who renewed and when. No score is created for buyers who have no published score.
    """

    keys = CUSTOMER

    def __init__(
        self,
        home: Location,
        plan: FeaturePlan,
        attributes: KeyedTable,
        season_on_sale: int,
    ):
        super().__init__(home, plan)
        self._attributes = attributes
        self._attribute = attribute_name(plan.settings.product_line)
        self._season_on_sale = season_on_sale

    def current_rows(self, stream: DataFrame) -> DataFrame:
        by_customer = stream.filter(F.col(SEASON) == self._season_on_sale).groupBy(
            *CUSTOMER
        )
        return by_customer.agg(
            F.min("transaction_datetime").alias("renewed_at"),
            F.max(LOADED_AT).alias(LOADED_AT),
        )

    def store(self, updates: DataFrame, batch_id: int) -> None:
        updates.persist()
        try:
            super().store(updates, batch_id)
            renewals = updates.join(self._published(), list(CUSTOMER))
            updated_at = F.greatest("updated_at", LOADED_AT).alias("updated_at")
            self._attributes.upsert(
                renewals.select(*ATTRIBUTE, F.lit(1.0).alias("attr_value"), updated_at)
            )
        finally:
            updates.unpersist()

    def scores(self) -> DataFrame:
        """Return the published scores with each customer's renewal status and timestamp."""
        return (
            self._published()
            .join(self.read(), list(CUSTOMER), "left")
            .select(
                *CUSTOMER,
                "attr_value",
                all_not_null(LOADED_AT).alias("has_renewed"),
                "renewed_at"
            )
        )

    def _published(self) -> DataFrame:
        return self._attributes.read().filter(F.col("attr_name") == self._attribute)
