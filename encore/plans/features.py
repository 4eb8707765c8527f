"""Features stage: build and store the training and scoring sets from the raw extracts."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.columns import (
    ACTIVITY_INPUTS,
    CATEGORY_INPUTS,
    FEATURE_SET,
    INDEX,
    NUMERIC_INPUTS,
    PANEL_CONTEXT,
    PANEL_KEY,
    TENANT_SEASON,
    TICKET,
)
from encore.errors import MissingInputError
from encore.functions.periods import get_frequency
from encore.functions.times import timestamp_literal
from encore.operators import (
    activity,
    cohorts,
    history,
    panel,
    purchases,
    seasons,
    tickets,
)
from encore.operators.identities import resolve_identities
from encore.operators.joins import Dimension, union_by_name
from encore.operators.performances import product_performances
from encore.operators.profiles import with_profiles
from encore.parallel import (
    get_shuffle_partitions,
    run_concurrently,
    compute_partition_count,
)
from encore.settings import Settings
from encore.sources.extracts import Extracts
from encore.sources.scratch import materialize
from encore.sources.tables import TenantTable
from encore.sources.workspace import Workspace

_ACTIVITY_TABLES = ("donor", "mobile_comms", "ticket_history", "touchpoints")

# Approximate maximum number of activity rows that one task aggregates and expands into the panel.
_TASK_FACTS = 1_000_000


class FeaturePlan:
    """Builds the feature panel of one product line for all selected tenants at once.

    Steps are built lazily, so a report reads only the tables it needs. The season rollup and the season spans are
    reused by several downstream steps, so they are materialized once.
    """

    def __init__(self, extracts: Extracts, settings: Settings = Settings()):
        self.extracts = extracts.limited_to(settings.tenants)
        self.settings = settings
        self.frequency = get_frequency(settings.frequency)

    def performances_of(self, *product_lines: str) -> Dimension:
        """Return the dated performances of the given product lines."""
        performances_df = self.extracts["performances"]
        categories_df = self.extracts["event_categories"]
        return Dimension(
            product_performances(
                performances_df,
                categories_df,
                *product_lines,
                recode=self.settings.recode_categories,
            )
        )

    @cached_property
    def performances(self) -> Dimension:
        """The dated performances of the plan's product line."""
        return self.performances_of(self.settings.product_line)

    @cached_property
    def bounds(self) -> DataFrame:
        """The start and end of each tenant's seasons, derived from performances with subscription tickets."""
        performances_df = seasons.subscribed_performances(
            self.performances.rows, self.extracts["ticket_history"]
        )
        return seasons.season_bounds(performances_df)

    @cached_property
    def spans(self) -> Dimension:
        """The first period number and the period count of each season."""
        return Dimension.stored(
            seasons.season_spans(self.bounds, self.frequency), "spans"
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per tenant, season and period."""
        return seasons.expand_to_periods(self.spans.rows, self.frequency)

    @cached_property
    def tickets(self) -> DataFrame:
        """The distinct subscription ticket keys across all product lines."""
        return tickets.distinct_subscription_keys(
            self.extracts["ticket_history"], TICKET
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """The product line's subscription purchases."""
        return self._purchases_for(self.performances)

    def purchases_of(self, *product_lines: str) -> DataFrame:
        """Return the subscription purchases of several product lines in one pass, tagged with ``product_line``."""
        return self._purchases_for(self.performances_of(*product_lines))

    def _purchases_for(self, performances: Dimension) -> DataFrame:
        ticket_keys_df = tickets.subscription_keys(
            self.extracts["ticket_history"], TICKET
        )
        return purchases.subscription_purchases(
            self.extracts["ticket_purchaser"], ticket_keys_df, performances
        )

    @cached_property
    def rollup(self) -> DataFrame:
        """Purchases aggregated to one row per customer and season."""
        return materialize(purchases.season_rollup(self.purchases), "rollup")

    @cached_property
    def grid(self) -> DataFrame:
        """One labelled row per subscriber and season with sales, whether or not the subscriber purchased."""
        return history.build_season_grid(self.rollup)

    @cached_property
    def season_rows(self) -> DataFrame:
        """The grid with season spans and all purchase features. Spark prunes the unused columns."""
        grid_df, spans = run_concurrently(
            self.extracts.spark, [lambda: self.grid, lambda: self.spans]
        )
        history_df = history.with_year_over_year(
            history.with_purchase_history(grid_df), self.settings.true_lead_delta
        )
        return panel.with_purchase_period(
            spans.attach(history_df, TENANT_SEASON, "left"), self.frequency
        )

    @cached_property
    def profiled_rows(self) -> DataFrame:
        """The season rows enriched with customer profile features."""
        return with_profiles(self.season_rows, self.extracts["customer_profiles"])

    @cached_property
    def subscriber_rows(self) -> DataFrame:
        """``profiled_rows`` filtered to purchased seasons up to the current one. Feature sets use only these rows."""
        return self.profiled_rows.filter(
            cohorts.is_past_subscriber() | cohorts.is_current_subscriber()
        )

    @cached_property
    def sold_spans(self) -> Dimension:
        """The spans of each tenant's seasons with sales, which are the seasons in the grid."""
        sold_spans_df = self.spans.attach(
            history.sold_seasons(self.rollup), TENANT_SEASON
        )
        return Dimension.stored(sold_spans_df, "spans")

    @cached_property
    def scans(self) -> DataFrame:
        """Subscription ticket scans across all product lines, mapped to each identity of the account."""
        scans_df = tickets.subscription_scans(self.extracts["ticket_history"])
        return resolve_identities(scans_df, self.extracts["identity_map"])

    @cached_property
    def activity_tasks(self) -> int:
        """The partition count for activity data. Scales with the row count to bound memory use per task."""
        row_count = union_by_name(
            self.extracts[table].select() for table in _ACTIVITY_TABLES
        ).count()
        return max(
            get_shuffle_partitions(self.extracts.spark),
            compute_partition_count(row_count, _TASK_FACTS),
        )

    @cached_property
    def activity(self) -> DataFrame:
        """The nine activity measures per customer and period. Periods without activity are omitted."""
        return activity.aggregate_by_period(
            activity.gift_marks(self.extracts["donor"], self.frequency),
            activity.message_marks(self.extracts["mobile_comms"], self.frequency),
            activity.scan_indicators(self.scans, self.frequency),
            activity.contact_marks(self.extracts["touchpoints"], self.frequency),
            tasks=self.activity_tasks,
        )

    def panel(
        self, *, with_activity: bool = True, with_profile: bool = True
    ) -> DataFrame:
        """Return one row per subscriber, season with sales and period. Tables of disabled features are not read."""
        return self.expand(
            self.profiled_rows if with_profile else self.season_rows,
            with_activity=with_activity,
        )

    def expand(self, season_df: DataFrame, *, with_activity: bool = True) -> DataFrame:
        """Expand season rows to one row per period. Season-level columns are cheaper to add before this step."""
        if with_activity:
            return self._lay_out(season_df)
        return panel.with_purchase_timing(
            seasons.expand_to_periods(
                panel.repartition_by_customer(season_df), self.frequency
            )
        )

    def snapshot(self, as_of: datetime) -> DataFrame:
        """Return each current subscriber's panel row for the last completed period, generating no other periods."""
        last_period_df = cohorts.last_finished_period(
            self.calendar, as_of
        ).withColumnRenamed(INDEX, "finished_index")
        season_df = Dimension(last_period_df).attach(
            self.profiled_rows, TENANT_SEASON, "left"
        )
        period_index = F.when(cohorts.is_current_subscriber(), F.col("finished_index"))
        return self._lay_out(season_df, period_index).withColumn(
            "scoring_date", timestamp_literal(as_of)
        )

    def _lay_out(
        self,
        season_df: DataFrame,
        period_index: Column | None = None,
        all_activity: bool = False,
    ) -> DataFrame:
        activity_df = panel.assign_seasons(
            self.activity, self.sold_spans if all_activity else self.spans
        )
        defaults = activity.ACTIVITY_DEFAULTS
        num_partitions = self.activity_tasks
        panel_df = panel.lay_out(
            season_df,
            activity_df,
            self.frequency,
            defaults,
            ACTIVITY_INPUTS,
            period_index,
            num_partitions,
            all_activity,
        )
        return panel.with_purchase_timing(panel_df)

    def sets_of(self, season_df: DataFrame) -> DataFrame:
        """Build the training and scoring sets from ``subscriber_rows``, which may carry extra columns.

        Lifetime totals cover all seasons with sales.
        """
        return cohorts.feature_sets(self._lay_out(season_df, all_activity=True))

    def feature_sets(self) -> DataFrame:
        """Return the training and scoring sets with all model features, in the features stage's output schema."""
        feature_sets_df = self.sets_of(self.subscriber_rows)
        return feature_sets_df.select(
            FEATURE_SET, *PANEL_KEY, *PANEL_CONTEXT, *NUMERIC_INPUTS, *CATEGORY_INPUTS
        )

    def store_sets(self, workspace: Workspace) -> None:
        """Overwrite the selected tenants' feature sets, leaving other tenants and product lines unchanged."""
        table = workspace.feature_sets(self.settings.product_line)
        table.replace(
            self.feature_sets(), covering=self.extracts.covered(table.tenants())
        )


def run_features_stage(
    extracts: Extracts, workspace: Workspace, settings: Settings = Settings()
) -> DataFrame:
    """Write the selected tenants' training and scoring sets and return the stored rows."""
    FeaturePlan(extracts, settings).store_sets(workspace)
    return workspace.feature_sets(settings.product_line).read(settings.tenants)


def _get_feature_sets_table(workspace: Workspace, settings: Settings) -> TenantTable:
    table = workspace.feature_sets(settings.product_line)
    if not table.exists():
        raise MissingInputError(
            f"no feature sets have been stored at {table.folder}; run the features stage first"
        )
    return table


def resolve_tenants(workspace: Workspace, settings: Settings) -> list[str]:
    """Return the tenants for downstream stages: ``settings.tenants`` if set, otherwise all with stored feature sets."""
    table = _get_feature_sets_table(workspace, settings)
    return table.tenants() if settings.tenants is None else list(settings.tenants)


def read_feature_set(
    workspace: Workspace, settings: Settings, name: str, tenant: str
) -> DataFrame:
    """Read a tenant's 'train' or 'score' set written by the features stage."""
    return (
        _get_feature_sets_table(workspace, settings)
        .read([tenant])
        .filter(F.col(FEATURE_SET) == name)
        .drop(FEATURE_SET)
    )
