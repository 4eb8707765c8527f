"""Incremental refresh of the weekly activity table."""

import json
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.columns import CUSTOMER_PERIOD, LOADED_AT, PERIOD, TENANT
from encore.functions.periods import WEEKLY
from encore.functions.times import timestamp_literal
from encore.functions.values import fill_null
from encore.operators import activity
from encore.operators.joins import join_lookup, union_by_name
from encore.sources.extracts import Extracts
from encore.sources.files import Location
from encore.sources.schemas import TIME_COLUMNS
from encore.sources.scratch import materialize
from encore.sources.workspace import Workspace

_MEASURE_BUILDERS = {
    "donor": activity.gift_marks,
    "mobile_comms": activity.message_marks,
    "touchpoints": activity.contact_marks,
}


def _watermark_location(workspace: Workspace) -> Location:
    return workspace.weekly_activity.folder / "_progress"


def read_watermarks(workspace: Workspace) -> dict[tuple[str, str], datetime]:
    """Return the latest load time processed into the weekly activity table, per source table and tenant."""
    versions = _watermark_location(workspace).versions()
    entries = json.loads(versions[0].read_text()) if versions else []
    return {
        (table, tenant): datetime.fromisoformat(loaded_at)
        for table, tenant, loaded_at in entries
    }


def _is_new(table: str, watermarks: dict[tuple[str, str], datetime]) -> Column:
    map_entries = [
        (F.lit(tenant), timestamp_literal(loaded_at))
        for (source, tenant), loaded_at in watermarks.items()
        if source == table
    ]
    if not map_entries:
        return F.lit(True)
    watermark = F.try_element_at(
        F.create_map(*(column for entry in map_entries for column in entry)), TENANT
    )
    return fill_null(F.col(LOADED_AT) > watermark, True)


def refresh_weekly_activity(
    extracts: Extracts, workspace: Workspace, loaded_before: datetime | None = None
) -> int:
    """Apply the rows loaded since the last refresh and return the number of customer weeks affected.

    New rows may arrive late or duplicate ids that were already counted, so each affected customer week is recomputed
    from the fact tables. This also makes an interrupted refresh safe to retry. If a load is still in progress, pass
    its load time as ``loaded_before`` to defer the whole load to the next refresh.
    Tenants and source tables may be loaded and refreshed at different times.
    """
    watermarks = read_watermarks(workspace)
    is_before_cutoff = (
        F.lit(True)
        if loaded_before is None
        else F.col(LOADED_AT) < timestamp_literal(loaded_before)
    )
    fact_dfs = {}
    for table in _MEASURE_BUILDERS:
        df = extracts[table].withColumns(
            {"source": F.lit(table), "is_new": _is_new(table, watermarks)}
        )
        fact_dfs[table] = activity.assign_periods(
            df.filter(is_before_cutoff | ~F.col("is_new")), TIME_COLUMNS[table], WEEKLY
        )

    new_df = union_by_name(
        df.filter("is_new").select("source", *CUSTOMER_PERIOD, LOADED_AT)
        for df in fact_dfs.values()
    )
    max_loaded_at = F.max(LOADED_AT).alias(LOADED_AT)
    load_times_df = materialize(
        new_df.groupBy("source", *CUSTOMER_PERIOD).agg(max_loaded_at), "touched"
    )
    affected_df = load_times_df.groupBy(*CUSTOMER_PERIOD).agg(
        F.max(LOADED_AT).alias("last_loaded_at")
    )
    affected_count, min_week_start = affected_df.agg(
        F.count("*"), WEEKLY.start(F.min(PERIOD))
    ).first()
    if watermarks:
        if not affected_count:
            return 0
        # The time filter is pushed down to the scans, so files older than the earliest affected week are skipped.
        recent_dfs = {
            table: df.filter(
                F.col(TIME_COLUMNS[table]) >= timestamp_literal(min_week_start)
            )
            for table, df in fact_dfs.items()
        }
        fact_dfs = {
            table: join_lookup(df, affected_df, CUSTOMER_PERIOD, "left_semi")
            for table, df in recent_dfs.items()
        }

    totals_df = activity.aggregate_by_period(
        *(_MEASURE_BUILDERS[table](df, WEEKLY) for table, df in fact_dfs.items())
    )
    workspace.weekly_activity.upsert(
        activity.with_period_start(
            totals_df.join(affected_df, list(CUSTOMER_PERIOD)), WEEKLY
        )
    )
    if affected_count:
        for table, tenant, loaded_at in (
            load_times_df.groupBy("source", TENANT).agg(max_loaded_at).collect()
        ):
            watermarks[table, tenant] = loaded_at
        entries = [
            [*key, loaded_at.isoformat()] for key, loaded_at in watermarks.items()
        ]
        _watermark_location(workspace).next_version("loaded").create(
            json.dumps(entries)
        )
    return affected_count
