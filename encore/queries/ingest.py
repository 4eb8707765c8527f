"""Raw data ingestion queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import CUSTOMER_WEEK, GIFT_MEASURES
from encore.functions.times import timestamp_literal
from encore.operators.feed import parse_feed
from encore.operators.performances import normalise_sheet
from encore.plans.ingest import (
    load_extracts,
    load_feed,
    merge_feed,
    init_purchase_store,
    validate_extracts,
)
from encore.plans.refresh import refresh_weekly_activity
from encore.sources.category_sheet import read_category_sheet, write_category_sheet
from encore.sources.extracts import Extracts
from encore.sources.scratch import create_scratch_folder
from encore.sources.workspace import Workspace


def tenant_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature job's eight extracts partitioned by tenant and report their row counts and time ranges."""
    return load_extracts(Extracts(spark, data_dir), Workspace.temporary(spark))


def extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine fact rows that are duplicates or have a missing key, and count the rows per verdict."""
    return validate_extracts(Extracts(spark, data_dir), Workspace.temporary(spark))


def category_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event categories to a manually editable CSV sheet and read it back with ids as strings."""
    path = str(create_scratch_folder(spark, "sheet") / "categories")
    write_category_sheet(Extracts(spark, data_dir)["event_categories"], path)
    return normalise_sheet(read_category_sheet(spark, path))


def purchase_feed_parse(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse the purchase feed's prices and timestamps and add a verdict per row. Rejected rows are also quarantined."""
    return load_feed(
        Extracts(spark, data_dir)["purchase_feed"], Workspace.temporary(spark), strict
    )


def purchase_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected tickets into the purchase table and return the merged table."""
    extracts = Extracts(spark, data_dir)
    workspace = Workspace.temporary(spark)
    init_purchase_store(workspace, extracts["ticket_purchaser"])
    return merge_feed(parse_feed(extracts["purchase_feed"]), workspace)


def incremental_activity_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_load_ends: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Build weekly activity with an initial load and an incremental refresh; ``refreshed`` flags recomputed weeks."""
    extracts = Extracts(spark, data_dir)
    workspace = Workspace.temporary(spark)
    refresh_weekly_activity(extracts, workspace, loaded_before=first_load_ends)
    refresh_weekly_activity(extracts, workspace)
    is_refreshed = (
        F.col("last_loaded_at") >= timestamp_literal(first_load_ends)
    ).alias("refreshed")
    weekly_df = workspace.weekly_activity.read()
    return weekly_df.select(
        *CUSTOMER_WEEK,
        *GIFT_MEASURES,
        "count_of_mobile_comms",
        "num_touchpoints",
        is_refreshed
    )
