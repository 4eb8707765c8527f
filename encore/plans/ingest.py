"""Ingestion jobs that load and validate raw data and merge corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import TENANT, TICKET
from encore.errors import MalformedFeedError
from encore.functions.codes import is_subscription
from encore.functions.values import fill_null
from encore.operators.feed import PURCHASE_VALUES, parse_feed, get_latest_changes
from encore.operators.joins import union_by_name
from encore.operators.tickets import admissions, subscriptions
from encore.operators.validation import (
    REQUIRED_COLUMNS,
    accepted_rows,
    deduplicate_with_counts,
    rejected_rows,
)
from encore.parallel import run_concurrently
from encore.sources.extracts import Extracts
from encore.sources.schemas import TIME_COLUMNS
from encore.sources.scratch import working_tables
from encore.sources.workspace import Workspace

_UNFILTERED_TABLES = (
    "mobile_comms",
    "ticket_purchaser",
    "touchpoints",
    "donor",
    "customer_profiles",
    "performances",
)
_HISTORY_EXTRACTS = {"subscriptions": subscriptions, "admissions": admissions}


def load_extracts(extracts: Extracts, workspace: Workspace) -> DataFrame:
    """Write the feature job's inputs partitioned by tenant and return each extract's row count and time range."""

    def load_extract(name: str) -> DataFrame:
        source_table = name if name in _UNFILTERED_TABLES else "ticket_history"
        df = (
            extracts[source_table]
            if name in _UNFILTERED_TABLES
            else _HISTORY_EXTRACTS[name](extracts[source_table])
        )
        target_table = workspace.extract(name)
        target_table.replace(df, covering=extracts.covered(target_table.tenants()))
        event_time = (
            F.col(TIME_COLUMNS[source_table])
            if source_table in TIME_COLUMNS
            else F.lit(None).cast("timestamp_ntz")
        )
        return target_table.read().select(
            F.lit(name).alias("extract_name"), TENANT, event_time.alias("time")
        )

    loaded_dfs = run_concurrently(
        workspace.spark,
        [
            partial(load_extract, name)
            for name in (*_HISTORY_EXTRACTS, *_UNFILTERED_TABLES)
        ],
    )
    return (
        union_by_name(loaded_dfs)
        .groupBy("extract_name", TENANT)
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


class LoadedExtracts(Extracts):
    """Reads the extracts written by ``load_extracts``, so a single-tenant run scans only that tenant's files.

    The ticket history contains only subscription rows and admissions. Other tables are read from ``folder``.
    """

    def __init__(
        self, workspace: Workspace, folder: str, category_sheet: str | None = None
    ):
        super().__init__(workspace.spark, folder, category_sheet)
        self._workspace = workspace

    def _open(self, table: str) -> DataFrame:
        if table == "ticket_history":
            subscriptions_df, admissions_df = (
                self._workspace.extract(name).read() for name in _HISTORY_EXTRACTS
            )
            return subscriptions_df.unionByName(
                admissions_df.filter(~fill_null(is_subscription(), False))
            )
        return (
            self._workspace.extract(table).read()
            if table in _UNFILTERED_TABLES
            else super()._open(table)
        )


def validate_extracts(extracts: Extracts, workspace: Workspace) -> DataFrame:
    """Write each fact table's valid rows, quarantine the rest, and return the stored row counts per verdict."""

    def validate_table(table: str) -> DataFrame:
        df = extracts[table]
        validated_table = workspace.validated(table)
        quarantine_table = workspace.quarantine(table)
        tenants = extracts.covered(
            sorted({*validated_table.tenants(), *quarantine_table.tenants()})
        )
        with working_tables() as materialize_temp:
            deduplicated_df = materialize_temp(
                deduplicate_with_counts(df, table), "deliveries"
            )
            validated_table.replace(accepted_rows(deduplicated_df), tenants)
            quarantine_table.replace(rejected_rows(df, deduplicated_df, table), tenants)
        valid_df = validated_table.read().select(
            F.lit(table).alias("table_name"), TENANT, F.lit("ok").alias("verdict")
        )
        return valid_df.unionByName(quarantine_table.read().select(*valid_df.columns))

    verdicts_df = union_by_name(
        run_concurrently(
            workspace.spark,
            [partial(validate_table, table) for table in REQUIRED_COLUMNS],
        )
    )
    return verdicts_df.groupBy(*verdicts_df.columns).agg(
        F.count("*").alias("row_count")
    )


def load_feed(
    feed_df: DataFrame, workspace: Workspace, strict: bool = False
) -> DataFrame:
    """Parse a purchase feed batch and append rejected rows, with their raw values, to the quarantine table.

    With ``strict``, a malformed timestamp fails the load before anything is written.
    """
    parsed_df = parse_feed(feed_df)
    malformed_row = parsed_df.filter("has_bad_time").first() if strict else None
    if malformed_row:
        raise MalformedFeedError(
            f"feed row {malformed_row.feed_id} has the malformed time {malformed_row.raw_time!r}"
        )

    quarantine_table = workspace.quarantine("purchase_feed")
    raw_df = parsed_df.withColumns(
        {"price": F.col("raw_price"), "transaction_datetime": F.col("raw_time")}
    )
    rejected_df = raw_df.filter(F.col("verdict") != "ok").select(
        *feed_df.columns, "verdict"
    )
    quarantine_table.append(
        rejected_df.join(quarantine_table.read(), "feed_id", "left_anti")
        if quarantine_table.exists()
        else rejected_df
    )
    return parsed_df.select("feed_id", *TICKET, *PURCHASE_VALUES, "verdict")


def init_purchase_store(workspace: Workspace, purchases_df: DataFrame) -> None:
    """Initialize the purchase table from an extract if the table does not exist yet."""
    if not workspace.purchases.exists():
        null_feed_id = F.lit(None).cast("long").alias("feed_id")
        workspace.purchases.reset(
            purchases_df.select(*TICKET, *PURCHASE_VALUES, null_feed_id)
        )


def merge_feed(parsed_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert each ticket's latest valid feed row, replacing all its existing rows, and return the merged table.

    The merge is idempotent, and batches may be applied in any order.
    """
    table = workspace.purchases
    table.upsert(get_latest_changes(parsed_df, table.read()))
    table.compact()
    return table.read()
