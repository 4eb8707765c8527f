"""Streaming jobs for ``ticket_history``."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from encore.columns import ACCOUNT, CUSTOMER_WEEK, LOADED_AT, TENANT
from encore.functions.codes import is_scan, is_subscription
from encore.functions.periods import WEEKLY
from encore.functions.values import all_not_null
from encore.operators.activity import scan_indicators
from encore.operators.identities import get_account_identity_pairs
from encore.operators.tickets import TICKET_ACCOUNT_KEY
from encore.sources.files import Location
from encore.sources.schemas import SCHEMAS
from encore.sources.scratch import materialize
from encore.streaming.activity import aggregate_weekly
from encore.streaming.job import LookupJob, StreamJob
from encore.streaming.lookup import StaticLookup
from encore.streaming.state import deduplicate_stream

_TRANSACTION_SCHEMA = StructType(
    [field for field in SCHEMAS["ticket_history"] if field.name != LOADED_AT]
)


class HistoryLanding(StreamJob):
    """Appends deduplicated ticket transactions to a table. Duplicates are dropped no matter how late they arrive."""

    def writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        transactions = deduplicate_stream(stream.select(*_TRANSACTION_SCHEMA.names))
        yield transactions.writeStream.format("parquet").partitionBy(TENANT).option(
            "path", str(self.home / "table")
        )

    def read(self) -> DataFrame:
        df = self.home.spark.read.schema(_TRANSACTION_SCHEMA).parquet(
            str(self.home / "table")
        )
        return df.fillna("", [TENANT]).select(TENANT, *df.drop(TENANT).columns)


class SubscriptionScans(LookupJob):
    """Counts subscription tickets scanned per customer and week. Scans and sales may arrive out of order.

    The first query tracks, per ticket and account, whether the sale has arrived and which weeks have scans. Once it
    has both, it emits those weeks joined to the account's identities. The second query deduplicates re-emitted rows
    and counts them per customer.
    """

    keys = CUSTOMER_WEEK

    def __init__(self, home: Location, identity_map: DataFrame):
        super().__init__(
            home,
            StaticLookup(
                materialize(get_account_identity_pairs(identity_map), "accounts"),
                (ACCOUNT,),
            ),
        )

    def to_look_up(self, stream: DataFrame) -> DataFrame:
        return _confirmed_scans(stream)

    def current_rows(self, stream: DataFrame) -> DataFrame:
        return aggregate_weekly(scan_indicators(stream, WEEKLY).dropDuplicates())


def _confirmed_scans(history: DataFrame) -> DataFrame:
    """Return one scan per sold ticket, account and week, dated at the week start. State stores weeks, not scans."""
    scan_week = F.when(
        is_scan(), WEEKLY.start(WEEKLY.period_of(F.col("transaction_datetime")))
    )
    ticket_state = (
        history.filter(
            all_not_null(*TICKET_ACCOUNT_KEY) & (is_subscription() | is_scan())
        )
        .groupBy(*TICKET_ACCOUNT_KEY)
        .agg(
            F.bool_or(is_subscription()).alias("sold"),
            F.collect_set(scan_week).alias("weeks"),
        )
    )
    return ticket_state.filter("sold").select(
        *TICKET_ACCOUNT_KEY, F.explode("weeks").alias("transaction_datetime")
    )
