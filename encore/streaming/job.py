"""Base classes for streaming jobs, covering storage layout, checkpointed state and trigger modes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from encore.session import session_defaults
from encore.sources.files import Location
from encore.sources.scratch import working_tables
from encore.sources.tables import KeyedTable
from encore.streaming.lookup import StaticLookup

# RocksDB keeps state on executor disks instead of the heap. Changelog checkpointing uploads only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that keep an output table up to date from a stream.

    The table and checkpoints are stored under ``home``, on shared storage. A job restarted with the same ``home``
    resumes from its checkpoints without losing or double-counting rows.
    """

    def __init__(self, home: Location):
        self.home = home

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""

    @abstractmethod
    def writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        """Yield a writer for each streaming query. Later queries may read the output of earlier ones."""

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        for query in self._start(stream, availableNow=True):
            query.awaitTermination()

    def follow(
        self, stream: DataFrame, trigger_interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Process the stream in the background until the returned queries are stopped."""
        return list(self._start(stream, processingTime=trigger_interval))

    def _start(self, stream: DataFrame, **trigger: object) -> Iterator[StreamingQuery]:
        for index, writer in enumerate(self.writers(stream)):
            checkpoint = str(self.home / f"checkpoint-{index}")
            with session_defaults(stream.sparkSession, _ROCKSDB_STATE_CONFIG):
                query = (
                    writer.option("checkpointLocation", checkpoint)
                    .trigger(**trigger)
                    .start()
                )
            yield query


class UpsertJob(StreamJob):
    """A job that upserts the updated rows of a streaming aggregation into a table with one row per key.

    Each micro-batch writes current values rather than increments, so replaying it after a restart is idempotent.
    """

    keys: ClassVar[tuple[str, ...]]

    def __init__(self, home: Location):
        super().__init__(home)
        self.table = KeyedTable(home / "table", self.keys)

    @abstractmethod
    def current_rows(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation that produces the output rows."""

    def store(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the rows updated in a micro-batch."""
        self.table.upsert(updates)

    def read(self) -> DataFrame:
        return self.table.read()

    def writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        yield self.current_rows(stream).writeStream.outputMode("update").foreachBatch(
            self.store
        )


class LookupJob(UpsertJob):
    """An upsert job that first joins its stream to a large static table.

    In a stateful query, that join would shuffle the whole table on every micro-batch and could not split skewed keys.
    Instead, one query joins each micro-batch and stages the result exactly once, and a second query aggregates it.
    """

    def __init__(self, home: Location, lookup: StaticLookup):
        super().__init__(home)
        self._lookup = lookup

    @abstractmethod
    def to_look_up(self, stream: DataFrame) -> DataFrame:
        """Return the streaming side of the lookup join. The joined rows are passed to ``current_rows``."""

    def hand_over(self, batch: DataFrame, batch_id: int) -> None:
        """Join a micro-batch and stage it for the second query, unless a previous attempt already did."""
        staging_dir = self.home / "joined" / f"batch-{batch_id}"
        with working_tables() as store:
            # Even a replayed batch must be fully consumed, or its state would not be committed.
            batch = store(batch, "batch")
            if not staging_dir.exists():
                staging_dir.create_table(self._lookup.join(batch, store))

    def writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        join_input = self.to_look_up(stream)
        staging_dir = self.home / "joined"
        staging_dir.make_folder()
        yield join_input.writeStream.outputMode("update").foreachBatch(self.hand_over)
        reader = stream.sparkSession.readStream.schema(
            join_input.join(self._lookup.rows, list(self._lookup.keys)).schema
        )
        yield from super().writers(
            reader.option("recursiveFileLookup", "true").parquet(str(staging_dir))
        )
