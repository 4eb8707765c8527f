"""Skew-resistant joins for data where one hot key, such as the largest tenant or the box office, has most rows."""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from encore.parallel import get_shuffle_partitions
from encore.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.encore.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
MAX_SALTS = 256


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class Dimension:
    """A table with low-cardinality keys, such as a tenant's seasons or performances, joined to large fact tables.

    A plain shuffle on such keys would send a whole tenant to one task. Instead, the table's size is estimated once,
    and it is broadcast if within ``spark.encore.broadcastBytes``. Otherwise, each key is salted across many tasks.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @classmethod
    def stored(cls, rows: DataFrame, label: str) -> "Dimension":
        """Materialize a dimension derived from a large table, so size estimation and joins do not recompute it."""
        return cls(materialize(rows, label))

    @cached_property
    def can_broadcast(self) -> bool:
        max_bytes = int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(
            self.rows.columns
        )
        return (self.rows.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes

    def attach(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to this table. ``how`` must be 'inner' or a left join type."""
        if self.can_broadcast:
            return facts.join(F.broadcast(self.rows), list(on), how)
        n_salts = min(get_shuffle_partitions(facts.sparkSession), MAX_SALTS)
        atomic_cols = [
            field.name
            for field in facts.schema
            if isinstance(field.dataType, AtomicType)
        ]
        salted = facts.withColumn("_salt", F.pmod(F.hash(*atomic_cols), F.lit(n_salts)))
        replicated = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup table that grows with the data but has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle,
    which is not true of a lookup just grouped by the join keys. Adding the keys' hash as an extra join key forces
    that shuffle, and gives the sort-merge join a selective leading sort column.
    """
    key_hash = F.xxhash64(*on)
    joined = facts.withColumn("_key", key_hash).join(
        lookup.withColumn("_key", key_hash), ["_key", *on], how
    )
    return joined.drop("_key")


class Lookup(Dimension):
    """A materialized table that grows with the data but has few rows per key, such as documents to drop from a corpus.

    It is broadcast if its estimated size is within ``spark.encore.broadcastBytes``, to avoid shuffling wide fact
    tables. Otherwise it is too large to replicate for salting, so the join falls back to ``join_lookup``.
    """

    def attach(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        return (
            super().attach(facts, on, how)
            if self.can_broadcast
            else join_lookup(facts, self.rows, on, how)
        )
