"""Joins between a micro-batch and a static table that may be much larger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import Lookup
from encore.parallel import get_shuffle_partitions
from encore.sources.scratch import Store


@dataclass(frozen=True)
class StaticLookup:
    """A materialized lookup table with few rows per join key."""

    rows: DataFrame
    keys: tuple[str, ...]

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table to the materialized ``keys_df``. Avoids a shuffle if the keys can be broadcast."""
        return Lookup(keys_df.select(*self.keys)).attach(
            self.rows, self.keys, "left_semi"
        )

    def join(self, batch: DataFrame, store: Store) -> DataFrame:
        """Inner-join the table to a materialized micro-batch whose keys may be heavily skewed."""
        keys = list(self.keys)
        num_partitions = get_shuffle_partitions(batch.sparkSession)
        key_counts = store(batch.groupBy(*keys).count(), "keys")
        matches = Lookup(store(self.matching(key_counts), "matches"))
        if matches.can_broadcast:
            return matches.attach(batch, keys)

        # Salt only hot keys. Each has more rows than the average partition, so there are fewer of them than partitions.
        hot_keys = F.broadcast(
            key_counts.filter(F.col("count") * num_partitions > batch.count()).select(
                *keys, F.lit(True).alias("_hot")
            )
        )
        row_salt = F.when(
            F.col("_hot"), F.monotonically_increasing_id() % num_partitions
        ).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(F.col("_hot"), num_partitions - 1).otherwise(0))
        )
        salted_batch, salted_lookup = (
            df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_hot")
            for df, salt in ((batch, row_salt), (matches.rows, all_salts))
        )
        return salted_batch.join(salted_lookup, [*keys, "_salt"]).drop("_salt")
