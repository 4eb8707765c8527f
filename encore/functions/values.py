"""Null-aware expressions and deterministic pseudorandom values."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null. Spark would otherwise include NaN in sums and sort it above every number."""
    return F.nanvl(column, F.lit(None).cast("double"))


def all_not_null(*column_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def fill_null(column: Column, default: object) -> Column:
    """Replace nulls with ``default``. No-op if ``default`` is ``None``."""
    return column if default is None else F.coalesce(column, F.lit(default))


def total(column: Column | str) -> Column:
    """Sum a column within a group, returning 0 if all values are null."""
    return fill_null(F.sum(column), 0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return fill_null(F.try_divide(numerator, denominator), 0.0)


def probability_bin(probability: Column, num_bins: int) -> Column:
    """Return a probability's zero-based index among ``num_bins`` equal-width bins. The last bin includes 1."""
    return F.least(F.floor(probability * num_bins), F.lit(num_bins - 1)).cast("int")


def deterministic_uniform(keys: Sequence[str], salt: str, seed: int) -> Column:
    """Hash the key columns to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is stable across task retries and changes in file layout.
    Different salts produce independent values.
    """
    key_hash = F.xxhash64(F.lit(salt), F.lit(seed), *keys)
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)
