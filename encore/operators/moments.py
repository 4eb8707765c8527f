"""Element-wise summary statistics for an array column, computed without exploding it."""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame

# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "position int, n_rows long, n_values long, total double, squares double, low double, high double"


class _Moments(NamedTuple):
    n_rows: np.ndarray
    n_values: np.ndarray
    total: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, arrays: pa.Array) -> "_Moments":
        elements = arrays.flatten()
        values, is_valid = (
            array.to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
            for array in (elements, elements.is_valid())
        )
        masked = np.where(is_valid, values, 0)
        count = is_valid.sum(axis=0)
        total = masked.sum(axis=0)
        masked -= total / np.maximum(count, 1)
        masked *= is_valid
        # As in Spark, NaN is greater than every number.
        low = np.fmin.reduce(values)
        high = np.where(is_valid, values, -np.inf).max(axis=0)
        return cls(
            np.full_like(count, len(arrays)),
            count,
            total,
            np.einsum("ij,ij->j", masked, masked),
            low,
            high,
        )

    def merged(self, other: "_Moments") -> "_Moments":
        count = self.n_values + other.n_values
        delta = self.total / np.maximum(self.n_values, 1) - other.total / np.maximum(
            other.n_values, 1
        )
        squares = (
            self.squares
            + other.squares
            + delta**2 * self.n_values * other.n_values / np.maximum(count, 1)
        )
        low = np.fmin(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return _Moments(
            self.n_rows + other.n_rows,
            count,
            self.total + other.total,
            squares,
            low,
            high,
        )


def partial_moments(df: DataFrame, by: list[str], values: Column) -> DataFrame:
    """Compute partial aggregates with one row per partition, ``by`` group and array ``position``.

    ``values`` must hold equal-length arrays of doubles. ``n_rows`` counts all elements and ``n_values`` the non-null
    ones, which are summarised by ``total`` (sum), ``squares`` (sum of squared deviations from the mean), ``low``
    (minimum) and ``high`` (maximum). ``low`` and ``high`` are undefined when ``n_values`` is 0.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_key = {}
        for batch in batches:
            indexed = pa.table(batch.select(by)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            groups = indexed.group_by(by, use_threads=False).aggregate(
                [("_row", "list")]
            )
            for key, row_indices in zip(
                zip(*groups.select(by).columns), groups["_row_list"]
            ):
                moments = _Moments.of(batch["_values"].take(row_indices.values))
                moments_by_key[key] = (
                    moments_by_key[key].merged(moments)
                    if key in moments_by_key
                    else moments
                )
        for key, moments in moments_by_key.items():
            positions = np.arange(len(moments.total), dtype=np.int32)
            key_arrays = (pa.repeat(value, len(positions)) for value in key)
            yield pa.record_batch(
                [*key_arrays, positions, *moments], [*by, "position", *moments._fields]
            )

    schema = f"{df.select(*by).schema.toNullable().toDDL()}, {_SCHEMA}"
    return df.select(*by, values.alias("_values")).mapInArrow(
        aggregate_partition, schema
    )
