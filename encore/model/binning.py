"""Executor-side feature binning. Inputs are run-length encoded, so each run of equal values is binned only once."""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Run-length encoding of a feature group: (bin indices per run, run lengths).
Runs = tuple[np.ndarray, np.ndarray]


class Feature(NamedTuple):
    """A feature vector entry: the value of a ``source`` column, or an indicator that it matches ``equals``."""

    position: int
    source: int
    equals: float | None
    thresholds: np.ndarray

    def bins(self, values: np.ndarray) -> np.ndarray:
        bin_indices = np.searchsorted(
            self.thresholds, values if self.equals is None else values == self.equals
        )
        return bin_indices.astype(np.min_scalar_type(len(self.thresholds)))


def as_matrix(rows: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists without nulls to a matrix with one row per list."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to an Arrow binary value without creating per-row Python objects."""
    offsets = (
        np.arange(len(matrix) + 1, dtype=np.int64) * matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def from_binary(rows: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Deserialize one or more rows produced by ``as_binary`` into a matrix."""
    _, offsets, data = (large_array := rows.cast(pa.large_binary())).buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [large_array.offset, large_array.offset + len(rows)]
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[start:end]
        .view(dtype)
        .reshape(len(rows), -1)
    )


def compute_binned_runs(
    sources: np.ndarray, groups: Sequence[Sequence[Feature]]
) -> list[Runs]:
    """Bin and run-length encode each feature group, starting a new run whenever any of its ``sources`` changes."""
    changed, runs = sources[1:] != sources[:-1], []
    for group in groups:
        is_run_start = changed[:, sorted({feature.source for feature in group})].any(
            axis=1
        )
        run_starts = np.flatnonzero(np.append(True, is_run_start))
        bins = np.stack(
            [feature.bins(sources[run_starts, feature.source]) for feature in group],
            axis=1,
        )
        runs.append((bins, np.diff(run_starts, append=len(sources))))
    return runs
