"""Executor-side boosting code: bin rows into compact blocks and aggregate residuals by tree node and bin.

Most features are constant across many of a customer's periods, so a block dictionary-encodes the bin combinations of
each group of features that change together. Rows that differ only in the most frequently changing group (the
*volatile* group) form a *run*. They share one margin and one tree path until a split separates them. Residuals are
pre-aggregated per combination, and only those sums are added to the per-feature histograms.

Sums use fixed-point arithmetic, so they are exact and independent of how rows are partitioned into blocks and tasks.
"""

import gc
import pickle
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from encore.model.binning import Feature, Runs, as_matrix, compute_binned_runs

# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 2**17
FIXED_POINT_SCALE = 2.0**30

# A row's kind is its label, plus this offset if it belongs to the validation set.
VALIDATION_KIND = 2

_WORD_BITS = 32

# A worker only exceeds this many Python objects after it has loaded large libraries.
_GC_FREEZE_THRESHOLD = 20_000

# Internal node ID -> (group, column in group, last low-side bin). The root is 1; node n has children 2n and 2n + 1.
Splits = Mapping[int, tuple[int, int, int]]


class Block(NamedTuple):
    """Encoded rows of a single kind. Stored as a plain tuple so it can be deserialised without this module.

    ``bins`` holds each group's bin combinations, indexed by [feature, code]. ``codes`` holds the code of each run's
    first row, indexed by [group, run]. ``restless`` is the index of the volatile group, and ``row_codes`` holds every
    row's code in that group.
    """

    kind: int
    bins: Sequence[np.ndarray]
    restless: int
    row_codes: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    margins: np.ndarray


def pack_blocks(
    batches: Iterable[pa.RecordBatch], groups: Sequence[Sequence[Feature]]
) -> Iterator[pa.RecordBatch]:
    """Convert batches with ``sources`` and ``kind`` columns into pickled blocks."""
    buffers, row_counts = defaultdict(list), Counter()

    def flush_buffer(kind: int) -> pa.RecordBatch:
        del row_counts[kind]
        block = _build_block(
            kind, *zip(*map(_encode_bin_combinations, zip(*buffers.pop(kind))))
        )
        return pa.record_batch({"block": [pickle.dumps(tuple(block))]})

    for batch in batches:
        kinds = batch["kind"].to_numpy()
        sources = as_matrix(batch["sources"])
        for kind in np.unique(kinds).tolist():
            kind_sources = sources[kinds == kind]
            buffers[kind].append(compute_binned_runs(kind_sources, groups))
            row_counts[kind] += len(kind_sources)
            if row_counts[kind] >= BLOCK_ROWS:
                yield flush_buffer(kind)
    yield from map(flush_buffer, list(buffers))
    pa.default_memory_pool().release_unused()


def _encode_bin_combinations(parts: Sequence[Runs]) -> tuple[np.ndarray, np.ndarray]:
    bins, lengths = map(np.concatenate, zip(*parts))
    _, unique_idx, codes = np.unique(
        bins.view(f"V{bins[0].nbytes}").ravel(), return_index=True, return_inverse=True
    )
    return np.ascontiguousarray(bins[unique_idx].T), np.repeat(
        codes.astype(np.min_scalar_type(len(unique_idx))), lengths
    )


def _build_block(
    kind: int, bins: Sequence[np.ndarray], codes: Sequence[np.ndarray]
) -> Block:
    """Build a block from per-group ``codes``, sorting the rows to maximise run length."""
    volatile, *stable = np.argsort(
        [-np.count_nonzero(arr[1:] != arr[:-1]) for arr in codes]
    ).tolist()
    sorted_codes = np.stack(codes).take(
        np.lexsort([codes[group] for group in (volatile, *stable)]), axis=1
    )
    starts = np.flatnonzero(
        np.append(
            True, (sorted_codes[stable, 1:] != sorted_codes[stable, :-1]).any(axis=0)
        )
    )
    row_codes = sorted_codes[volatile].astype(codes[volatile].dtype)
    run_codes = sorted_codes.take(starts, axis=1)
    return Block(
        kind,
        bins,
        volatile,
        row_codes,
        starts.astype(np.int32),
        run_codes,
        np.zeros(len(starts)),
    )


def _split_runs(block: Block, cuts: Splits) -> tuple[Block, np.ndarray | None]:
    """Subdivide runs so that none spans both sides of a tree split.

    Return the block and a mask of the run starts that already existed (``None`` if no split uses the volatile group).
    """
    conditions = {
        (column, split_bin)
        for group, column, split_bin in cuts.values()
        if group == block.restless
    }
    if not conditions:
        return block, None
    was_start = np.zeros(len(block.row_codes), bool)
    was_start[block.starts] = True
    is_start = was_start.copy()
    for column, split_bin in conditions:
        is_high = (block.bins[block.restless][column] > split_bin).take(block.row_codes)
        is_start[1:] |= is_high[1:] != is_high[:-1]
    starts = np.flatnonzero(is_start)
    is_original = was_start.take(starts)
    parents = np.cumsum(is_original) - 1
    codes = block.codes.take(parents, axis=1)
    codes[block.restless] = block.row_codes.take(starts)
    return (
        block._replace(
            starts=starts.astype(np.int32),
            codes=codes,
            margins=block.margins.take(parents),
        ),
        is_original,
    )


def _iter_node_runs(
    block: Block, cuts: Splits, nodes: Sequence[int]
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each chunk of ``nodes``, yield its slice, the runs that reach it and each run's node index within it.

    Each node is assigned a bit, and each bin combination has a bitmask of the nodes it can reach.
    """
    for start in range(0, len(nodes), _WORD_BITS):
        chunk = slice(start, start + _WORD_BITS)
        child_masks = defaultdict(lambda: [0, 0])
        for bit, node in enumerate(nodes[chunk]):
            while node > 1:
                node, side = divmod(node, 2)
                child_masks[node][side] |= 1 << bit
        full_mask = np.uint32((1 << len(nodes[chunk])) - 1)
        group_masks = {}
        for node, (low, high) in child_masks.items():
            group, column, split_bin = cuts[node]
            mask = (block.bins[group][column] > split_bin) * np.uint32(low | high) ^ (
                full_mask ^ np.uint32(high)
            )
            group_masks[group] = mask & group_masks.get(group, full_mask)
        reached = np.full(len(block.margins), full_mask)
        for group, mask in group_masks.items():
            reached &= mask.take(block.codes[group])
        run_idx = np.flatnonzero(reached != 0)
        yield chunk, run_idx, np.bitwise_count(
            reached.take(run_idx) - np.uint32(1)
        ).astype(np.intp)


def with_tree(stored: tuple, cuts: Splits, steps: Mapping[int, float]) -> tuple:
    """Return the block with each row's leaf value from ``steps`` added to its margin."""
    _freeze_worker_gc()
    block, is_original = _split_runs(Block(*stored), cuts)
    leaves = [node for node in steps if node not in cuts]
    deltas = np.empty_like(block.margins)
    for chunk, run_idx, leaf_idx in _iter_node_runs(block, cuts, leaves):
        deltas[run_idx] = np.array([steps[leaf] for leaf in leaves[chunk]]).take(
            leaf_idx
        )
    block = block._replace(margins=deltas + block.margins)
    if is_original is not None:
        # Keep a new run boundary only where the margin updates on either side differ.
        boundaries = np.flatnonzero(
            is_original | np.append(True, deltas[1:] != deltas[:-1])
        )
        starts, codes, margins = (
            arr.take(boundaries, axis=-1)
            for arr in (block.starts, block.codes, block.margins)
        )
        block = block._replace(starts=starts, codes=codes, margins=margins)
    return tuple(block)


def summarise(
    blocks: Iterable[tuple],
    cuts: Splits,
    nodes: Sequence[int],
    offsets: Sequence[np.ndarray],
    cells: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the histograms of ``nodes`` and, if the tree has no splits yet, the total log loss per kind.

    Histograms are indexed by [node, label, statistic, cell], where the statistic is row count or residual sum. Each
    feature has one cell per bin, starting at its entry in ``offsets``. Residuals and losses are multiplied by
    ``FIXED_POINT_SCALE``.
    """
    _freeze_worker_gc()
    histograms = np.zeros((len(nodes), 2, 2, cells), np.int64)
    losses = np.zeros(2 * VALIDATION_KIND, np.int64)
    ends = [*(starts[0] for starts in offsets[1:]), cells]
    is_binary = [np.diff(starts, append=end) == 2 for starts, end in zip(offsets, ends)]
    for block in map(Block._make, blocks):
        sign = 2 * (block.kind % VALIDATION_KIND) - 1
        if not cuts:
            neg_logits = -2 * sign * block.margins
            loss = np.maximum(neg_logits, 0) + np.log(1 + np.exp(-np.abs(neg_logits)))
            losses[block.kind] += np.ceil(loss * FIXED_POINT_SCALE).astype(
                np.int64
            ) @ _run_lengths(block)
        if block.kind >= VALIDATION_KIND:
            continue
        block, _ = _split_runs(block, cuts)
        for chunk, run_idx, node_idx in _iter_node_runs(block, cuts, nodes):
            lengths = _run_lengths(block).take(run_idx)
            totals = np.zeros((len(nodes[chunk]), cells), complex)
            # Pack the row count (real part) and residual sum (imaginary part) so one addition accumulates both.
            row_stats = np.ones(len(run_idx), complex)
            row_stats.imag = np.rint(
                4
                * sign
                * FIXED_POINT_SCALE
                / (1 + np.exp(2 * sign * block.margins.take(run_idx)))
            )
            run_stats = row_stats * lengths
            for group, bins in enumerate(block.bins):
                sums = np.zeros(len(totals) * bins.shape[1], complex)
                node_offsets = node_idx * bins.shape[1]
                if group == block.restless:
                    row_to_run = np.repeat(np.arange(len(run_idx)), lengths)
                    run_offsets = block.starts.take(run_idx) - (
                        np.cumsum(lengths) - lengths
                    )
                    codes = block.row_codes.take(
                        run_offsets.take(row_to_run) + np.arange(len(row_to_run))
                    )
                    np.add.at(
                        sums,
                        node_offsets.take(row_to_run) + codes,
                        row_stats.take(row_to_run),
                    )
                else:
                    np.add.at(
                        sums, node_offsets + block.codes[group].take(run_idx), run_stats
                    )
                _accumulate_histograms(
                    sums, bins, offsets[group], is_binary[group], totals
                )
            histograms[chunk, block.kind, 0] += totals.real.astype(np.int64)
            histograms[chunk, block.kind, 1] += totals.imag.astype(np.int64)
    yield histograms, losses


def _freeze_worker_gc() -> None:
    """Exclude loaded libraries from garbage collection, which runs after every task and can outlast the task itself."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _run_lengths(block: Block) -> np.ndarray:
    return np.diff(block.starts, append=len(block.row_codes))


def _accumulate_histograms(
    sums: np.ndarray,
    bins: np.ndarray,
    offsets: np.ndarray,
    is_binary: np.ndarray,
    totals: np.ndarray,
) -> None:
    """Add each node's per-combination ``sums`` to ``totals`` in place. ``is_binary`` marks features with two bins."""
    nonempty = np.flatnonzero(sums.real != 0)
    node_idx = nonempty // bins.shape[1]
    stats = sums.take(nonempty)
    codes = nonempty - node_idx * bins.shape[1]
    cells = bins[~is_binary].take(codes, axis=1) + node_idx * totals.shape[1]
    cells += offsets[~is_binary, None]
    np.add.at(totals.reshape(-1), cells.ravel(), np.tile(stats, len(cells)))
    if not is_binary.any():
        return
    binary_bins = bins[is_binary].take(codes, axis=1).astype(float)
    low_cells = offsets[is_binary]
    bounds = np.searchsorted(node_idx, np.arange(len(totals) + 1)).tolist()
    for node_totals, start, end in zip(totals, bounds, bounds[1:]):
        high_sums = (
            (binary_bins[:, start:end] @ stats[start:end].view(float).reshape(-1, 2))
            .view(complex)
            .ravel()
        )
        node_totals[low_cells] += stats[start:end].sum() - high_sums
        node_totals[low_cells + 1] += high_sums


def added(left: Sequence[np.ndarray], right: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Merge two summaries by element-wise addition."""
    return [a + b for a, b in zip(left, right)]
