"""Test histograms over run-length encoded rows against row-by-row sums on synthetic data."""

import pickle

import numpy as np
import pyarrow as pa

from encore.model.binning import Feature
from encore.model.histograms import FIXED_POINT_SCALE, pack_blocks, summarise, with_tree

BIN_COUNTS = [2, 9, 300, 2, 50]
FEATURES = [
    Feature(i, i, None, np.arange(num_bins - 1) + 0.5)
    for i, num_bins in enumerate(BIN_COUNTS)
]
GROUPS = [FEATURES[:3], FEATURES[3:]]
OFFSETS = np.cumsum([0, *BIN_COUNTS[:-1]])


def make_weekly_block() -> tuple[np.ndarray, tuple]:
    """Return the bins and packed block for 200 customers over 50 weeks. Only the second feature group varies weekly."""
    customer_bins = np.random.default_rng(0).integers(BIN_COUNTS[:3], size=(200, 3))
    weeks = np.tile(np.arange(50), 200)
    bins = np.column_stack([np.repeat(customer_bins, 50, axis=0), weeks % 2, weeks])
    batch = pa.record_batch(
        {"sources": bins.astype(float).tolist(), "kind": np.ones(len(bins), int)}
    )
    (packed_batch,) = pack_blocks([batch], GROUPS)
    return bins, pickle.loads(packed_batch["block"][0].as_py())


def test_block_grows_only_where_tree_splits_on_weekly_features():
    bins, block = make_weekly_block()
    updated_block = with_tree(
        block, {1: (0, 1, 0), 2: (1, 1, 20)}, {3: 0.1, 4: 0.2, 5: 0.3}
    )
    assert len(pickle.dumps(updated_block)) < 2 * len(bins)


def test_histograms_match_row_level_sums_when_deep_trees_split_runs():
    (bins, block), rng = make_weekly_block(), np.random.default_rng(1)
    margins = np.zeros(len(bins))
    leaves = list(range(64, 128))
    for _ in range(3):
        split_features = rng.integers(len(BIN_COUNTS), size=64)
        split_bins, nodes = rng.integers(
            np.take(BIN_COUNTS, split_features) - 1
        ), np.ones(len(bins), int)
        splits = {
            node: (*divmod(int(split_features[node]), 3), int(split_bins[node]))
            for node in range(1, 64)
        }
        for _ in range(6):
            nodes = 2 * nodes + (
                bins[np.arange(len(bins)), split_features[nodes]] > split_bins[nodes]
            )

        expected = np.zeros((len(leaves), 2, 2, sum(BIN_COUNTS)), np.int64)
        residuals = np.rint(4 * FIXED_POINT_SCALE / (1 + np.exp(2 * margins))).astype(
            np.int64
        )
        for stat_index, increments in enumerate((1, residuals[:, None])):
            np.add.at(
                expected[:, 1, stat_index],
                (nodes[:, None] - 64, bins + OFFSETS),
                increments,
            )
        ((actual, _),) = summarise(
            [block], splits, leaves, np.split(OFFSETS, [3]), sum(BIN_COUNTS)
        )
        np.testing.assert_array_equal(actual, expected)

        leaf_values = rng.normal(size=128)
        block = with_tree(block, splits, {leaf: leaf_values[leaf] for leaf in leaves})
        margins = margins + leaf_values[nodes]
