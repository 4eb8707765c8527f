"""Score rows against fitted trees, either unchanged or with one feature value swapped for another row's.

Each leaf is assigned a bit, and each feature bin has a bitmask of the leaves it can reach. ANDing the masks of a row's
bins gives its exit leaves, so all trees are traversed at once (Lucchese et al., "QuickScorer", 2015).
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from encore.model.binning import Feature, compute_binned_runs
from encore.sources.files import Location
from encore.sources.scratch import create_scratch_folder

# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 32

# Process rows in slices of about this many words so the working set fits in the CPU cache.
_SLICE_WORDS = 2**14

# Similar rows collapse into few runs, so bin this many slices at once.
_RUN_SLICES = 32


class Split(NamedTuple):
    """An internal tree node. Each child is either another split or a leaf index."""

    feature: int
    threshold: float
    low: "Split | np.int16"
    high: "Split | np.int16"


class Tree(NamedTuple):
    """A tree's root node and leaf values."""

    root: Split | np.int16
    leaves: np.ndarray


def extract_trees(
    model: GBTClassificationModel, model_dir: Location | None = None
) -> list[Tree]:
    """Extract the model's trees, with leaf values scaled by the tree weights. A positive leaf sum predicts label 1.

    PySpark does not expose tree nodes, so they are read from the saved model's Parquet data. If ``model_dir`` is not
    given, the model is first saved to a scratch directory.
    """
    spark = SparkSession.active()
    if model_dir is None:
        scratch_dir = create_scratch_folder(spark, "trees")
        model.save(str(scratch_dir / "model"))
        trees = extract_trees(model, scratch_dir / "model")
        scratch_dir.discard()
        return trees
    node_rows = spark.read.parquet(str(model_dir / "data")).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def parse_node(tree_id: int, node_id: int, leaves: list[float]) -> Split | np.int16:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            leaves.append(node.prediction)
            return np.int16(len(leaves) - 1)
        low = parse_node(tree_id, node.leftChild, leaves)
        high = parse_node(tree_id, node.rightChild, leaves)
        return Split(
            node.split.featureIndex, node.split.leftCategoriesOrThreshold[0], low, high
        )

    trees = []
    for tree_id, weight in enumerate(model.treeWeights):
        leaves = []
        root = parse_node(tree_id, 0, leaves)
        trees.append(Tree(root, weight * np.array(leaves)))
    return trees


def _iter_leaf_paths(
    node: Split | np.int16, path: tuple = ()
) -> Iterator[tuple[int, tuple]]:
    """Yield each leaf index with its path from the root, as one (feature, threshold, is_high) tuple per split."""
    if isinstance(node, Split):
        yield from _iter_leaf_paths(
            node.low, (*path, (node.feature, node.threshold, False))
        )
        yield from _iter_leaf_paths(
            node.high, (*path, (node.feature, node.threshold, True))
        )
    else:
        yield int(node), path


class _MarginDeltas:
    """Computes the change in a row's margin when a single feature moves to any other bin.

    Each (feature, bin) pair is a *cell*. A leaf blocked by exactly one feature is blocked at the *fork*, the node where
    its path diverges from the row's, and is reachable for one contiguous range of that feature's cells. Its delta goes
    into a difference array: added at the start of the range and subtracted at the end. Fixed-point arithmetic makes
    the two cancel exactly.
    """

    def __init__(
        self,
        leaves: np.ndarray,
        paths: Mapping[int, tuple],
        thresholds: Mapping[int, np.ndarray],
    ):
        *offsets, n_cells = np.cumsum(
            [0, *(len(edges) + 1 for edges in thresholds.values())]
        ).tolist()
        self.first_cells = dict(zip(thresholds, offsets))
        self._width = n_cells + 1
        self.unit = 2.0 ** (np.frexp(np.abs(leaves).max(axis=1).sum())[1] - 60)
        self._values = np.rint(leaves.ravel() / self.unit).astype(np.int64)
        # A route sets one bit per high branch, with the root at bit 0. Ranges are indexed by [leaf, 1-based depth].
        self._routes = np.zeros(leaves.size, np.uint32)
        self._depths = max(map(len, paths.values())) + 1
        self._opens, self._closes = np.zeros((2, leaves.size, self._depths), np.intp)
        for leaf, path in paths.items():
            ranges = {
                feature: [0, len(thresholds[feature]) + 1] for feature, _, _ in path
            }
            for feature, threshold, is_high in path:
                (low, high), first_high = (
                    ranges[feature],
                    int(thresholds[feature].searchsorted(threshold)) + 1,
                )
                ranges[feature] = (
                    (max(low, first_high), high)
                    if is_high
                    else (low, min(high, first_high))
                )
            self._routes[leaf] = sum(
                is_high << depth for depth, (_, _, is_high) in enumerate(path)
            )
            for depth, (feature, _, _) in enumerate(path, start=1):
                (low, high), offset = ranges[feature], self.first_cells[feature]
                self._opens[leaf, depth], self._closes[leaf, depth] = (
                    offset + low,
                    offset + max(low, high),
                )

    def changes(self, exit_leaves: np.ndarray, blocked_once: np.ndarray) -> np.ndarray:
        """Return the margin deltas indexed by [row, cell], in multiples of ``unit``.

        Both inputs are indexed by [row, word]. ``exit_leaves`` holds the leaf reached in that word's tree, and
        ``blocked_once`` is a bitmask of the leaves blocked by exactly one feature.
        """
        n_rows, n_words = blocked_once.shape
        diffs = np.zeros(n_rows * self._width, np.int64)
        row_offsets = np.repeat(np.arange(n_rows) * self._width, n_words)
        leaf_offsets = np.tile(np.arange(n_words) * (_WORD_BITS + 1), n_rows)
        bits, routes, values = (
            blocked_once.ravel(),
            self._routes.take(exit_leaves),
            self._values.take(exit_leaves),
        )
        routes, values = routes.ravel(), values.ravel()
        while n_remaining := np.count_nonzero(bits):
            # Zero words map to empty ranges, so only filter them out once enough have accumulated.
            if 3 * n_remaining < 2 * len(bits):
                active = np.flatnonzero(bits != 0)
                bits, row_offsets, leaf_offsets, routes, values = (
                    arr.take(active)
                    for arr in (bits, row_offsets, leaf_offsets, routes, values)
                )
            decremented = bits - np.uint32(1)
            leaves = leaf_offsets + np.bitwise_count(decremented & ~bits)
            route_diff = self._routes.take(leaves) ^ routes | np.uint32(
                1 << self._depths - 2
            )
            forks = leaves * self._depths + np.bitwise_count(
                route_diff ^ (route_diff - np.uint32(1))
            )
            # Unpickled arrays carry a copy of their dtype, which would force ``ufunc.at`` onto its slow path.
            deltas = (self._values.take(leaves) - values).view(np.int64)
            np.add.at(diffs, row_offsets + self._opens.take(forks), deltas)
            np.subtract.at(diffs, row_offsets + self._closes.take(forks), deltas)
            bits = bits & decremented
        return diffs.cumsum(out=diffs).reshape(n_rows, -1)


class Forest:
    """A tree ensemble encoded as leaf bitmasks. ``thresholds`` holds the bin edges of each feature used in a split."""

    def __init__(self, trees: Sequence[Tree]):
        self._tree_words = np.array(
            [-(-len(tree.leaves) // _WORD_BITS) for tree in trees]
        )
        self._first_words = np.cumsum(self._tree_words) - self._tree_words
        self._all = np.zeros(self._tree_words.sum(), np.uint32)
        # The extra last slot is the value of a word with no bits set, whose tree's exit leaf is in another word.
        self._leaves = np.zeros((len(self._all), _WORD_BITS + 1))
        conditions = defaultdict(list)
        paths = {}
        for first_word, tree in zip(self._first_words.tolist(), trees):
            for leaf, path in _iter_leaf_paths(tree.root):
                word, bit = divmod(first_word * _WORD_BITS + leaf, _WORD_BITS)
                self._all[word] |= np.uint32(1 << bit)
                self._leaves[word, bit], paths[word * (_WORD_BITS + 1) + bit] = (
                    tree.leaves[leaf],
                    path,
                )
                for feature, threshold, is_high in path:
                    conditions[feature].append(
                        (threshold, is_high, word, ~np.uint32(1 << bit))
                    )

        self.thresholds = {
            feature: np.unique([cond[0] for cond in conditions[feature]])
            for feature in sorted(conditions)
        }
        self._allowed = {
            feature: np.tile(self._all, (len(edges) + 1, 1))
            for feature, edges in self.thresholds.items()
        }
        for feature, bin_masks in self._allowed.items():
            for threshold, is_high, word, clear_mask in conditions[feature]:
                first_high = np.searchsorted(self.thresholds[feature], threshold) + 1
                bin_masks[
                    slice(first_high) if is_high else slice(first_high, None), word
                ] &= clear_mask
        self._detours = _MarginDeltas(self._leaves, paths, self.thresholds)

    def margins(
        self, sources: np.ndarray, groups: Sequence[Sequence[Feature]]
    ) -> np.ndarray:
        """Sum each row's leaf values. ``groups`` must hold the split features, with this forest's ``thresholds``."""
        margins = np.empty(len(sources))
        for chunk in self._slices(len(sources), _RUN_SLICES):
            reached = np.tile(self._all, (len(margins[chunk]), 1))
            for group, (bins, lengths) in zip(
                groups, compute_binned_runs(sources[chunk], groups)
            ):
                run_masks = np.tile(self._all, (len(bins), 1))
                for feature, feature_bins in zip(group, bins.T):
                    run_masks &= self._allowed[feature.position].take(
                        feature_bins, axis=0
                    )
                reached &= np.repeat(run_masks, lengths, axis=0)
            margins[chunk] = self._leaves.take(self._leaf_numbers(reached)).sum(axis=1)
        return margins

    def swaps(
        self, bins: Mapping[int, np.ndarray], swap_idx: np.ndarray, n_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``compute_permuted_margins`` for rows with ``n_features`` features, given the split features' ``bins``.

        A swap can only move a row to a leaf that was blocked by the swapped feature alone. Those few leaves are visited
        once per row, regardless of the number of repeats, and each swap is then a lookup.
        """
        n_repeats, n_rows = swap_idx.shape
        margins = np.empty(n_rows)
        permuted = np.zeros((n_rows, n_repeats, n_features))
        split_features = list(self._allowed)
        cells = np.empty((n_rows, len(self._allowed)), np.intp)
        for column, feature in enumerate(split_features):
            cells[:, column] = (
                bins[feature].astype(np.intp) + self._detours.first_cells[feature]
            )
        for chunk in self._slices(n_rows):
            reached = np.tile(self._all, (len(margins[chunk]), 1))
            blocked_at_most_once = reached.copy()
            for feature, bin_masks in self._allowed.items():
                row_masks = bin_masks.take(bins[feature][chunk], axis=0)
                blocked_at_most_once &= row_masks
                blocked_at_most_once |= reached
                reached &= row_masks
            leaves = self._leaf_numbers(reached)
            margins[chunk] = self._leaves.take(leaves).sum(axis=1)
            if len(self._all) > len(self._tree_words):
                leaves = np.add.reduceat(
                    leaves * (reached != 0), self._first_words, axis=1
                )
                leaves = np.repeat(leaves, self._tree_words, axis=1)
            deltas = self._detours.changes(leaves, blocked_at_most_once ^ reached)
            flat_idx = (
                cells.take(swap_idx[:, chunk].T, axis=0)
                + np.arange(0, deltas.size, deltas.shape[1])[:, None, None]
            )
            permuted[chunk, :, split_features] = (
                deltas.take(flat_idx) * self._detours.unit
            )
        permuted += margins[:, None, None]
        return margins, permuted.swapaxes(0, 1)

    def _slices(self, n_rows: int, size_factor: int = 1) -> Iterator[slice]:
        step = max(1, size_factor * _SLICE_WORDS // len(self._all))
        return (slice(start, start + step) for start in range(0, n_rows, step))

    def _leaf_numbers(self, reached: np.ndarray) -> np.ndarray:
        """Return the global index of the leaf ``reached`` in each word."""
        return np.arange(len(self._all)) * (_WORD_BITS + 1) + np.bitwise_count(
            reached - np.uint32(1)
        )


def compute_permuted_margins(
    trees: list[Tree], inputs: np.ndarray, swap_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's margin (sum of leaf values) and the margins after each swap, indexed by [repeat, row, feature].

    A swap replaces a single feature's value with the value from row ``swap_idx[repeat, row]``.
    """
    forest = Forest(trees)
    bins = {
        feature: np.searchsorted(edges, inputs[:, feature])
        for feature, edges in forest.thresholds.items()
    }
    return forest.swaps(bins, swap_idx, inputs.shape[1])
