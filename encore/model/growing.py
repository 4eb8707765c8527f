"""Histogram-based gradient boosting with one Spark aggregation per tree level.

The loss, split criterion and leaf values match ``GBTClassifier``, and the result is the same model type. That estimator
scans every feature of every row at every level, which is far too slow for a weekly panel; see ``histograms`` for the
approach used instead.
"""

import pickle
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import LABEL, PANEL_KEY
from encore.functions.values import deterministic_uniform
from encore.model.binning import Feature
from encore.model.encoding import DesignEncoder
from encore.model.histograms import (
    VALIDATION_KIND,
    FIXED_POINT_SCALE,
    added,
    pack_blocks,
    summarise,
    with_tree,
)
from encore.model.tree_paths import Split, Tree
from encore.parallel import compute_partition_count
from encore.settings import BoostingParams
from encore.sources.scratch import ensure_checkpoint_dir

_CHECKPOINT_TREES = 25

# Blocks are already bytes. With PySpark's usual storage levels, the JVM would deserialize them at every tree level.
_CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# With far fewer panel rows than this, startup overhead dominates a boosting task's runtime.
_ROWS_PER_TASK = 1_000_000

# Above this many tasks, histograms are merged on the executors first with treeReduce.
_DIRECT_TASKS = 64

# Bin edges are quantiles of a sample of ``max_bins**2`` rows, or this many if larger, as in Spark ML's trees.
_MIN_BIN_SAMPLE_ROWS = 10_000


class BoostingRound(NamedTuple):
    """A tree and the class-balanced losses after adding it. The root is node 1; node n has children 2n and 2n + 1."""

    splits: dict[int, tuple[int, float]]
    values: dict[int, float]
    weight: float
    train_loss: float
    validation_loss: float | None


class BinnedDataset(NamedTuple):
    """Binned rows in shuffled blocks, reusable across fits. ``counts`` holds row counts by [is_holdout, label]."""

    packed: RDD
    groups: list[list[Feature]]
    counts: np.ndarray
    weights: np.ndarray


def bin_rows(
    df: DataFrame,
    is_holdout: Column,
    counts: np.ndarray,
    encoder: DesignEncoder,
    boosting: BoostingParams,
) -> BinnedDataset:
    """Bin rows within their input partitions, so only the compact blocks are shuffled."""
    weights = counts[0].sum() / (2 * counts[0])
    groups = _build_feature_groups(
        df.filter(~is_holdout), int(counts[0].sum()), weights, encoder, boosting
    )
    num_partitions = min(
        compute_partition_count(int(counts.sum()), _ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    kind = (VALIDATION_KIND * is_holdout.cast("int") + F.col(LABEL)).cast("int")
    encoded_df = df.select(encoder.packed_sources(), kind.alias("kind"))
    packed = encoded_df.mapInArrow(
        lambda batches: pack_blocks(batches, groups), "block binary"
    )
    ensure_checkpoint_dir(df.sparkSession)
    return BinnedDataset(
        packed.repartition(num_partitions).rdd, groups, counts, weights
    )


def boost(binned: BinnedDataset, boosting: BoostingParams) -> Iterator[BoostingRound]:
    """Lazily train up to ``max_trees`` trees, yielding one boosting round at a time."""
    packed, groups, counts, weights = binned
    cells = [
        (group_idx, column, bin_idx)
        for group_idx, group in enumerate(groups)
        for column, feature in enumerate(group)
        for bin_idx in range(len(feature.thresholds) + 1)
    ]
    is_first_bin = np.array([bin_idx == 0 for _, _, bin_idx in cells])
    offsets = np.split(
        np.flatnonzero(is_first_bin), np.cumsum([len(group) for group in groups])[:-1]
    )
    feature_ids = np.cumsum(is_first_bin) - 1
    order = np.argsort(
        [groups[group][column].position for group, column, _ in cells], kind="stable"
    )
    num_partitions = packed.getNumPartitions()

    def aggregate_stats(
        blocks: RDD, cuts: dict, nodes: list[int]
    ) -> Sequence[np.ndarray]:
        stats = blocks.mapPartitions(
            partial(
                summarise, cuts=cuts, nodes=nodes, offsets=offsets, cells=len(cells)
            )
        )
        return (
            stats.reduce(added)
            if num_partitions <= _DIRECT_TASKS
            else stats.treeReduce(added)
        )

    def grow_tree(blocks: RDD, root_hist: np.ndarray) -> tuple[dict, dict[int, float]]:
        cuts, level_hists, totals = (
            {},
            {1: root_hist},
            {1: root_hist[..., : len(groups[0][0].thresholds) + 1].sum(axis=-1)},
        )
        for depth in range(1, boosting.max_depth + 1):
            smaller_children = []
            for node, hist in level_hists.items():
                if best_split := _find_best_split(
                    hist,
                    totals[node],
                    feature_ids,
                    order,
                    weights,
                    boosting.min_leaf_rows,
                ):
                    cell, left = best_split
                    cuts[node], totals[2 * node], totals[2 * node + 1] = (
                        cells[cell],
                        left,
                        totals[node] - left,
                    )
                    smaller_children.append(
                        min(
                            2 * node,
                            2 * node + 1,
                            key=lambda child: totals[child][:, 0].sum(),
                        )
                    )
            if not smaller_children or depth == boosting.max_depth:
                break
            # Histogram subtraction: the larger child's histogram is the parent's minus the smaller child's.
            child_hists = dict(
                zip(
                    smaller_children, aggregate_stats(blocks, cuts, smaller_children)[0]
                )
            )
            level_hists = child_hists | {
                child ^ 1: level_hists[child // 2] - hist
                for child, hist in child_hists.items()
            }
        return cuts, {
            node: weights @ stats[:, 1] / (weights @ stats[:, 0]) / FIXED_POINT_SCALE
            for node, stats in totals.items()
        }

    cached = [packed.map(lambda row: pickle.loads(row.block)).persist(_CACHE_LEVEL)]
    try:
        (root_hist,), _ = aggregate_stats(cached[0], {}, [1])
        for num_trees in range(1, boosting.max_trees + 1):
            (cuts, values), weight = (
                grow_tree(cached[0], root_hist),
                boosting.learning_rate,
            )
            if num_trees == 1:
                # The first tree is fitted to labels encoded as -1 and 1, which are half the residuals at margin 0.
                values, weight = {
                    node: value / 2 for node, value in values.items()
                }, 1.0
            margin_updates = {
                node: float(weight * value) for node, value in values.items()
            }
            cached.append(
                cached[0].map(partial(with_tree, cuts=cuts, steps=margin_updates))
            )
            cached[1].persist(_CACHE_LEVEL)
            if num_trees % _CHECKPOINT_TREES == 0 and num_trees < boosting.max_trees:
                cached[1].checkpoint()
            (root_hist,), losses = aggregate_stats(cached[1], {}, [1])
            cached.pop(0).unpersist()
            splits = {
                node: (
                    groups[group][column].position,
                    float(groups[group][column].thresholds[bin_idx]),
                )
                for node, (group, column, bin_idx) in cuts.items()
            }
            yield BoostingRound(
                splits,
                values,
                weight,
                *map(_balanced_loss, losses.reshape(counts.shape), counts),
            )
    finally:
        for blocks in cached:
            blocks.unpersist()


def _build_feature_groups(
    train_df: DataFrame,
    num_rows: int,
    weights: np.ndarray,
    encoder: DesignEncoder,
    boosting: BoostingParams,
) -> list[list[Feature]]:
    sample_df = train_df.filter(
        deterministic_uniform(PANEL_KEY, "bins", boosting.seed) * num_rows
        < max(boosting.max_bins**2, _MIN_BIN_SAMPLE_ROWS)
    )
    values = sample_df.select(
        LABEL, F.posexplode(encoder.packed_sources()).alias("source", "value")
    )
    value_counts = values.groupBy("source", "value").agg(
        *(F.count_if(F.col(LABEL) == label) for label in (0, 1))
    )
    source_ids, values, *counts = (
        column.to_numpy() for column in value_counts.toArrow().sort_by("value").columns
    )
    weighted_counts = weights @ np.stack(counts)
    edges = {}
    binary_threshold = np.array([0.5])
    for position, (source, equals) in enumerate(encoder.entries()):
        mask = source_ids == source
        edges[position] = (
            _quantile_thresholds(values[mask], weighted_counts[mask], boosting.max_bins)
            if equals is None
            else binary_threshold
        )
    return encoder.feature_groups(edges)


def _quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return the midpoints that split ascending ``values`` into at most ``max_bins`` bins of roughly equal weight."""
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cum_weights = np.cumsum(weights).tolist()
    split_indices = []
    for i, (before, after) in enumerate(zip(cum_weights, cum_weights[1:])):
        target = (len(split_indices) + 1) * cum_weights[-1] / max_bins
        if abs(before - target) < abs(after - target):
            split_indices.append(i)
    return midpoints[split_indices]


def _find_best_split(
    histogram: np.ndarray,
    totals: np.ndarray,
    feature_ids: np.ndarray,
    order: np.ndarray,
    weights: np.ndarray,
    min_leaf_rows: int,
) -> tuple[int, np.ndarray] | None:
    """Return the histogram cell to split after for the largest weighted variance reduction, and the left child's totals.

    ``feature_ids`` maps each cell to its feature. Ties go to the first cell in ``order``.
    """
    left_totals = histogram.cumsum(axis=-1) - totals[..., None] * feature_ids
    children = np.stack([left_totals, totals[..., None] - left_totals])
    valid_cells = order[
        (children[:, :, 0].sum(axis=1) >= max(min_leaf_rows, 1)).all(axis=0)[order]
    ]
    children = children.take(valid_cells, axis=-1)
    (left_weight, left_sum), (right_weight, right_sum) = (
        weights[0] * children[:, 0] + weights[1] * children[:, 1]
    )
    mean_diff = left_sum / left_weight - right_sum / right_weight
    # Treat means that differ by less than one fixed-point unit as equal.
    gains = left_weight * right_weight * mean_diff**2 * (np.abs(mean_diff) >= 1)
    if not gains.any():
        return None
    cell = valid_cells[gains.argmax()]
    return cell, left_totals[..., cell]


def _balanced_loss(totals: np.ndarray, counts: np.ndarray) -> float | None:
    return (
        float(np.mean(totals[counts > 0] / counts[counts > 0]) / FIXED_POINT_SCALE)
        if counts.any()
        else None
    )


def to_tree(boosting_round: BoostingRound) -> Tree:
    """Convert a boosting round to the ``Tree`` that ``extract_trees`` would return from the Spark ML model."""
    leaves = []

    def build_node(node: int) -> Split | np.int16:
        if node in boosting_round.splits:
            return Split(
                *boosting_round.splits[node],
                build_node(2 * node),
                build_node(2 * node + 1),
            )
        leaves.append(boosting_round.values[node])
        return np.int16(len(leaves) - 1)

    root = build_node(1)
    return Tree(root, boosting_round.weight * np.array(leaves))


def as_model(
    rounds: Sequence[BoostingRound], encoder: DesignEncoder
) -> GBTClassificationModel:
    """Build a Spark ML model without node statistics. Only the JVM classes can be constructed from existing trees."""
    spark = SparkSession.active()
    uid = GBTClassifier().uid
    num_features = len(encoder.entries())
    ml = spark._jvm.org.apache.spark.ml
    new_array = spark.sparkContext._gateway.new_array
    double = spark._jvm.double
    leaf_class = ml.tree.LeafNode
    internal_class = ml.tree.InternalNode
    split_class = ml.tree.ContinuousSplit
    tree_class = ml.regression.DecisionTreeRegressionModel
    empty_stats = spark._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(
        new_array(double, 3), 0
    )

    def build_node(tree: BoostingRound, node: int) -> object:
        if node not in tree.splits:
            return leaf_class(float(tree.values[node]), 0.0, empty_stats)
        children = build_node(tree, 2 * node), build_node(tree, 2 * node + 1)
        return internal_class(
            float(tree.values[node]),
            0.0,
            0.0,
            *children,
            split_class(*tree.splits[node]),
            empty_stats,
        )

    trees = new_array(tree_class, len(rounds))
    weights = new_array(double, len(rounds))
    for i, tree in enumerate(rounds):
        trees[i], weights[i] = tree_class(
            f"{uid}_{i}", build_node(tree, 1), num_features
        ), float(tree.weight)
    return GBTClassificationModel(
        ml.classification.GBTClassificationModel(uid, trees, weights, num_features, 2)
    )
