"""Permutation importance: the drop in precision when one feature's values are permuted across rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import LABEL, PANEL_KEY
from encore.functions.values import deterministic_uniform, ratio_or_zero
from encore.model.binning import as_binary, as_matrix, compute_binned_runs, from_binary
from encore.model.renewal_model import RenewalModel
from encore.model.splits import sample_for_importance
from encore.model.tree_paths import Forest
from encore.parallel import get_shuffle_partitions, compute_partition_count

# Target number of values per block, roughly 10,000 rows with the usual feature set.
_BLOCK_VALUES = 800_000

_COUNT_COLUMNS = ("baseline_hits", "baseline_calls", "shuffled_hits", "shuffled_calls")
_BOX_PLOT_COLUMNS = (
    "min_importance",
    "lower_quartile",
    "median_importance",
    "upper_quartile",
    "max_importance",
)


def permutation_importance(
    model: RenewalModel, df: DataFrame, repeats: int = 5, seed: int = 0
) -> DataFrame:
    """Return one row per feature and repeat with the baseline precision, permuted precision and their difference.

    Large datasets are sampled (see ``sample_for_importance``). Rows are hashed by key into random blocks, and each
    repeat permutes values within a block. All features and repeats are scored in a single pass that returns only
    counts. A numeric feature is permuted together with its missing indicator. Rows are binned on the trees' thresholds
    before repartitioning, so the shuffle moves about one byte per row for each feature the trees use.
    """
    names = model.encoder.feature_names()
    forest = Forest(model.plain_trees())
    groups = model.encoder.feature_groups(forest.thresholds)
    split_features = [feature.position for group in groups for feature in group]
    bin_dtype = np.min_scalar_type(max(map(len, forest.thresholds.values()), default=0))

    @F.arrow_udf("binary")
    def bin_features(sources: pa.Array) -> pa.Array:
        parts = [
            np.repeat(bins, lengths, axis=0)
            for bins, lengths in compute_binned_runs(as_matrix(sources), groups)
        ]
        return as_binary(np.hstack([np.empty((len(sources), 0), bin_dtype), *parts]))

    def count_positives(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        bin_matrix = from_binary(block["bins"].combine_chunks(), bin_dtype)
        bins = dict(zip(split_features, np.ascontiguousarray(bin_matrix.T)))
        renewed = block[LABEL].to_numpy() == 1
        rng = np.random.default_rng(int(block["place"][0].as_py() * 2**53))
        permutations = np.stack([rng.permutation(len(block)) for _ in range(repeats)])
        baseline, permuted = (
            margins > 0 for margins in forest.swaps(bins, permutations, len(names))
        )
        counts = (
            baseline[renewed].sum(),
            baseline.sum(),
            permuted[:, renewed].sum(axis=1),
            permuted.sum(axis=1),
        )
        columns = np.broadcast_arrays(
            *np.indices((repeats, len(names)), dtype=np.int32), *counts
        )
        return pa.table(
            [column.ravel() for column in columns],
            ["repeat_index", "position", *_COUNT_COLUMNS],
        )

    blocks = (
        sample_for_importance(df, seed)
        .withColumn("bins", bin_features(model.encoder.packed_sources()))
        .select(
            deterministic_uniform(PANEL_KEY, "shuffle", seed).alias("place"),
            LABEL,
            "bins",
        )
        .withColumn(
            "block",
            F.floor(
                F.col("place")
                * compute_partition_count(df.count() * len(names), _BLOCK_VALUES)
            ),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "block")
        .groupBy("block")
    )
    schema = ", ".join(
        [
            "repeat_index int",
            "position int",
            *(f"{name} long" for name in _COUNT_COLUMNS),
        ]
    )
    before, after = (
        ratio_or_zero(F.sum(f"{prefix}_hits"), F.sum(f"{prefix}_calls"))
        for prefix in ("baseline", "shuffled")
    )
    return (
        blocks.applyInArrow(count_positives, schema)
        .groupBy(F.get(F.lit(names), "position").alias("feature"), "repeat_index")
        .agg(before.alias("baseline_precision"), after.alias("shuffled_precision"))
        .withColumn(
            "importance", F.col("baseline_precision") - F.col("shuffled_precision")
        )
    )


def _rank_features(repeats: DataFrame) -> DataFrame:
    """Rank features by absolute mean importance. The unpartitioned window holds only one row per feature."""
    summary_df = repeats.groupBy("feature").agg(
        F.avg("importance").alias("mean_importance"),
        F.percentile("importance", [0.0, 0.25, 0.5, 0.75, 1.0]).alias("spread"),
    )
    rank_window = Window.orderBy(F.desc(F.abs("mean_importance")), "feature")
    return summary_df.withColumn("importance_rank", F.row_number().over(rank_window))


def importance_ranking(repeats: DataFrame) -> DataFrame:
    """Rank features with non-zero importance. Absolute values are used, so a gain in precision also counts."""
    abs_importance = F.abs("mean_importance")
    nonzero_df = _rank_features(repeats).filter(abs_importance > 0)
    return nonzero_df.select(
        "feature",
        "mean_importance",
        abs_importance.alias("importance"),
        "importance_rank",
    )


def top_importances(repeats: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` features with a five-number summary of their signed importance across repeats."""
    quantile_cols = (
        F.col("spread")[position].alias(name)
        for position, name in enumerate(_BOX_PLOT_COLUMNS)
    )
    top_df = _rank_features(repeats).filter(F.col("importance_rank") <= top_n)
    return top_df.select(
        "importance_rank", "feature", "mean_importance", *quantile_cols
    )
