"""Deterministic, size-bounded sampling for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.values import all_not_null, deterministic_uniform
from encore.operators.joins import Lookup


def bounded_sample(
    df: DataFrame, keys: Sequence[str], limit: int, seed: int
) -> DataFrame:
    """Sample at most ``limit`` rows deterministically by ``keys``, independent of partitioning."""
    sample_key = deterministic_uniform(keys, "sample", seed)
    # Pre-filter to keep the final merge small regardless of the number of tasks.
    return (
        df.filter(sample_key * df.count() < 2 * limit + 100)
        .orderBy(sample_key, *keys)
        .limit(limit)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` (0 or 1) for a sample of at most ``limit`` labelled ids.

    Labels with a null id or value are ignored. If an id has multiple labels, the maximum is used.
    """
    labels_by_id = labels.filter(all_not_null("doc_id", label_col)).groupBy("doc_id")
    labels_by_id = labels_by_id.agg((F.max(label_col) > 0).cast("int").alias("label"))
    sampled_labels = Lookup.stored(
        bounded_sample(labels_by_id, ["doc_id"], limit, seed), "labels"
    )
    return sampled_labels.attach(docs.select("doc_id", "text"), ["doc_id"])
