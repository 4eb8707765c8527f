"""Two-dimensional PCA projection of the model's features, for checking whether classes and seasons separate."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.model.binning import as_matrix
from encore.model.encoding import DesignEncoder

# Imputed for missing numeric values; the extreme sentinel used for the trees would dominate the variance.
PCA_FILL_VALUE = 0.65


def principal_components(
    df: DataFrame, fit_df: DataFrame, encoder: DesignEncoder
) -> DataFrame:
    """Add ``pc1`` and ``pc2``, the projections onto the first two principal components of standardised ``fit_df``."""
    encoder = encoder.filling(PCA_FILL_VALUE)
    mean, covariance = _compute_mean_and_covariance(fit_df, encoder)
    variance = covariance.diagonal()
    scale = 1 / np.sqrt(np.where(variance > 0, variance, np.inf))
    components = np.linalg.svd(covariance * np.outer(scale, scale))[0]
    coordinates = (
        _project_onto_component(encoder, mean, scale * components[:, axis]).alias(
            f"pc{axis + 1}"
        )
        for axis in (0, 1)
    )
    return df.select(*df.columns, *coordinates)


def _compute_mean_and_covariance(
    df: DataFrame, encoder: DesignEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and sample covariance of the encoded rows in one pass, from per-partition Gram matrices."""
    entries = encoder.entries()
    sources_df = df.select(encoder.packed_sources())

    def encode(columns: np.ndarray) -> np.ndarray:
        return np.array(
            [
                columns[idx] if level is None else columns[idx] == level
                for idx, level in entries
            ],
            float,
        )

    # Shifting by the first row keeps the sums small, and exactly 0 for a constant column.
    origin = encode(np.array(sources_df.first()).T)

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(entries) + 1, len(entries) + 1))
        for batch in batches:
            values = np.vstack(
                [np.ones(len(batch)), encode(as_matrix(batch["sources"]).T) - origin]
            )
            gram += values @ values.T
        yield pa.record_batch({"cell": np.arange(gram.size), "product": gram.ravel()})

    gram_df = (
        sources_df.mapInArrow(compute_gram_matrix, "cell long, product double")
        .groupBy("cell")
        .agg(F.sum("product"))
    )
    gram = gram_df.toArrow().sort_by("cell")[1].to_numpy().reshape(len(entries) + 1, -1)
    count = gram[0, 0]
    offset = gram[0, 1:] / gram[0, 0]
    return origin.ravel() + offset, (
        gram[1:, 1:] - count * np.outer(offset, offset)
    ) / (count - 1)


def _project_onto_component(
    encoder: DesignEncoder, mean: np.ndarray, weights: np.ndarray
) -> Column:
    """Return the dot product of a row's centred feature vector and ``weights``.

    Each categorical feature needs a single lookup, regardless of how many dummy variables it has.
    """
    sources = list(encoder.sources().values())
    terms = []
    level_weights = {}
    for (source, level), weight in zip(encoder.entries(), weights.tolist()):
        if level is None:
            terms.append(sources[source] * weight)
        else:
            # The first two slots are the unseen and baseline levels, which have no dummy variable.
            level_weights.setdefault(source, [0.0, 0.0]).append(weight)
    terms += [
        F.get(F.lit(lookup), sources[source].cast("int"))
        for source, lookup in level_weights.items()
    ]
    return sum(terms, F.lit(-float(mean @ weights)))
