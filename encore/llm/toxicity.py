"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The optimizer is FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Per-coordinate
learning rates let it learn a rare insult from a few documents, and the L1 penalty keeps nearly all other weights at
exactly 0. Training runs on shards of the examples in parallel, and the resulting weights are averaged.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import (
    TokenizedTexts,
    normalize_texts,
    changes,
    gram_hashes,
    apply_text_udf,
    concat_ranges,
    release_memory,
    slice_batches,
    slice_by_size,
    split_words,
    sanitized_text,
    hash_words,
)
from encore.llm.sampling import labelled_sample

# Feature value by word offsets: unigrams, bigrams, and skip-grams that skip one or two words.
# Word pairs are numerous and mostly noise, so a smaller value makes them need more evidence to overcome the L1 penalty.
NGRAM_WEIGHTS = {(0,): 1.0, (0, 1): 0.3, (0, 2): 0.3, (0, 3): 0.3}
_INTERCEPT_VALUE = 0.3

# Words longer than _STEM_CHARS also emit a prefix of that length as a stem feature. This pools an insult's inflected
# forms, which may each be too rare to overcome the L1 penalty.
_STEM_CHARS = 6
_STEM_VALUE = 0.7

# Feature values are divided by sqrt(word count + _LENGTH_PRIOR), so that one word cannot dominate a very short text.
_LENGTH_PRIOR = 10

# Term frequency saturates while the length normalizer keeps growing, so a long text's margin shrinks however abusive
# it is. Long texts are therefore also scored in sliding windows of _WINDOW_WORDS words with 50% overlap. Windows are
# processed in batches of about _MAX_WORDS words.
_WINDOW_WORDS = 2000
_MAX_WORDS = 2**17


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters for the toxicity model.

    Attributes:
        hash_bits: The model has ``2 ** hash_bits`` weights plus an intercept, which bounds the broadcast size.
        alpha: Learning rate scale.
        beta: Learning rate smoothing, which damps each weight's first updates.
        l1: L1 penalty. A weight stays 0 until its accumulated gradient exceeds this.
        l2: L2 penalty, which shrinks all weights.
        epochs: Number of passes over each shard.
        max_examples: Maximum number of labelled documents to train on; larger inputs are sampled.
        shard_bytes: Approximate bytes of training text per task.
        seed: Random seed for sampling and ordering the examples.
    """

    hash_bits: int = 22
    alpha: float = 20.0
    beta: float = 0.02
    l1: float = 0.4
    l2: float = 0.0
    epochs: int = 4
    max_examples: int = 200_000
    shard_bytes: int = 32 * 2**20
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model: non-zero ``weights`` for the hash buckets ``features``. Bucket ``2 ** hash_bits`` is the intercept."""

    hash_bits: int
    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column. Requires no shuffle and ignores ids."""
        return docs.withColumn("score", self.chance(docs.sparkSession))

    def chance(self, spark: SparkSession) -> Column:
        """Return the probability that ``text`` is toxic: the maximum over the full text and, if long, its windows.

        Null or empty text is scored on the intercept alone.
        """
        hash_bits = self.hash_bits
        sparse_weights = spark.sparkContext.broadcast((self.features, self.weights))
        dense_cache = []

        def predict_proba(texts: pa.Array) -> pa.Array:
            if not dense_cache:
                dense_cache.append(
                    np.bincount(
                        *sparse_weights.value, minlength=2**hash_bits + 1
                    ).astype(np.float32)
                )
            return pa.array(_sigmoid(_max_margins(texts, dense_cache[0], hash_bits)))

        return apply_text_udf(predict_proba, "double")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a ``toxic`` value in ``labels``.

    Duplicate rows count once. With no training examples, the model has no weights and scores every text 0.5.
    """
    examples = labelled_sample(
        docs, labels, "toxic", config.max_examples, config.seed
    ).withColumn("text", sanitized_text())
    sizes = examples.select("doc_id", F.octet_length("text").alias("bytes")).distinct()
    num_shards = max(
        1, math.ceil((sizes.agg(F.sum("bytes")).first()[0] or 0) / config.shard_bytes)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        vectors, order = (
            list(_iter_vectors(shard, config.hash_bits)),
            shard["place"].to_numpy().argsort(),
        )
        weights = learn_weights(
            [vectors[i] for i in order], shard["label"].to_numpy()[order], config
        )
        del vectors
        release_memory()
        features = np.flatnonzero(weights)
        return pa.table({"feature": features, "weight": weights[features]})

    averaged = (
        examples.distinct()
        .withColumn("place", F.xxhash64(F.lit(config.seed), "doc_id", "text"))
        .withColumn("shard", F.pmod("place", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(train_shard, "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .toArrow()
        .sort_by("feature")
    )
    return ToxicityModel(
        config.hash_bits, averaged["feature"].to_numpy(), averaged["weight"].to_numpy()
    )


def hash_features(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash bucket and value of each text's distinct features, ordered by text.

    Term frequency saturates at twice the base value, which distinguishes repeated abuse from an isolated word without
    favouring common words.
    """
    return _extract_features(_tokenize(texts), hash_bits)


def _max_margins(texts: pa.Array, weights: np.ndarray, hash_bits: int) -> np.ndarray:
    def compute_margins(words: TokenizedTexts) -> np.ndarray:
        text_idx, features, values = _extract_features(words, hash_bits)
        return np.bincount(text_idx, weights[features] * values)

    words = _tokenize(texts)
    max_margins = compute_margins(words)
    for text_idx, windows in _iter_windows(words):
        np.maximum.at(max_margins, text_idx, compute_margins(windows))
    return max_margins


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(normalize_texts(texts, string.punctuation))


def _iter_windows(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, TokenizedTexts]]:
    """Yield text indices and words for sliding windows over long texts. A text's last window ends at its last word."""
    stride = _WINDOW_WORDS // 2
    max_start = words.counts - _WINDOW_WORDS
    window_counts = np.where(max_start > 0, -(-max_start // stride) + 1, 0)
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    offsets = np.minimum(
        concat_ranges(np.zeros_like(window_counts), window_counts) * stride,
        max_start[text_idx],
    )
    starts = (np.cumsum(words.counts) - words.counts)[text_idx] + offsets
    sizes = np.full(len(text_idx), _WINDOW_WORDS)
    for batch in slice_by_size(sizes, _MAX_WORDS):
        ids = words.ids[concat_ranges(starts[batch], sizes[batch])]
        yield text_idx[batch], TokenizedTexts(
            words.vocabulary, ids, np.arange(len(ids)) // _WINDOW_WORDS, sizes[batch]
        )


def _extract_features(
    words: TokenizedTexts, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    kind_values = [*NGRAM_WEIGHTS.values(), _STEM_VALUE]
    kind_bits = len(kind_values).bit_length()
    text_shift = hash_bits + 1 + kind_bits
    keys = [
        np.arange(len(words.counts)) << text_shift
        | 2**hash_bits << kind_bits
        | len(kind_values)
    ]
    for kind, (hashes, is_valid) in enumerate(_hash_ngrams(words)):
        buckets = (hashes >> np.uint64(64 - hash_bits)).view(np.int64)
        keys.append(
            (words.owners[: len(hashes)] << text_shift | buckets << kind_bits | kind)[
                is_valid
            ]
        )
    keys = np.sort(np.concatenate(keys))
    group_starts = np.flatnonzero(changes(keys >> kind_bits))
    keys, term_freq = keys[group_starts], np.diff(group_starts, append=len(keys))

    values = np.outer((words.counts + _LENGTH_PRIOR) ** -0.5, [*kind_values, 0])
    values[:, -1] = _INTERCEPT_VALUE
    text_idx = keys >> text_shift
    buckets = (keys & (2**text_shift - 1)) >> kind_bits
    return (
        text_idx,
        buckets,
        values[text_idx, keys & (2**kind_bits - 1)] * (2 * term_freq / (term_freq + 1)),
    )


def _hash_ngrams(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-position hashes and a validity mask for each feature kind. A stem hashes like the identical word."""
    hashes = hash_words(words)
    for offsets in NGRAM_WEIGHTS:
        yield gram_hashes(hashes, words.owners, offsets)
    stems = words._replace(
        vocabulary=pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_CHARS)
    )
    is_truncated = pc.utf8_length(words.vocabulary).to_numpy() > _STEM_CHARS
    yield gram_hashes(hash_words(stems), words.owners, [0])[0], is_truncated[words.ids]


def learn_weights(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    config: FtrlConfig,
) -> np.ndarray:
    """Run FTRL-proximal over the (features, values) vectors in order and return the dense weight vector."""
    linear, gradient_norm = np.zeros((2, 2**config.hash_bits + 1))

    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (z.clip(-config.l1, config.l1) - z) / (
            (config.beta + norm) / config.alpha + config.l2
        )

    for _ in range(config.epochs):
        for (features, values), label in zip(vectors, labels):
            features = features.astype(np.intp)
            values = values.astype(float)
            z, norm = linear[features], gradient_norm[features]
            weights = compute_weights(z, norm)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_norm = np.sqrt(norm**2 + gradient**2)
            linear[features] = z + gradient - (new_norm - norm) / config.alpha * weights
            gradient_norm[features] = new_norm
    active = np.flatnonzero((linear > config.l1) | (linear < -config.l1))
    return np.bincount(
        active, compute_weights(linear[active], gradient_norm[active]), len(linear)
    ).astype(float, copy=False)


def _iter_vectors(
    shard: pa.Table, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in slice_batches(shard.to_batches()):
        text_idx, features, values = hash_features(batch["text"], hash_bits)
        splits = np.searchsorted(text_idx, np.arange(1, len(batch)))
        yield from zip(
            np.split(features.astype(np.int32), splits),
            np.split(values.astype(np.float16), splits),
        )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
