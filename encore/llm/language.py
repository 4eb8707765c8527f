"""Compression-based language identification.

Each language is modeled by a zstandard raw-content dictionary, which is just sample text in that language. A text
compresses best with the dictionary of its own language, because that has the most matches for its words and syllables.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.values import deterministic_uniform
from encore.llm.batches import normalize_texts, apply_text_udf, sanitized_text
from encore.llm.expressions import text_or_empty
from encore.operators.joins import Dimension
from encore.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Maximum combined size of all dictionaries. With very many languages, each dictionary is smaller to fit.
MODEL_BYTES = 64 * 2**20

# Compress in blocks, since a long text would otherwise back-reference itself instead of the dictionary.
_BLOCK_BYTES = 2048
_EXCERPT_CHARS = 256
_COMPRESSION_LEVEL = 6

# Barely compressible blocks are stored raw regardless of the dictionary. Padding makes even tiny blocks compressible.
_PADDING = bytes(64)

# A compressed size advantage of this many bytes multiplies a language's odds by e.
_BYTES_PER_LOG_ODDS = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier with one raw-content dictionary per language."""

    dictionaries: Mapping[str, bytes]

    def identify(
        self, docs: DataFrame, min_margin: float = 0.01, min_score: float = 0.6
    ) -> DataFrame:
        """Identify each row's language using only its full text, adding or replacing these columns:

        - ``best_language``: the language with the smallest compressed size, with ties broken by name.
        - ``score``: confidence from 0 to 1, based on the size advantage in bytes.
        - ``margin``: the size advantage as a fraction of the runner-up's size.
        - ``language``: the best language, or 'und' if the margin or score is below its threshold.

        The result is 'und' with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        languages = sorted(self.dictionaries)
        dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
            [self.dictionaries[name] for name in languages]
        )
        compressors = []

        def predict_batch(texts: pa.Array) -> pa.Array:
            if not compressors:
                compressors.extend(map(_build_compressor, dictionaries_bc.value))
            sizes = compressed_sizes(_preprocess_texts(texts), compressors)
            ranked = np.sort(sizes, axis=1)
            score = 1 / np.exp((ranked[:, :1] - ranked) / _BYTES_PER_LOG_ODDS).sum(
                axis=1
            )
            margin = (
                (ranked[:, 1] - ranked[:, 0]) / ranked[:, 1].clip(1)
                if len(languages) > 1
                else np.ones(len(texts))
            )
            best_language = pa.array(languages).take(sizes.argmin(axis=1))
            return pa.StructArray.from_arrays(
                [best_language, score, margin], ["best_language", "score", "margin"]
            )

        defaults = {
            "best_language": F.lit(UNDETERMINED),
            "score": F.lit(0.0),
            "margin": F.lit(0.0),
        }
        if languages:
            predictions = docs.withColumn(
                "language",
                apply_text_udf(
                    predict_batch, "best_language string, score double, margin double"
                ),
            )
            columns = {
                name: F.when(_has_letter(), F.col("language")[name]).otherwise(
                    defaults[name]
                )
                for name in defaults
            }
            docs = predictions.withColumns(columns)
        else:
            docs = docs.withColumns(defaults)
        is_confident = (F.col("margin") >= min_margin) & (F.col("score") >= min_score)
        return docs.withColumn(
            "language",
            F.when(is_confident, F.col("best_language")).otherwise(UNDETERMINED),
        )


def fit_languages(docs: DataFrame, excerpts: int = 512, seed: int = 0) -> LanguageModel:
    """Build a dictionary per ``lang`` from up to ``excerpts`` of its documents, using one random excerpt from each.

    Rows with a null language or no letters are ignored, and excerpts are deduplicated.
    """
    num_offsets = F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1))
    excerpt = F.substring(
        sanitized_text(),
        F.pmod(F.hash(F.lit(seed), "text"), num_offsets) + 1,
        _EXCERPT_CHARS,
    )
    labeled = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", excerpt.alias("excerpt")
    )
    sizes = Dimension.stored(
        labeled.groupBy("lang").agg(F.approx_count_distinct("excerpt").alias("size")),
        "languages",
    )
    excerpts = min(
        excerpts, MODEL_BYTES // (4 * _EXCERPT_CHARS * max(sizes.rows.count(), 1))
    )

    # Downsample first so that even large languages have few rows to rank.
    sample_key = deterministic_uniform(["excerpt"], "dictionary", seed)
    candidates = (
        sizes.attach(labeled, ["lang"])
        .filter(sample_key * F.col("size") < 2 * excerpts + 100)
        .distinct()
    )
    sample = (
        top_n_per_group(
            candidates, ["lang"], [sample_key, F.col("excerpt")], excerpts, "rank"
        )
        .toArrow()
        .sort_by("rank")
    )

    texts_by_language: dict[str, list[bytes]] = {}
    for language, text in zip(
        sample["lang"].to_pylist(),
        _preprocess_texts(sample["excerpt"].combine_chunks()),
    ):
        texts_by_language.setdefault(language, []).append(text)
    return LanguageModel(
        {language: b" ".join(texts) for language, texts in texts_by_language.items()}
    )


def compressed_sizes(
    texts: list[bytes], compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return a matrix of compressed sizes with one row per text and one column per compressor."""
    text_indices, blocks = [], []
    for i, text in enumerate(texts):
        for start in range(0, len(text), _BLOCK_BYTES):
            text_indices.append(i)
            blocks.append(text[start : start + _BLOCK_BYTES] + _PADDING)
    sizes = (
        [len(compressor.compress(block)) for block in blocks]
        for compressor in compressors
    )
    return np.column_stack(
        [
            np.bincount(np.array(text_indices, int), block_sizes, len(texts))
            for block_sizes in sizes
        ]
    )


def _preprocess_texts(texts: pa.Array) -> list[bytes]:
    """Normalize case and whitespace and strip digits and punctuation, as these carry little language signal."""
    normalized = normalize_texts(texts, string.punctuation + string.digits).cast(
        pa.large_binary()
    )
    return [b" ".join(text.split()) for text in normalized.to_pylist()]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")
