"""Quality filtering: count-based heuristics reject the worst texts, and a sequence model finds content in the rest.

A linear-chain conditional random field labels each line as content or boilerplate from its surface features and its
neighbours' labels, so a short line is kept inside an article but dropped inside a menu. The model uses no lexical
features, so it applies equally to all languages with space-delimited words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import (
    changes,
    flatten_bytes,
    gram_hashes,
    is_duplicate,
    to_list_array,
    apply_text_udf,
    mix_hashes,
    slice_batches,
    split_words,
    sanitized_text,
)
from encore.llm.crf import ChainCrf, fit_crf
from encore.llm.expressions import let
from encore.llm.sampling import labelled_sample

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

LINE_FEATURES = (
    "intercept",
    "log_words",
    "is_short",
    "log_word_length",
    "share_with_symbol",
    "share_with_digit",
    "share_upper_case",
    "share_punctuated",
    "share_same_as_last_word",
    "share_in_repeated_window",
    "starts_with_capital",
    "ends_sentence",
    "repeats_earlier_line",
    "is_first",
    "is_last",
)
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SHORT_LINE_WORDS = 4
_SENTENCE_ENDS = '.?!"”»…。？！'

# Training documents are concatenated and split into sequences of this many lines. Labels rarely change within a
# document, so the model would otherwise learn that transitions between content and boilerplate never occur.
_TRAINING_SEQUENCE_LENGTH = 64


class Lines(NamedTuple):
    """Document index, line number, text, features and counts for each line that contains at least one word."""

    owners: np.ndarray
    numbers: np.ndarray
    wording: pa.Array
    features: np.ndarray
    counts: dict[str, np.ndarray]


@dataclass(frozen=True)
class LineModel:
    """Classifies lines as content (label 1) or boilerplate using ``LINE_FEATURES``."""

    crf: ChainCrf

    def judge(
        self,
        docs: DataFrame,
        min_content: float = 0.5,
        min_words: int = 20,
        max_repeat_percent: int = 30,
    ) -> DataFrame:
        """Add or overwrite these quality columns, computed solely from each row's full text:

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``).
        - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once in the text.
        - ``boilerplate_lines``: 0-based indices of the boilerplate lines. Lines without words are not labelled.
        - ``content_share``: the fraction of ``word_chars`` in content lines.
        - ``base_failed``: whether the text has too few words or too many repeated words.
        - ``kept``: whether the base rules pass and ``content_share`` is at least ``min_content``.

        For null or empty text, all counts are 0 and ``kept`` is false.
        """
        crf = self.crf
        fields = {
            **dict.fromkeys(COUNT_COLUMNS, "long"),
            "content_share": "double",
            "boilerplate_lines": "array<long>",
        }

        def compute_metrics(texts: pa.Array) -> pa.Array:
            lines = extract_line_features(texts)
            is_content = crf.decode(lines.features, changes(lines.owners))

            def sum_by_doc(values: np.ndarray) -> np.ndarray:
                return np.bincount(lines.owners, values, len(texts)).astype(np.int64)

            char_counts = lines.counts["word_chars"]
            content_share = sum_by_doc(char_counts * is_content) / sum_by_doc(
                char_counts
            ).clip(1)
            boilerplate = to_list_array(
                lines.numbers[~is_content], sum_by_doc(~is_content)
            )
            counts = (sum_by_doc(lines.counts[name]) for name in COUNT_COLUMNS)
            return pa.StructArray.from_arrays(
                [*counts, content_share, boilerplate], list(fields)
            )

        n_words = F.col("n_words")
        n_repeat_words = F.col("n_repeat_words")
        return (
            docs.withColumn(
                "kept",
                apply_text_udf(
                    compute_metrics, ", ".join(map(" ".join, fields.items()))
                ),
            )
            .withColumns({name: F.col("kept")[name] for name in fields})
            .withColumn(
                "base_failed",
                (n_words < min_words)
                | (100 * n_repeat_words > max_repeat_percent * n_words),
            )
            .withColumn(
                "kept", ~F.col("base_failed") & (F.col("content_share") >= min_content)
            )
        )


def remove_boilerplate(scored_docs: DataFrame) -> DataFrame:
    """Remove the ``boilerplate_lines`` from each ``text``. Null text stays null."""
    lines = F.split("text", "\n")
    content_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines).cast("long") - 1), "boilerplate_lines"
    )
    content = let(
        lines,
        lambda all_lines: F.transform(
            content_indices, lambda i: F.get(all_lines, i.cast("int"))
        ),
    )
    return scored_docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), F.array_join(content, "\n"))
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 100_000,
    shared_by: int = 5,
    seed: int = 0,
) -> LineModel:
    """Train on up to ``max_lines`` lines from a sample of the documents that have a ``quality`` in ``labels``.

    Training is weakly supervised and needs no line labels. A line counts as boilerplate if its document has quality 0
    or it occurs in at least ``shared_by`` distinct sampled texts. With no examples, every line is labelled content.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines = extract_line_features(batch["text"])
            features = to_list_array(
                lines.features.ravel(), np.full(len(lines.owners), len(LINE_FEATURES))
            )
            doc_columns = batch.select(["sequence", "label"]).take(lines.owners).columns
            columns = [*doc_columns, lines.numbers, lines.wording, features]
            yield pa.record_batch(
                columns, ["sequence", "label", "number", "wording", "features"]
            )

    sample = (
        labelled_sample(docs, labels, "quality", max_documents, seed)
        .groupBy(sanitized_text().alias("text"))
        .agg(F.max("label").alias("label"))
        .withColumn("sequence", F.xxhash64("text"))
        .mapInArrow(
            featurize,
            "sequence long, label int, number long, wording string, features array<double>",
        )
        .withColumn("wording", F.xxhash64("wording"))
        .orderBy("sequence", "number")
        .limit(max_lines)
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(LINE_FEATURES))
    )
    _, line_ids = np.unique(sample["wording"].to_numpy(), return_inverse=True)
    doc_freqs = np.bincount(
        line_ids, 1 - features[:, LINE_FEATURES.index("repeats_earlier_line")]
    )
    is_content = (sample["label"].to_numpy() == 1) & (doc_freqs[line_ids] < shared_by)
    return LineModel(
        fit_crf(
            features,
            is_content,
            np.arange(len(sample)) % _TRAINING_SEQUENCE_LENGTH == 0,
        )
    )


def extract_line_features(texts: pa.Array) -> Lines:
    """Compute per-line features and counts. Word-level properties are computed only once per distinct word."""
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    non_blank = np.flatnonzero(words.counts)
    doc_indices = pc.list_parent_indices(lines).to_numpy()[non_blank]
    line_texts = lines.flatten().take(non_blank)
    word_counts = words.counts[non_blank]
    vocabulary = words.vocabulary
    starts = np.cumsum(word_counts) - word_counts

    def sum_by_line(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, starts, dtype=np.int64)

    def lookup(
        vocab_values: pa.Array | np.ndarray, positions: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return np.asarray(vocab_values)[words.ids[positions]]

    is_dup_line = np.ones(len(non_blank), bool)
    dedup_keys = (
        doc_indices * len(non_blank) + line_texts.dictionary_encode().indices.to_numpy()
    )
    is_dup_line[np.unique(dedup_keys, return_index=True)[1]] = False
    symbol_counts = lookup(_count_characters(vocabulary, SYMBOLS))
    char_counts = sum_by_line(lookup(pc.utf8_length(vocabulary)))
    repeat_counts = sum_by_line(
        _in_repeated_window(words.ids, np.repeat(doc_indices, word_counts))
    )

    feature_counts = [
        sum_by_line(symbol_counts > 0),
        sum_by_line(lookup(_count_characters(vocabulary, string.digits) > 0)),
        sum_by_line(lookup(pc.utf8_is_upper(vocabulary))),
        sum_by_line(lookup(_count_characters(vocabulary, string.punctuation) > 0)),
        sum_by_line(~changes(words.ids, words.owners)),
        repeat_counts,
    ]
    first_chars = pc.utf8_slice_codeunits(vocabulary, 0, 1)
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1)
    features = [
        np.ones(len(non_blank)),
        np.log(word_counts),
        word_counts <= _SHORT_LINE_WORDS,
        np.log(char_counts / word_counts),
        *(count / word_counts for count in feature_counts),
        lookup(pc.utf8_is_upper(first_chars), starts),
        lookup(
            pc.is_in(last_chars, pa.array(list(_SENTENCE_ENDS), last_chars.type)),
            starts + word_counts - 1,
        ),
        is_dup_line,
        changes(doc_indices),
        np.roll(changes(doc_indices), -1),
    ]
    counts = dict(
        zip(
            COUNT_COLUMNS,
            (
                word_counts,
                char_counts,
                sum_by_line(symbol_counts),
                is_dup_line,
                repeat_counts,
            ),
        )
    )
    return Lines(
        doc_indices,
        non_blank - lines.offsets.to_numpy()[doc_indices],
        line_texts,
        np.column_stack(features),
        counts,
    )


def _count_characters(words: pa.Array, characters: str) -> np.ndarray:
    """Count occurrences of the ASCII ``characters`` in each word."""
    data, offsets = flatten_bytes(words)
    return np.add.reduceat(
        np.bincount(list(characters.encode()), minlength=256)[data], offsets[:-1]
    )


def _in_repeated_window(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within a document. Candidates are found by hash, then verified word by word."""
    word_hashes = mix_hashes((doc_indices << 32 | word_ids).view(np.uint64))
    hashes, is_complete = gram_hashes(word_hashes, doc_indices, range(REPEAT_WINDOW))
    sorted_hashes = np.sort(hashes)
    candidates = np.flatnonzero(
        np.asarray(pc.is_in(hashes, pa.array(sorted_hashes[~changes(sorted_hashes)])))
        & is_complete
    )
    positions = candidates[:, None] + np.arange(REPEAT_WINDOW)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        positions[
            is_duplicate(word_hashes[positions].view(f"V{8 * REPEAT_WINDOW}").ravel())
        ]
    ] = True
    return is_repeated
