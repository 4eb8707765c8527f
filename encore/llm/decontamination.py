"""Benchmark decontamination: detect and remove documents that approximately match benchmark items.

A match on part of an item is sufficient, at any offset. Documents and items are normalized before comparison by
lowercasing and collapsing each run of non-alphanumeric characters to one space. See ``alignment`` for the search.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.alignment import PatternIndex, max_qgram_size
from encore.llm.batches import slice_batches, sanitized_text
from encore.llm.expressions import row_key
from encore.operators.joins import Lookup, union_by_name
from encore.sources.scratch import materialize

_SPACE = ord(" ")
_KEY = "_leak_row"
_LEAKS_SCHEMA = "doc_id long, row_key binary, item_id long, item_offset long, length long, edits long, end long"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for approximate matching against benchmark passages.

    Attributes:
        passage_chars: Minimum passage length. Passages may start at any offset, and a shorter item is one passage.
        edit_rate: Maximum number of edits per passage character.
        q: Maximum q-gram length. Shorter q-grams are used if the allowed edits could alter every q-gram.
        min_chars: Minimum item length. Shorter items match by chance, so they are not evidence of a leak.
        block_passages: Approximate size of each broadcast benchmark block, in minimum-length passages of about
            2 KB each. Each additional block requires another pass over the documents.
    """

    passage_chars: int = 80
    edit_rate: float = 0.1
    q: int = 9
    min_chars: int = 24
    block_passages: int = 32_768

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and in rising order"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document row and benchmark passage that match within the edit budget.

    Overlapping passages of an item count as one match. Each row reports the alignment that is furthest below the
    edit rate: its ``item_id``, its ``item_offset`` and ``length`` in the normalized item, its ``edits``, and ``end``,
    the exclusive end offset of its first occurrence in the original text, in code points.
    ``row_key`` distinguishes rows with a duplicate or null ``doc_id``.

    Null and empty texts never match. Null ids are preserved, and benchmark rows are deduplicated.
    """
    sc = docs.sparkSession.sparkContext
    folding = sc.broadcast(build_folding_table())
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    normalize = partial(_normalize_items, folding=folding, matching=matching)
    items = materialize(
        items.mapInArrow(normalize, "item_id long, chars long, codes binary"), "items"
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        sanitized_text().alias("text"),
    )

    leak_dfs = [
        texts.limit(0)
        .select(F.from_json(F.lit(None).cast("string"), _LEAKS_SCHEMA).alias("leak"))
        .select("leak.*")
    ]
    total_chars = items.agg(F.sum("chars")).first()[0] or 0
    num_blocks = math.ceil(
        total_chars / (matching.block_passages * matching.passage_chars)
    )
    for block_id in range(num_blocks):
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block_id
        ).toArrow()
        if len(block):
            patterns = [
                np.frombuffer(codes, np.uint32) for codes in block["codes"].to_pylist()
            ]
            lengths = range(
                min(matching.passage_chars, *map(len, patterns)),
                2 * matching.passage_chars,
            )
            q = min(matching.q, max_qgram_size(lengths, matching.edit_rate))
            index = PatternIndex.build(
                patterns, q, matching.edit_rate, matching.passage_chars
            )
            block_bc = sc.broadcast((tuple(index), block["item_id"].combine_chunks()))
            leak_dfs.append(
                materialize(
                    texts.mapInArrow(
                        partial(_search_leaks, folding=folding, block=block_bc),
                        _LEAKS_SCHEMA,
                    ),
                    "leaks",
                )
            )
            block_bc.destroy()
    return union_by_name(leak_dfs)


def build_leak_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize leaks per document row as ``contaminated``, ``item_ids``, ``n_passages`` and ``min_edits``."""
    summary = leaks.distinct().groupBy("row_key")
    summary = summary.agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        F.count("*").alias("n_passages"),
        F.min("edits").alias("min_edits"),
    )
    doc_keys = docs.select("doc_id", row_key().alias("row_key"))
    return (
        Lookup.stored(summary, "leaks")
        .attach(doc_keys, ["row_key"], "left")
        .select(
            "doc_id",
            F.col("n_passages").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("n_passages", F.lit(0)).alias("n_passages"),
            "min_edits",
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, unchanged."""
    contaminated_keys = Lookup.stored(
        leaks.select(F.col("row_key").alias(_KEY)).distinct(), "leaks"
    )
    return contaminated_keys.attach(
        docs.withColumn(_KEY, row_key()), [_KEY], "left_anti"
    ).drop(_KEY)


def build_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters, marks and digits to lowercase and all others to a space."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.full(len(all_chars), _SPACE, np.uint32)
    for run in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
        table[slice(*run.span())] = np.arange(*run.span())
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    return table


def normalize_code_points(
    texts: list[str], folding: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts, apply the folding table and collapse repeated spaces.

    Returns the normalized code points, their original offsets, and the original start offset of each text.
    """
    starts = np.cumsum([0, *map(len, texts)])
    codes = folding.take(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"))
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    keep_mask[starts[starts < len(codes)]] = True
    offsets = np.flatnonzero(keep_mask)
    return codes[offsets], offsets, starts


def _normalize_items(
    batches: Iterator[pa.RecordBatch], folding: Broadcast, matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"item_id": pa.int64(), "chars": pa.int64(), "codes": pa.binary()}
    )
    for batch in slice_batches(batches):
        rows = []
        for item in batch.to_pylist():
            codes = normalize_code_points([f" {item['text']} "], folding.value)[0][1:-1]
            if len(codes) >= matching.min_chars:
                rows.append(
                    {
                        "item_id": item["item_id"],
                        "chars": len(codes),
                        "codes": codes.tobytes(),
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _search_leaks(
    batches: Iterator[pa.RecordBatch], folding: Broadcast, block: Broadcast
) -> Iterator[pa.RecordBatch]:
    index = PatternIndex(*block.value[0])
    item_ids = block.value[1]
    for batch in slice_batches(batches):
        codes, offsets, starts = normalize_code_points(
            batch["text"].to_pylist(), folding.value
        )
        matches = index.search(codes, offsets.searchsorted(starts))
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(matches.texts)
                    for name in ("doc_id", "row_key")
                },
                "item_id": item_ids.take(matches.patterns),
                "item_offset": matches.offsets,
                "length": matches.lengths,
                "edits": matches.edits,
                "end": offsets[matches.ends - 1] + 1 - starts[matches.texts],
            }
        )
