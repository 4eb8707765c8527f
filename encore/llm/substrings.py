"""Remove long byte substrings that occur more than once in a corpus.

Implements the exact substring deduplication of Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022), using the sparse suffix arrays in ``suffixes``:

1. Mark exact duplicate texts for full removal, and pass only one copy of each to the remaining steps.
2. Count anchors by seed. Most seeds are unique, which means all of their windows are unique too.
3. For each remaining anchor, extract the text covered by its windows (a "piece") and bucket it by seed.
4. Split skewed buckets without losing matches: find identical pieces by counting, and re-key the rest by longer seeds.
5. Sort the suffixes in each bucket and remove the duplicate windows from their texts.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import flatten_bytes, is_duplicate, to_list_array, slice_batches
from encore.llm.expressions import let, text_digest, text_or_empty
from encore.llm.suffixes import (
    AnchorRuns,
    find_anchor_runs,
    max_anchor_offset,
    merge_spans,
    find_repeated_offsets,
)
from encore.operators.joins import Lookup, join_lookup, union_by_name
from encore.sources.scratch import Store, working_tables

# Maximum windows per piece in each round of splitting skewed buckets. Single-window pieces in the same bucket are
# identical, so the last round deduplicates them to one.
_REFINEMENT_WIDTHS = (32, 4, 1, 1)

_KEY = "_repeat_digest"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, bucket_pieces: int = 8192
) -> DataFrame:
    """Remove from each UTF-8 text all bytes covered by a ``length``-byte substring that also occurs elsewhere.

    All occurrences are removed, including overlapping ones within a text. Substrings never cross text boundaries.
    Adds or replaces these columns: ``n_bytes``, ``removed`` (maximal spans as byte offsets ``start`` and exclusive
    ``end``), ``n_removed`` and ``kept`` (the remaining bytes, which may begin or end mid-character).

    Null text is treated as empty. Ids are ignored, so repeated rows also count as duplicates. ``bucket_pieces`` is the
    approximate number of suffixes sorted at once and does not affect the result.
    """
    rows = docs.select(
        text_digest().alias("digest"), _text_bytes().alias("text")
    ).filter(F.length("text") >= length)
    with working_tables() as store:
        text_counts = rows.groupBy(
            "digest", F.lit(0).alias("start"), F.length("text").alias("end")
        ).count()
        duplicates = store(text_counts.filter(F.col("count") > 1), "copies")
        texts = _deduplicate_texts(rows, Lookup(duplicates.select("digest")), store)

        schema = "digest binary, bucket long, start int, end int, before int"
        runs = store(
            texts.mapInArrow(partial(_extract_runs, length=length), schema), "anchors"
        )
        spans = [duplicates, runs.filter(F.col("bucket").isNull())]
        spans += _find_shared_spans(
            texts,
            runs.filter(F.col("bucket").isNotNull()),
            length,
            bucket_pieces,
            store,
        )
        by_text = union_by_name(
            df.select(F.col("digest").alias(_KEY), "start", "end") for df in spans
        ).groupBy(_KEY)
        removals = Lookup.stored(
            by_text.agg(
                _merge_span_array(F.collect_list(F.struct("start", "end"))).alias(
                    "removed"
                )
            ),
            "repeats",
        )

    return (
        removals.attach(
            docs.drop("removed").withColumn(_KEY, text_digest()), [_KEY], "left"
        )
        .drop(_KEY)
        .withColumn("removed", F.coalesce("removed", F.array()))
        .withColumn("n_bytes", F.octet_length(text_or_empty()).cast("long"))
        .withColumn(
            "n_removed",
            F.aggregate(
                "removed",
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
        )
        .withColumn(
            "kept",
            let(_text_bytes(), partial(_bytes_outside_spans, spans=F.col("removed"))),
        )
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _deduplicate_texts(df: DataFrame, duplicates: Lookup, store: Store) -> DataFrame:
    """Return distinct texts. If the duplicate digests can be broadcast, only their texts are shuffled and stored."""
    if not duplicates.can_broadcast:
        return store(df.distinct(), "texts")
    deduplicated = store(
        duplicates.attach(df, ["digest"], "left_semi").distinct(), "texts"
    )
    return duplicates.attach(df, ["digest"], "left_anti").unionByName(deduplicated)


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` not covered by ``spans``, which must be sorted and disjoint."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def _merge_span_array(spans: Column) -> Column:
    def merge(span_lists: pa.Array) -> pa.Array:
        # Shift each list's spans into a disjoint range so that all lists can be merged in one call.
        shift = np.repeat(np.arange(len(span_lists)) << 32, span_lists.value_lengths())
        starts, ends = merge_spans(
            *(field.to_numpy() + shift for field in span_lists.flatten().flatten())
        )
        merged = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        return to_list_array(
            merged, np.bincount(starts >> 32, minlength=len(span_lists))
        )

    return F.arrow_udf(merge, "array<struct<start: int, end: int>>")(spans)


def _extract_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's bucketed anchor runs, plus null-bucket spans for runs repeated nearby in the same text."""
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        parts = []
        for runs in find_anchor_runs(data, offsets, length):
            first_match = _first_equal_run(data, runs)
            is_redundant = first_match < np.arange(len(first_match))
            has_duplicate = is_duplicate(first_match)
            starts, ends = merge_spans(
                runs.starts[has_duplicate], runs.ends[has_duplicate], gap=-1
            )
            duplicate_spans = np.broadcast_arrays(
                offsets.searchsorted(starts, "right") - 1, 0, -1, starts, ends
            )
            parts += [np.stack(runs)[:, ~is_redundant], np.stack(duplicate_spans)]
        text_idx, seeds, anchors, starts, ends = np.concatenate(parts, axis=1)
        positions = np.stack(
            [starts - offsets[text_idx], ends - offsets[text_idx], anchors - starts]
        ).astype(np.int32)
        columns = [
            batch["digest"].take(text_idx),
            pa.array(seeds, mask=anchors < 0),
            *positions,
        ]
        yield pa.record_batch(columns, ["digest", "bucket", "start", "end", "before"])


def _first_equal_run(data: np.ndarray, runs: AnchorRuns) -> np.ndarray:
    """Map each run to the index of the first identical run in its text. Periodic text produces one run per window."""
    first_match, seen = np.arange(len(runs.texts)), {}
    candidates = np.flatnonzero(is_duplicate(runs.seeds + runs.texts))
    spans = zip(
        *(
            column[candidates].tolist()
            for column in (first_match, runs.texts, runs.starts, runs.ends)
        )
    )
    first_match[candidates] = [
        seen.setdefault((text, data[start:end].tobytes()), run)
        for run, text, start, end in spans
    ]
    return first_match


def _find_shared_spans(
    texts: DataFrame, runs: DataFrame, length: int, max_pieces: int, store: Store
) -> list[DataFrame]:
    """Return DataFrames with the ``digest``, ``start`` and ``end`` of all windows shared by at least two runs."""
    sizes = store(_shared_buckets(runs), "buckets")
    candidates = (
        Lookup(sizes.select("bucket"))
        .attach(runs, ["bucket"], "left_semi")
        .groupBy("digest")
    )
    candidates = store(
        candidates.agg(
            F.collect_list(F.struct("bucket", "start", "end", "before")).alias("runs")
        ),
        "runs",
    )

    def extract_pieces(text: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "bytes", text.substr(run.start + 1, run.end - run.start)
            ),
        )

    pieces = (
        Lookup(candidates)
        .attach(texts, ["digest"])
        .select("digest", F.inline(let(F.col("text"), extract_pieces)))
    )
    spans, sortable, num_pieces = [], [], 0
    for width in _REFINEMENT_WIDTHS:
        num_pieces += (
            sizes.filter(F.col("count") <= max_pieces).agg(F.sum("count")).first()[0]
            or 0
        )
        skewed = Lookup(sizes.filter(F.col("count") > max_pieces).select("bucket"))
        if skewed.rows.isEmpty():
            break
        sortable.append(skewed.attach(pieces, ["bucket"], "left_anti"))
        repeated, distinct = _deduplicate_pieces(
            store(skewed.attach(pieces, ["bucket"], "left_semi"), "pieces"), store
        )
        spans.append(repeated)
        pieces = _refine_pieces(distinct, width, length)
        sizes = store(_shared_buckets(pieces), "buckets")
        pieces = Lookup(sizes.select("bucket")).attach(pieces, ["bucket"], "left_semi")

    def find_group_spans(bucket_group: pa.Table) -> pa.Table:
        return _find_repeated_spans(bucket_group, length)

    group_id = F.pmod(
        F.xxhash64("bucket"), F.lit(max(math.ceil(num_pieces / max_pieces), 1))
    )
    bucket_groups = (
        union_by_name([*sortable, pieces]).withColumn("lot", group_id).groupBy("lot")
    )
    return [
        *spans,
        bucket_groups.applyInArrow(
            find_group_spans, "digest binary, start int, end int"
        ),
    ]


def _shared_buckets(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("bucket").count().filter(F.col("count") > 1)


def _deduplicate_pieces(pieces: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Return all occurrences of duplicated pieces, and one occurrence of each distinct piece."""
    keys = ["bucket", "before", "bytes"]
    first = F.min(F.struct("digest", "start", "end")).alias("first")
    distinct = store(
        pieces.groupBy(*keys).agg(first, F.count("*").alias("count")), "pieces"
    )
    repeated = join_lookup(
        pieces, distinct.filter(F.col("count") > 1).select(*keys), keys, "left_semi"
    )
    return repeated, distinct.select(*keys, "first.*")


def _refine_pieces(pieces: DataFrame, width: int, length: int) -> DataFrame:
    """Split pieces into ranges of ``width`` anchor offsets, re-keyed by the bytes all windows in a range cover."""
    before, first = F.col("before"), F.col("first")
    min_offset = length - (F.length("bytes") - before)
    last = F.least(first + width - 1, F.lit(max_anchor_offset(length)))
    low = F.greatest(min_offset, first)
    high = F.least(before, last)

    def slice_around_anchor(bytes_before: Column, bytes_after: Column) -> Column:
        return F.substring(
            "bytes", before - bytes_before + 1, bytes_before + bytes_after
        )

    return pieces.withColumn(
        "first",
        F.explode(F.sequence(min_offset - min_offset % width, before, F.lit(width))),
    ).select(
        "digest",
        F.xxhash64(
            F.lit(width), first, slice_around_anchor(first, length - last)
        ).alias("bucket"),
        (F.col("start") + before - high).alias("start"),
        (F.col("start") + before - low + length).alias("end"),
        slice_around_anchor(high, length - low).alias("bytes"),
        high.alias("before"),
    )


def _find_repeated_spans(pieces: pa.Table, length: int) -> pa.Table:
    """Find each piece's duplicate windows. They all cover its anchor, so they form one contiguous span."""
    pieces = pieces.sort_by("bucket")
    buckets, starts, before = (
        pieces[name].to_numpy() for name in ("bucket", "start", "before")
    )
    min_offset, max_offset = find_repeated_offsets(
        *flatten_bytes(pieces["bytes"].combine_chunks()), before, buckets, length
    )
    spans = np.stack(
        [starts + before - max_offset, starts + before - min_offset + length]
    ).astype(np.int32)
    return pa.table([pieces["digest"], *spans], ["digest", "start", "end"]).filter(
        max_offset >= 0
    )
