"""Near-duplicate detection using exact Jaccard similarity over word shingles.

Documents with identical shingle sets are collapsed into one node for the metric-space join in ``voronoi``. Unrelated
texts are all at distance 1 from each other, so pivots cannot separate them. The join therefore starts from regions
that no link can cross, computed by prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity
Search", 2007). Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.values import total
from encore.llm.batches import (
    changes,
    gram_hashes,
    to_list_array,
    apply_text_udf,
    concat_ranges,
    split_words,
    hash_words,
)
from encore.llm.expressions import row_key
from encore.llm.postings import count_shared_shingles
from encore.llm.voronoi import voronoi_join
from encore.operators.components import find_connected_components
from encore.operators.joins import Lookup, join_lookup
from encore.operators.ranking import top_n_per_group
from encore.sources.scratch import Store, materialize, working_tables

# A set's prefix is sized to contain 1 / _PREFIX_DIVISOR of the shingles it must share with any matching set.
_PREFIX_DIVISOR = 10

_KEY = "_jaccard_row"
_RANK = "_jaccard_rank"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and partitioning settings. ``region_sets`` and ``chunk_sets`` never affect the result.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text yields a single shingle of all its words.
        percent: Minimum Jaccard similarity for two documents to be linked, as a percentage.
        region_sets: Regions with more sets than this are partitioned by pivots.
        chunk_sets: Approximate number of sets on each side of a batched comparison.
    """

    shingle_words: int = 5
    percent: int = 80
    region_sets: int = 16
    chunk_sets: int = 768

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap needed to match a set of this size, which is also the minimum size of a match."""
        return F.ceil(size.cast("long") * self.percent / 100)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``row_key`` (a hash of id and text) per row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. ``n_links`` counts the other rows that meet
    the similarity threshold. ``component_id`` is the smallest id in the component, including the row's own.

    Texts that are null or have no words are never linked. Repeated rows are treated like any other duplicate. Rows
    with a null id are linked as usual but do not determine ``component_id``, which is null if all its ids are null.
    """
    signature = apply_text_udf(
        partial(_compute_signatures, similarity=similarity),
        "digest binary, size long, prefix array<long>",
    )
    with working_tables() as store:
        with working_tables() as temp_store:
            signatures = docs.select(
                "doc_id", row_key().alias("row_key"), signature.alias("signature")
            )
            signatures = temp_store(
                signatures.select("doc_id", "row_key", "signature.*"), "signatures"
            )
            digests = store(signatures.drop("prefix"), "digests")
            sets = store(_distinct_sets(digests), "sets")
            candidates = store(
                _filter_candidate_sets(sets, signatures, similarity), "candidates"
            )

        # Shingles are larger than the source text, so recompute them on each use instead of storing them.
        shingles = apply_text_udf(
            partial(_shingle_lists, words=similarity.shingle_words), "array<long>"
        ).alias("shingles")
        with working_tables() as temp_store:
            texts = temp_store(_get_representative_texts(candidates, docs), "texts")
            regions = _assign_regions(
                texts.select("node", shingles), candidates, similarity, temp_store
            )
            region_nodes = store(
                Lookup(temp_store(regions, "regions")).attach(texts, ["node"]), "texts"
            )

        region_nodes = region_nodes.select("region", "node", "copies", shingles)
        links = voronoi_join(
            region_nodes,
            similarity.percent,
            similarity.region_sets,
            similarity.chunk_sets,
            store,
        )
        components = _label_components(sets, store(links, "links"))
        result = join_lookup(digests, components, ["digest"], "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "row_key",
        )
        return materialize(result, "groups")


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping all unlinked rows and one row with the smallest id from each component.

    Components with only null ids are indistinguishable, so they keep one row per distinct text.
    """
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    linked = groups.filter(F.col("n_links") > 0).select(
        F.col("row_key").alias(_KEY), is_first.alias("is_first")
    )
    linked = materialize(linked.distinct(), "linked")
    keyed_docs = docs.withColumn(_KEY, row_key())

    singletons = Lookup(linked.select(_KEY)).attach(keyed_docs, [_KEY], "left_anti")
    representatives = Lookup(linked.filter("is_first").select(_KEY)).attach(
        keyed_docs, [_KEY], "left_semi"
    )
    deduplicated = top_n_per_group(
        representatives, [_KEY], [F.xxhash64(F.struct("*").cast("string"))], 1, _RANK
    )
    return singletons.drop(_RANK).unionByName(deduplicated.drop(_RANK)).drop(_KEY)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    tokens = split_words(pc.ascii_lower(texts))
    hashes = hash_words(tokens)
    starts = np.cumsum(tokens.counts) - tokens.counts
    shingles = np.resize(
        gram_hashes(hashes, tokens.owners, range(words))[0], len(hashes)
    )
    for length in range(1, words):
        short_mask = tokens.counts == length
        indices = concat_ranges(starts[short_mask], tokens.counts[short_mask])
        shingles[starts[short_mask]] = gram_hashes(
            hashes[indices], tokens.owners[indices], range(length)
        )[0][::length]

    ends = starts + np.maximum(tokens.counts - words + 1, tokens.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:end].view(np.int64))
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [doc_shingles[changes(doc_shingles)] for doc_shingles in sorted_shingles]


def _shingle_lists(texts: pa.Array, words: int) -> pa.Array:
    sets = shingle_sets(texts, words)
    return to_list_array(np.concatenate(sets), map(len, sets))


def _compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute the digest, size and prefix (smallest hashes) of each text's shingle set."""
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    min_overlaps = -(-sizes * similarity.percent // 100)
    lengths = sizes - min_overlaps - (-min_overlaps // _PREFIX_DIVISOR)
    prefixes = to_list_array(
        np.concatenate([shingles[:length] for shingles, length in zip(sets, lengths)]),
        lengths,
    )
    digests = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
    return pa.StructArray.from_arrays(
        [digests, sizes, prefixes], ["digest", "size", "prefix"]
    )


def _distinct_sets(digests: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty set, with its ``copies`` count and a representative ``row_key``."""
    return (
        digests.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _get_representative_texts(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one text per set. Only sets with duplicates can match multiple rows, so the rest skip the shuffle."""
    keyed_docs = docs.select(row_key().alias("row_key"), "text")
    texts = (
        Lookup(sets.select("row_key", "node", "copies"))
        .attach(keyed_docs, ["row_key"])
        .drop("row_key")
    )
    return texts.filter(F.col("copies") == 1).unionByName(
        texts.filter(F.col("copies") > 1).distinct()
    )


def _filter_candidate_sets(
    sets: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter out sets whose prefix shares too few shingles with other prefixes to have a match.

    The smallest hashes shared by two linked sets appear in both prefixes, as many as the smaller one is sized for.
    """
    prefixes = Lookup(sets.select("row_key", "node")).attach(
        signatures.select("row_key", "prefix"), ["row_key"]
    )
    min_overlap = similarity.least_overlap(F.col("size"))
    num_postings = sets.agg(
        total(F.col("size") - min_overlap + F.ceil(min_overlap / _PREFIX_DIVISOR))
    ).first()[0]
    counts = count_shared_shingles(
        prefixes.withColumnRenamed("prefix", "shingles"), num_postings
    )
    shared_counts = counts.groupBy("node").agg(F.sum("count").alias("shared"))
    is_candidate = F.col("shared") >= F.ceil(
        similarity.least_overlap(min_overlap) / _PREFIX_DIVISOR
    )
    return (
        sets.join(shared_counts, "node")
        .filter(is_candidate)
        .select("row_key", "node", "copies", "size")
    )


def _assign_regions(
    shingles: DataFrame, sizes: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Assign a ``region`` to each ``node`` that may have a match, so that matching nodes share a region.

    With shingles ordered by ascending frequency, the first shingle shared by two matching sets is followed in both by
    the rest of their overlap. For each shingle with that many after it, a set gets an edge to the lowest node that
    contains the shingle. Frequent shingles sort too late to qualify, so boilerplate adds no edges. Candidate pairs are
    never enumerated.
    """
    min_overlaps = sizes.select(
        "node", similarity.least_overlap(F.col("size")).alias("needed")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("low")
    )
    edges = (
        count_shared_shingles(shingles, sizes.agg(total("size")).first()[0])
        .groupBy("node", "holders", "low")
        .agg(F.sum("count").alias("count"))
        .withColumn("from_here", F.sum("count").over(frequency_window))
        .join(min_overlaps, "node")
        .filter(
            (F.col("from_here") >= F.col("needed")) & (F.col("node") != F.col("low"))
        )
        .select(F.col("node").alias("high"), "low")
    )
    components = find_connected_components(store(edges.distinct(), "ties"))
    endpoints = F.explode(F.array("high", "low"))
    return components.select(
        endpoints.alias("node"), F.col("low").cast("string").alias("region")
    ).distinct()


def _label_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for each set's ``digest``."""
    edges = links.filter(F.col("node") != F.col("root")).select(
        F.col("node").alias("high"), F.col("root").alias("low")
    )
    roots = find_connected_components(edges.distinct()).select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )
    members = (
        sets.join(roots, "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return join_lookup(members, component_ids, ["root"]).select(
        "digest", "component_id", "n_links"
    )
