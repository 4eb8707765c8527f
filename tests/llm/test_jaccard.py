import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.llm.expressions import WORD_PATTERN
from encore.llm.jaccard import (
    SimilarityConfig,
    find_near_duplicates,
    drop_near_duplicates,
)
from encore.llm.postings import count_shared_shingles
from encore.llm.voronoi import voronoi_join
from encore.sources.scratch import materialize
from tests.compare import NO_BROADCAST_CONFIG, new_session, total_shuffle_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_df,
    prose,
    with_conflicting_columns,
)


def find_similar_sets(sets: list[set], threshold_pct: int) -> list[list[int]]:
    neighbors = [[] for _ in sets]
    for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2):
        if (overlap := len(left & right)) and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            neighbors[i].append(j)
            neighbors[j].append(i)
    return neighbors


def brute_force(rows: list[tuple], words: int = 5, threshold_pct: int = 80) -> Counter:
    tokenized = [
        re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        for _, text in rows
    ]
    sets = [
        {
            tuple(tokens[i : i + words])
            for i in range(max(len(tokens) - words + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    neighbors = find_similar_sets(sets, threshold_pct)
    results = Counter()
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = {index}, {index}
        while (
            frontier := {neighbor for node in frontier for neighbor in neighbors[node]}
            - visited
        ):
            visited |= frontier
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        results[
            doc_id, len(sets[index]), min(ids, default=None), len(neighbors[index])
        ] += 1
    return results


def collect_groups(groups_df) -> Counter:
    return Counter(
        map(
            tuple,
            groups_df.select(
                "doc_id", "n_shingles", "component_id", "n_links"
            ).collect(),
        )
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    base = prose(rng, 150)
    footer = prose(rng, 40)
    sliding_words = prose(rng, 700).split()
    long_text = prose(rng, 40_000)
    numbered_words = [f"w{i}" for i in range(14)]
    texts = [
        *(replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(60)),
        *(" ".join(sliding_words[start : start + 60]) for start in range(0, 600, 5)),
        *(f"{prose(rng, rng.randint(1, 40))} {footer}" for _ in range(40)),
        *(" ".join(numbered_words[:length]) for length in (7, 8, 9, 12, 14)),
        *(
            "Few Words",
            "few\twords",
            "few words here",
            "É",
            "é",
            long_text,
            replace_random_words(rng, long_text, 200),
        ),
        *[prose(rng, 30)] * 20,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base)]


def test_groups_match_brute_force_and_deduplication_keeps_one_per_group(spark, rows):
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "component_id", "row_key", "node", "size", "is_first"
    )
    groups_df = find_near_duplicates(docs_df)
    expected = brute_force(rows)
    assert collect_groups(groups_df) == expected

    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = [
        (key, 1 if links else count)
        for (key, _, root, links), count in expected.items()
        if key == root
    ]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        key for key, count in representatives for _ in range(count)
    )


def test_matches_brute_force_with_small_regions_tiles_and_shuffle_joins(spark, rows):
    docs_df = make_df(new_session(spark, NO_BROADCAST_CONFIG), rows)
    config = SimilarityConfig(
        shingle_words=3, percent=70, region_sets=40, chunk_sets=12
    )
    assert collect_groups(find_near_duplicates(docs_df, config)) == brute_force(
        rows, 3, 70
    )


def test_regions_are_partitioned_recursively_and_links_are_counted_once(spark):
    sets = [set(range(start, start + 100)) for start in range(250)]
    levels = []

    def materialize_and_capture(df, purpose):
        materialized_df = materialize(df, purpose)
        if "parent" in materialized_df.columns:
            levels.append(materialized_df)
        return materialized_df

    rows = [("0", node, 1, sorted(shingles)) for node, shingles in enumerate(sets)]
    members_df = make_df(
        spark, rows, "region string, node long, copies long, shingles array<long>"
    )
    links_df = (
        voronoi_join(members_df, 90, 40, 10, materialize_and_capture)
        .groupBy("node")
        .agg(F.sum("links"))
    )
    assert dict(links_df.collect()) == {
        node: len(neighbors)
        for node, neighbors in enumerate(find_similar_sets(sets, 90))
    }
    assert not levels[-1].filter("region LIKE '0/%/%' AND guest > 0").isEmpty()


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    # Pairwise comparison in chunks of 10 would require 50 million tiles.
    shingles = F.array_append(
        F.sequence(F.lit(-30).cast("long"), F.lit(-1)), F.col("id")
    ).alias("shingles")
    members_df = spark.range(100_000).select(
        F.lit("0").alias("region"), F.col("id").alias("node"), shingles
    )
    joined_df = voronoi_join(
        members_df.withColumn("copies", F.lit(1)), 80, 10**6, 10, materialize
    )
    assert joined_df.groupBy("links", "root").count().collect() == [
        (99_999, 0, 100_000)
    ]


def test_finds_near_duplicates_with_bounded_shuffle_bytes_per_word(spark):
    rng = random.Random(2)
    texts = [prose(rng, 2000) for _ in range(100)]
    docs_df = materialize(
        make_df(
            spark, list(enumerate([*texts, *(f"{text} encore" for text in texts)]))
        ),
        "docs",
    )
    bytes_before = total_shuffle_bytes(spark)
    groups_df = find_near_duplicates(docs_df)
    assert total_shuffle_bytes(spark) - bytes_before < 20 * 200 * 2000
    assert {row.doc_id: row.component_id for row in groups_df.collect()} == {
        key: key % 100 for key in range(200)
    }


def test_posting_list_larger_than_one_slice_is_fully_counted(spark):
    shingles = F.array(F.lit(-7).cast("long"), F.shiftleft("id", 1)).alias("shingles")
    sets_df = spark.range(5, 600_005).select(F.col("id").alias("node"), shingles)
    counts_df = (
        count_shared_shingles(sets_df, 1_200_000)
        .groupBy("holders", "low")
        .agg(F.sum("count"), F.count_distinct("node"))
    )
    assert counts_df.collect() == [(600_000, 5, 600_000, 600_000)]


def test_empty_table(spark):
    docs_df = make_df(spark, [])
    groups_df = find_near_duplicates(docs_df)
    assert groups_df.isEmpty() and drop_near_duplicates(docs_df, groups_df).isEmpty()
