import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from encore.llm.substrings import remove_duplicate_substrings
from encore.llm.suffixes import sort_suffixes
from tests.compare import NO_BROADCAST_CONFIG, new_session
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_df,
    prose,
    with_conflicting_columns,
)


def brute_force(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results[doc_id, len(text), len(text) - len(kept_bytes), spans, kept_bytes] += 1
    return results


def collect_results(result_df) -> Counter:
    rows = result_df.drop("text").collect()
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.removed)),
            row.kept,
        )
        for row in rows
    )


def test_duplicate_substring_removal_matches_brute_force(spark):
    rng = random.Random(1)
    passage = prose(rng, 60, "east")
    base = prose(rng, 400, "south")
    plain_text = prose(rng, 200)
    texts = [
        *(
            prose(rng, rng.randint(0, 40)) + passage + prose(rng, rng.randint(0, 40))
            for _ in range(30)
        ),
        *(replace_random_words(rng, base, 6) for _ in range(5)),
        *[prose(rng, 50) + passage[:150]] * 3,
        *(
            f"{delimiter}{plain_text[:199]}{delimiter} and {delimiter}{plain_text[300:500]}{delimiter}"
            for delimiter in "12"
        ),
        *(plain_text[600:750], plain_text[750:900], plain_text[600:900]),
        *(
            "a" * 200,
            "b" * 201,
            "c" * 150_000,
            "ab " * 400 + "end",
            "é" * 100 + "è",
            "ê" + "é" * 100,
        ),
        prose(rng, 30_000) + passage + prose(rng, 500) * 2,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, *[(None, prose(rng, 60))] * 2]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "removed", "kept", "digest", "start", "bucket"
    )
    result_df = remove_duplicate_substrings(docs_df)
    assert collect_results(result_df) == brute_force(rows, 200)
    assert sorted(result_df.columns) == sorted(
        [*docs_df.columns, "n_bytes", "n_removed"]
    )


def test_matches_brute_force_with_skewed_buckets_and_shuffle_joins(spark):
    rng = random.Random(2)

    def generate_noise(max_length: int) -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, max_length)))

    shared_text = prose(rng, 20)
    rows = [
        (
            doc_id,
            generate_noise(14)
            + shared_text[: rng.choice([30, 38, 44, 70])]
            + generate_noise(14),
        )
        for doc_id in range(400)
    ]
    docs_df = make_df(new_session(spark, NO_BROADCAST_CONFIG), rows)
    assert collect_results(
        remove_duplicate_substrings(docs_df, length=50, bucket_pieces=12)
    ) == brute_force(rows, 50)


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).isEmpty()


def test_suffix_sort_detects_hash_collisions_and_retries():
    rng = np.random.default_rng(0)
    suffixes = rng.integers(1, 3, (500, 13)) * (
        np.arange(13) < rng.integers(0, 13, (500, 1))
    )
    buckets = np.sort(rng.integers(0, 9, 500) ** 2 // 10)
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(suffixes, buckets, [3])

    order, lcp_lengths = sort_suffixes(suffixes, buckets, [3, 2**31 - 1])
    keys = [(bucket, *row[row > 0]) for bucket, row in zip(buckets, suffixes)]
    assert order.tolist() == sorted(range(500), key=keys.__getitem__)
    assert lcp_lengths[1:].tolist() == [
        len(os.path.commonprefix([keys[a], keys[b]])) - 1
        for a, b in zip(order, order[1:])
    ]
