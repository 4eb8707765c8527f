"""Check the built-in corpus queries on the sample tables against brute-force results and ground-truth labels."""

import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from encore.llm import queries
from encore.llm.expressions import WORD_PATTERN
from tests.llm import test_jaccard, test_quality, test_substrings, test_warc

LEADING_COLUMNS = {
    queries.personal_data: "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string",
    queries.similar_documents: "doc_id long, n_shingles long, component_id long, n_links long",
    queries.license_findings: "doc_id long",
    queries.source_mix: "doc_id long, size long, source_size long, target double, taken long",
    queries.toxicity_scores: "doc_id long, held_out boolean, score double, predicted int",
    queries.quality_verdicts: "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long",
    queries.benchmark_leaks: "doc_id long, contaminated boolean",
    queries.repeated_substrings: "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
    queries.archive_round_trip: "page_id long, payload_bytes long, payload_digest string, record_type string",
    queries.language_predictions: "doc_id long, held_out boolean, lang_pred string, score double",
}


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Yield a function returning a query's rows sorted by ID. Queries run concurrently as small jobs are mostly idle."""

    def run_query(query):
        df = query(spark, data_dir)
        assert (
            ", ".join(map(" ".join, df.dtypes))
            .replace("bigint", "long")
            .startswith(LEADING_COLUMNS[query])
        )
        return sorted(df.collect())

    pool = ThreadPoolExecutor(4)
    futures = {query: pool.submit(run_query, query) for query in LEADING_COLUMNS}
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def table(data_dir):
    def read_sorted_rows(name, *columns):
        return sorted(
            zip(
                *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
                .to_pydict()
                .values()
            )
        )

    return read_sorted_rows


@pytest.fixture(scope="module")
def docs(table):
    return table("documents", "doc_id", "text")


def test_toxicity_scores(result, table, docs):
    rows = result(queries.toxicity_scores)
    labels = dict(table("labels", "doc_id", "toxic"))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id, _ in docs
    ]
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    clean_scores, toxic_scores = (
        [row.score for row in rows if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_scores) > np.mean(clean_scores)


def test_license_findings(result, docs):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "rights",
    }
    expected = [
        (doc_id, [family for family, keyword in keywords.items() if keyword in text])
        for doc_id, text in docs
    ]
    assert [row[:2] for row in result(queries.license_findings)] == expected


def test_source_mix(result, docs):
    rows = result(queries.source_mix)
    sizes = [(doc_id, len(re.findall(WORD_PATTERN, text))) for doc_id, text in docs]
    assert [row[:2] for row in rows] == sizes and all(
        row.taken in (0, row.size, 2 * row.size) for row in rows
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(dict(sizes).values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_quality_verdicts(result, table, docs):
    rows = result(queries.quality_verdicts)
    labels = dict(table("labels", "doc_id", "quality"))
    assert [row[:6] for row in rows] == [
        (doc_id, *test_quality.expected_text_stats(text)) for doc_id, text in docs
    ]
    eval_rows = [row for row in rows if row.doc_id in labels and row.n_words >= 20]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.95


def test_similar_documents(result, docs):
    assert Counter(
        map(tuple, result(queries.similar_documents))
    ) == test_jaccard.brute_force(docs)


def test_benchmark_leaks(result, table, docs):
    items = table("benchmark", "item_id", "text")
    matches = [
        (doc_id, [item_id for item_id, passage in items if passage in text])
        for doc_id, text in docs
    ]
    assert [row[:3] for row in result(queries.benchmark_leaks)] == [
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in matches
    ]


def test_repeated_substrings(result, docs):
    reference = test_substrings.brute_force(docs, 200)
    expected = [
        (*fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in reference
    ]
    assert result(queries.repeated_substrings) == expected


def test_archive_round_trip(result, table):
    assert result(queries.archive_round_trip) == test_warc.expected_pages(
        table("pages", "page_id", "url", "html")
    )


def test_language_predictions(result, table):
    rows = result(queries.language_predictions)
    labels = table("documents", "doc_id", "lang")
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id, _ in labels
    ]
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, (_, lang) in zip(rows, labels)
                if row.held_out
            ]
        )
        > 0.95
    )
