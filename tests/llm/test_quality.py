import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from encore.llm.crf import ChainCrf, fit_crf
from encore.llm.expressions import WORD_PATTERN
from encore.llm.quality import COUNT_COLUMNS, fit_line_model, remove_boilerplate
from tests.compare import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_df,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng: random.Random, words: int) -> str:
    """Generate synthetic boilerplate: a pipe-separated menu or all-caps text with exclamation marks."""
    tokens = prose(rng, words).replace(".", "").split()
    return " | ".join(tokens) if rng.random() < 0.5 else "!! ".join(tokens).upper()


def expected_text_stats(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def path_score(crf: ChainCrf, features: np.ndarray, path: tuple) -> float:
    return (features @ crf.weights) @ path + sum(
        crf.transitions[pair] for pair in itertools.pairwise(path)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    generators = [prose if i % 4 else junk for i in range(200)]
    docs = [
        (i, "\n".join(generate(rng, rng.randint(2, 40)) for _ in range(5)))
        for i, generate in enumerate(generators)
    ]
    labels = [(i, int(generate is prose)) for i, generate in enumerate(generators)] + [
        (9001, 1),
        (None, 0),
        (9002, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, docs + EDGE_CASE_ROWS), "label", "sequence"
    )
    return fit_line_model(docs, make_df(spark, labels, LABELS_SCHEMA))


def test_counts_match_brute_force(spark, model):
    rng = random.Random(2)
    fragments = [
        "a b c d ",
        "a b c d ",
        "é😀 ",
        "\n",
        "\n",
        "\r\n",
        "<#> ",
        "\t",
        "x y ",
        "\x1c",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 40))))
        for doc_id in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (400, "word " * 250_000),
        (401, "\n".join(prose(rng, 3) for _ in range(20_000))),
    ]
    results = model.judge(
        with_conflicting_columns(
            make_df(spark, rows), "kept", "n_words", "content_share"
        )
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected_text_stats(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.content_share >= 0.5)


def test_content_ratio_determines_whether_document_is_kept(spark, model):
    rng = random.Random(3)
    article = [prose(rng, 60), "", prose(rng, 50)]
    texts = list(
        map(
            "\n".join,
            (
                article,
                [junk(rng, 8), *article, junk(rng, 9)],
                [junk(rng, 90), prose(rng, 20)],
            ),
        )
    )
    results = collect_by_id(
        remove_boilerplate(model.judge(make_df(spark, [*enumerate(texts), (3, None)])))
    )
    assert [results[doc_id].kept for doc_id in range(4)] == [True, True, False, False]
    assert [results[doc_id].boilerplate_lines for doc_id in range(4)] == [
        [],
        [0, 4],
        [0],
        [],
    ]
    assert results[1].text == texts[0] and results[3].text is None


def test_empty_training_data_falls_back_to_base_rules(spark):
    empty_model = fit_line_model(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert empty_model.judge(make_df(spark, [])).isEmpty()
    docs_df = make_df(spark, [(1, junk(random.Random(4), 30)), (2, None)])
    assert collect_sorted(empty_model.judge(docs_df), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    sequences = [rng.normal(size=(length, 3)) for length in rng.integers(1, 8, 60)]
    paths = (itertools.product((0, 1), repeat=len(seq)) for seq in sequences)
    best_paths = [
        max(candidates, key=lambda path: path_score(crf, seq, path))
        for seq, candidates in zip(sequences, paths)
    ]
    is_first = np.concatenate([np.arange(len(seq)) == 0 for seq in sequences])
    np.testing.assert_array_equal(
        crf.decode(np.vstack(sequences), is_first), np.concatenate(best_paths)
    )


def test_fit_crf_maximizes_regularized_log_likelihood():
    rng = np.random.default_rng(1)
    labels = (rng.random((30, 1)) + 0.4 * rng.random((30, 4)) > 0.7).astype(int)
    features = rng.normal(size=(30, 4, 2)) + labels[:, :, None]
    crf = fit_crf(features.reshape(-1, 2), labels.ravel(), np.arange(120) % 4 == 0)

    def compute_objective(parameters: np.ndarray) -> float:
        candidate = ChainCrf(parameters[:2], parameters[2:].reshape(2, 2))
        paths = list(itertools.product((0, 1), repeat=4))
        gold_score = sum(
            path_score(candidate, seq, tuple(path))
            for seq, path in zip(features, labels)
        )
        log_partition = sum(
            np.logaddexp.reduce([path_score(candidate, seq, path) for path in paths])
            for seq in features
        )
        return gold_score - log_partition - parameters @ parameters / 2

    fitted = np.concatenate([crf.weights, crf.transitions.ravel()])
    assert all(
        compute_objective(fitted + step) < compute_objective(fitted)
        for step in 0.02 * np.vstack([np.eye(6), -np.eye(6)])
    )
