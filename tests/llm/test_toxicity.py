import math
import random

import numpy as np
import pyarrow as pa
import pytest

from encore.llm.sampling import labelled_sample
from encore.llm.toxicity import (
    FtrlConfig,
    ToxicityModel,
    fit_toxicity,
    hash_features,
    learn_weights,
)
from tests.compare import physical_plan, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_df,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_FTRL = FtrlConfig(hash_bits=18, shard_bytes=150_000)


def make_synthetic_comment(rng: random.Random, is_toxic: bool) -> str:
    """Generate a comment. Toxic comments contain a synthetic insult or a 1-skip bigram of otherwise benign words."""
    filler = rng.choice(
        ["so", "very", "quite", "truly", "just", "plain", "dead", "real"]
    )
    toxic_phrases = ["Grobnak!", f"yu {filler} blork"]
    benign_phrases = [f"blork {filler} yu", f"yu blork {filler}"]
    return f"{prose(rng, 12)} {rng.choice(toxic_phrases if is_toxic else benign_phrases)} {prose(rng, 12)}"


@pytest.fixture(scope="module")
def comments():
    rng = random.Random(1)
    return [
        (doc_id, make_synthetic_comment(rng, doc_id % 3 == 0)) for doc_id in range(2000)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    train_labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(1700)]
    return make_df(
        spark,
        [
            *train_labels,
            (0, 1),
            (None, 1),
            (1999, None),
            (9001, 0),
            (9004, 0),
            (777777, 1),
        ],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark, comments, labels):
    return fit_toxicity(
        with_conflicting_columns(
            make_df(spark, comments + EDGE_CASE_ROWS), "label", "place", "toxic"
        ),
        labels,
        SMALL_FTRL,
    )


def test_learns_words_and_skip_grams_with_sparse_weights(spark, comments, model):
    held_out = model.score(make_df(spark, comments[1700:])).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 3 == 0) for row in held_out])
        > 0.98
    )
    assert 0 < len(model.weights) < 500


def test_model_is_independent_of_partitioning_and_duplicate_rows(
    spark, comments, labels, model
):
    retrained_model = fit_toxicity(
        make_df(spark, comments + EDGE_CASE_ROWS + comments[:50]).repartition(7),
        labels,
        SMALL_FTRL,
    )
    np.testing.assert_array_equal(retrained_model.features, model.features)
    np.testing.assert_allclose(retrained_model.weights, model.weights)


def test_scores_all_edge_case_rows(spark, model):
    long_text = prose(random.Random(2), 200_000)
    scored_df = model.score(
        with_conflicting_columns(
            make_df(
                spark, [*EDGE_CASE_ROWS, (1, long_text), (2, long_text + " grobnak")]
            ),
            "score",
        )
    )
    scores = collect_by_id(scored_df.drop("text"))
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS) + 2
    assert scores[9001].score == scores[9002].score == scores[9003].score
    assert scores[2].score > scores[1].score


def test_toxicity_is_not_diluted_in_long_documents(spark):
    rng = random.Random(4)
    # "grobnak" is a synthetic insult.
    word_stem_and_intercept = hash_features(pa.array(["grobnak"]), 22)[1]
    model = ToxicityModel(22, word_stem_and_intercept, np.array([50.0, 50.0, -10.0]))
    toxic_sentences = [f"{prose(rng, 19)} grobnak" for _ in range(10_000)]
    benign = prose(rng, 100_000)
    toxic = " ".join(toxic_sentences[:35])
    texts = [
        [benign, benign],
        toxic_sentences,
        [toxic, benign, benign],
        [benign, toxic, benign],
        [benign, benign, toxic],
    ]
    scored_df = model.score(make_df(spark, enumerate(map(" ".join, texts))))
    assert [
        score >= 0.5 for _, score in collect_sorted(scored_df, "doc_id", "score")
    ] == [False, True, True, True, True]


def test_filtering_on_score_evaluates_udf_once(spark, model):
    assert (
        physical_plan(
            model.score(make_df(spark, EDGE_CASE_ROWS)).filter("score < 0.5")
        ).count("ArrowEvalPython")
        == 1
    )


def test_empty_tables(spark):
    empty_model = fit_toxicity(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA), SMALL_FTRL
    )
    assert empty_model.score(make_df(spark, [])).isEmpty()
    assert collect_sorted(
        empty_model.score(make_df(spark, [(1, "anything")])), "score"
    ) == [(0.5,)]


def test_sample_size_is_bounded(spark, comments, labels):
    assert (
        95
        <= labelled_sample(make_df(spark, comments), labels, "toxic", 100, 0).count()
        <= 100
    )


def test_features_do_not_cross_document_boundaries():
    doc_indices, features, _ = hash_features(pa.array(["a b c d", "", "A, b! c d"]), 20)
    assert np.bincount(doc_indices).tolist() == [4 + 3 + 2 + 1 + 1, 1, 11]
    assert features[doc_indices == 0].tolist() == features[doc_indices == 2].tolist()


def test_detects_unseen_insult_variants_by_stem(spark, labels):
    rng = random.Random(3)
    # Each synthetic word has a unique suffix, so only the stem can be learned.
    stems = ("Grübnak", "Sélvorn", "Tamblor")
    rows = [
        (doc_id, f"{prose(rng, 12)} {stems[doc_id % 3]}{doc_id} {prose(rng, 12)}")
        for doc_id in range(2000)
    ]
    held_out = (
        fit_toxicity(make_df(spark, rows), labels, SMALL_FTRL)
        .score(make_df(spark, rows[1700:]))
        .collect()
    )
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 3 == 0) for row in held_out])
        > 0.98
    )


def test_term_frequency_saturates_at_twice_the_base_value():
    texts = pa.array(
        [" ".join(["a"] * count + ["b"] * (99 - count)) for count in (1, 3, 99)]
    )
    _, features, values = hash_features(texts, 20)
    term_values = values[features == hash_features(pa.array(["a"]), 20)[1][0]]
    np.testing.assert_allclose(term_values / term_values[0], [1, 1.5, 1.98])


def test_updates_match_published_ftrl_algorithm():
    rng = np.random.default_rng(0)
    ftrl = FtrlConfig(hash_bits=3, alpha=0.5, beta=1.0, l1=0.3, l2=0.1, epochs=1)
    vectors = [(rng.choice(9, 3, replace=False), rng.random(3)) for _ in range(200)]
    labels = [int(2 in features) for features, _ in vectors]
    z, n = [0.0] * 9, [0.0] * 9

    def compute_weight(i):
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0.0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    for (features, values), label in zip(vectors, labels):
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(features, values)))
        )
        for i, x in zip(features, values):
            gradient = (probability - label) * x
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += gradient**2
    np.testing.assert_allclose(
        learn_weights(vectors, labels, ftrl), [compute_weight(i) for i in range(9)]
    )
