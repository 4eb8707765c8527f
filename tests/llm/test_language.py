import random

import pytest

from encore.llm.language import LanguageModel, fit_languages
from tests.compare import collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_id,
    make_df,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def texts(seed: int, docs_per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = list(SYLLABLES) * docs_per_language
    return [
        (doc_id, prose(rng, rng.randint(8, 80), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [
        (None, None, "void"),
        (5000, "123 ...", "digits"),
        (5001, "unlabelled words", None),
    ]
    return with_conflicting_columns(
        make_df(spark, texts(1, 100) + invalid_rows, LABELLED_SCHEMA), "excerpt", "rank"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training)


def test_identifies_language_of_held_out_texts(spark, model):
    assert set(model.dictionaries) == set(SYLLABLES)
    predictions_df = model.identify(make_df(spark, texts(2, 60), LABELLED_SCHEMA))
    assert predictions_df.filter(
        "best_language != lang OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()
    assert predictions_df.filter("language = lang").count() >= 175


def test_dictionaries_are_bounded_and_independent_of_duplicates_and_partitioning(
    training,
):
    small_model = fit_languages(training, excerpts=5)
    assert small_model == fit_languages(
        training.union(training).repartition(5), excerpts=5
    )
    assert all(
        len(content.decode()) <= 5 * 257
        for content in small_model.dictionaries.values()
    )


def test_tie_is_broken_alphabetically_and_marked_undetermined(spark, model):
    tied_model = LanguageModel(
        {"b": model.dictionaries["north"], "a": model.dictionaries["north"]}
    )
    predictions_df = tied_model.identify(
        make_df(spark, [(1, prose(random.Random(3), 50))])
    )
    assert collect_sorted(
        predictions_df, "best_language", "language", "margin", "score"
    ) == [("a", "und", 0.0, 0.5)]


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    rng = random.Random(4)
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(rng, 2000) + prose(rng, 200_000, "south")),
        (2, "42 + 7 = 49 😀"),
    ]
    predictions = model.identify(
        with_conflicting_columns(make_df(spark, rows), "language", "score", "margin")
    ).drop("text")
    assert predictions.filter("score BETWEEN 0 AND 1").count() == len(rows)
    predictions = collect_by_id(predictions)
    assert predictions[1].language == "south"
    assert {
        (predictions[key].best_language, predictions[key].score)
        for key in (2, 9001, 9002, 9003)
    } == {("und", 0.0)}
    assert predictions[9006].best_language in SYLLABLES


def test_handles_zero_or_one_language(spark, model):
    docs_df = make_df(spark, [(1, "some words")])
    assert collect_sorted(
        fit_languages(make_df(spark, [], LABELLED_SCHEMA)).identify(docs_df),
        "language",
        "score",
    ) == [("und", 0.0)]
    assert collect_sorted(
        LanguageModel({"only": b"x"}).identify(docs_df), "language", "score"
    ) == [("only", 1.0)]
    assert model.identify(make_df(spark, [])).isEmpty()
