"""Tests for the pipeline and built-in queries. All texts, insults and addresses are synthetic."""

import random
import zlib

import pytest
from encore.llm import queries
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_df,
    prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC_DOC_IDS = set(range(0, 300, 5))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    question = prose(rng, 40)
    texts = {
        doc_id: prose(rng, 60) + " grobnak zurgle" * (doc_id in TOXIC_DOC_IDS)
        for doc_id in range(300)
    }
    texts |= {
        301: texts[1],
        302: replace_random_words(rng, texts[2], 1),
        303: f"{prose(rng, 50)} {question}",
    }
    texts |= {304: f"{prose(rng, 30)} jo@example.com"}
    docs = [
        (doc_id, text, "north", rng.choice("abc"), len(text))
        for doc_id, text in texts.items()
    ]
    docs += [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS]
    tables = {
        "documents": with_conflicting_columns(
            make_df(spark, docs, DOCUMENTS_SCHEMA),
            "score",
            "component_id",
            "row_key",
            "pii",
            "copies",
        ),
        "labels": make_df(
            spark,
            [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(250)],
            "doc_id long, toxic int",
        ),
        "benchmark": make_df(spark, [(1, question)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_held_out_labels_are_excluded_from_training(spark, folder):
    docs_df = queries.read_table(spark, folder, "documents")
    held_out = [
        (doc_id, int(doc_id in TOXIC_DOC_IDS))
        for doc_id in range(300)
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert (
        len(
            queries.train_toxicity_model(
                docs_df, make_df(spark, held_out, "doc_id long, toxic int")
            ).weights
        )
        == 0
    )
