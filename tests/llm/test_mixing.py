import random

import numpy as np
import pytest

from encore.llm.mixing import (
    cyclic_weights,
    plan_mix,
    repeat_rows,
    compute_source_targets,
)
from encore.llm.queries import build_mix_plan
from tests.compare import NO_BROADCAST_CONFIG, collect_sorted, new_session
from tests.llm.corpora import make_df, with_conflicting_columns

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
TARGETS_SCHEMA = "source string, target double"
SAMPLING_RATES = {
    "tiny": 0.001,
    "shrunk": 0.4,
    "same": 1.0,
    None: 1.6,
    "": 2.999,
    "full": 3.0,
    "beyond": 9.0,
    "off": 0.0,
}


@pytest.fixture(scope="module")
def sized():
    rng = random.Random(1)
    sources = [*SAMPLING_RATES, "unlisted"]
    rows = [
        (doc_id, rng.choice(sources), int(rng.lognormvariate(4, 1.2)) + 1)
        for doc_id in range(2500)
    ]
    return [
        *rows,
        rows[0],
        (None, "shrunk", 40),
        (9001, "shrunk", 0),
        (9002, "shrunk", None),
        (9003, "blank", 0),
    ]


def apply_mix(spark, sized):
    totals = {
        name: sum(size or 0 for _, source, size in sized if source == name)
        for name in SAMPLING_RATES
    }
    targets_df = make_df(
        spark,
        [
            *((name, totals[name] * rate) for name, rate in SAMPLING_RATES.items()),
            ("blank", 5.0),
        ],
        TARGETS_SCHEMA,
    )
    docs_df = with_conflicting_columns(
        make_df(spark, sized, DOC_SIZES_SCHEMA),
        "rate",
        "target",
        "copies",
        "tilt",
        "count",
    )
    return plan_mix(docs_df, targets_df, 3).with_copies(docs_df)


@pytest.fixture(scope="module")
def mix(spark, sized):
    return apply_mix(spark, sized)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark,
        [(1, source, 1) for source in ("b", None, "a", "é", "B", "a")],
        DOC_SIZES_SCHEMA,
    )
    assert dict(cyclic_weights(docs_df, (5, 2, 1)).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs_df = make_df(
        spark,
        [(1, "a", 10), (2, "b", 40), (3, None, 50), (4, "empty", 0)],
        DOC_SIZES_SCHEMA,
    )
    weights_df = make_df(
        spark,
        [("a", 5.0), ("b", 2.0), (None, 1.0), ("empty", 5.0)],
        "source string, weight double",
    )
    targets = dict(compute_source_targets(docs_df, weights_df, 1.5, 2).collect())
    assert targets == pytest.approx({"a": 20, "b": 80, None: 50, "empty": 0})


def test_rates_are_exponential_in_size_and_meet_targets(mix, sized):
    mix_pdf = mix.toArrow().to_pandas()
    assert len(mix_pdf) == len(sized) and (mix_pdf.tilt == "clash").all()
    assert (mix_pdf[~(mix_pdf["size"] > 0)].copies == 0).all()
    for _, group in mix_pdf[mix_pdf["size"] > 0].groupby("source", dropna=False):
        capped_target = min(group.target.iloc[0], 3 * group["size"].sum())
        assert (group.source_size == group["size"].sum()).all()
        assert group.rate @ group["size"] == pytest.approx(capped_target, rel=1e-6)
        assert (
            abs(group.copies @ group["size"] - capped_target) <= group["size"].max() / 2
        )
        assert (
            group.copies.between(np.floor(group.rate), np.ceil(group.rate)).all()
            and group.copies.max() <= 3
        )
        unclipped = group[group.rate.between(1e-200, 3, inclusive="neither")]
        tilts = (np.log(unclipped.rate) / unclipped["size"]).to_numpy()
        np.testing.assert_allclose(tilts[1:], tilts[:-1], atol=1e-12)


def test_mix_is_independent_of_partitioning_and_row_order(spark, mix, sized):
    rerun_df = apply_mix(
        new_session(
            spark, {**NO_BROADCAST_CONFIG, "spark.sql.shuffle.partitions": "3"}
        ),
        sized[::-1],
    )
    assert collect_sorted(rerun_df, "doc_id", "copies") == collect_sorted(
        mix, "doc_id", "copies"
    )


def test_rows_are_repeated_by_copy_count(spark):
    df = make_df(spark, [(1, 0), (2, 1), (3, 2)], "doc_id long, copies int")
    assert collect_sorted(repeat_rows(df), "doc_id", "copy") == [(2, 1), (3, 1), (3, 2)]


def test_empty_table(spark):
    empty_df = make_df(spark, [], DOC_SIZES_SCHEMA)
    assert build_mix_plan(empty_df).with_copies(empty_df).isEmpty()
