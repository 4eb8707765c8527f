import random
import re

import pytest

from encore.llm.license_notices import NOTICES
from encore.llm.licenses import fit_licenses
from tests.compare import physical_plan, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_df,
    prose,
    with_conflicting_columns,
)

# Synthetic examples that do not appear in NOTICES.
HELD_OUT_EXAMPLES = {
    "This project is released under the MIT licence, see the file for details.": [
        "MIT"
    ],
    "# Copyright 2020 Example Ltd\n# Licensed under the Apache\n# License, Version 2.0": [
        "Apache"
    ],
    "Our code is licensed under the GNU Lesser General Public License, version 2.1.": [
        "LGPL"
    ],
    "This work is licensed under the GNU General Public License, version 2 or later.": [
        "GPL"
    ],
    "Photos: licensed under CC BY-SA 4.0.\nText © 2021 Example. ALL RIGHTS RESERVED.": [
        "CC-BY-SA",
        "proprietary",
    ],
    "The data set is licensed under CC BY-NC 4.0 unless noted.": ["CC-BY-NC"],
    "Her fishing license expired, and the general was reserved about his rights.": [],
    "An Apache helicopter landed near MIT.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, prose(rng, 30) if doc_id % 3 else "Released under the MIT License.")
        for doc_id in range(300)
    ]
    return fit_licenses(
        with_conflicting_columns(
            make_df(spark, docs + EDGE_CASE_ROWS), "words", "family"
        )
    )


def test_detects_license_family_of_notices_and_held_out_examples(spark, model):
    expected = {
        **HELD_OUT_EXAMPLES,
        **{text: [family] for family, texts in NOTICES.items() for text in texts},
    }
    assert (
        dict(
            collect_sorted(
                model.scan(make_df(spark, enumerate(expected))), "text", "licenses"
            )
        )
        == expected
    )


def test_model_is_sparse_and_defaults_to_unknown(model):
    weights = [
        weight
        for feature_weights in model.weights.values()
        for weight in feature_weights
    ]
    assert weights.count(0.0) > 0.6 * len(weights)
    assert model.intercepts[0] == max(model.intercepts)


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    (row,) = model.scan(
        make_df(spark, [(1, "A talk on the GNU Affero General terms.")])
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("AGPL", False)
    ]
    assert row.licenses == []


def test_handles_edge_case_rows_and_scans_full_text(spark, model):
    rng = random.Random(2)
    long_text = "\n".join(
        [*(prose(rng, 18) for _ in range(10_000)), "All rights reserved."]
    )
    scanned_df = model.scan(
        with_conflicting_columns(
            make_df(spark, [*EDGE_CASE_ROWS, (1, long_text)]), "findings", "licenses"
        )
    )
    assert scanned_df.where("size(findings) = 0 AND size(licenses) = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert [
        (finding.paragraph, finding.family)
        for finding in collect_by_id(scanned_df)[1].findings
    ] == [(10_000, "proprietary")]
    assert not re.search("Python|Pandas|Arrow", physical_plan(scanned_df))


def test_empty_table_and_custom_notices(spark):
    empty_df = make_df(spark, [])
    custom_model = fit_licenses(
        empty_df, {"house": ["Shared under the Blue Heron house terms"]}
    )
    assert custom_model.scan(empty_df).isEmpty()
    assert custom_model.scan(
        make_df(spark, [(1, "It is shared under the Blue Heron house terms.")])
    ).first().licenses == ["house"]
