"""End-to-end tests of the pipeline stages on the sample extracts, using small models."""

from dataclasses import replace
from pathlib import Path

import pytest

from encore.__main__ import build_parser, settings_from_args
from encore.columns import TENANT
from encore.model.renewal_model import RenewalModel
from encore.operators.metrics import classification_metrics
from encore.plans.features import run_features_stage
from encore.queries.common import AS_OF
from encore.queries.publishing import update_db_job
from encore.settings import BoostingParams, Settings
from encore.sources.extracts import Extracts
from tests.compare import assert_same_table, collect_sorted
from tests.venues import parse_datetime, write_extracts

SETTINGS = Settings(as_of=AS_OF, publish=True, boosting=BoostingParams(max_trees=2))


def get_file_mtimes(workspace):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(str(workspace.root)).rglob("*")
        if path.is_file()
    }


def test_empty_score_log_loads_no_rows(spark, tmp_path):
    assert update_db_job(spark, write_extracts(tmp_path / "extracts")).isEmpty()


def test_features_rerun_overwrites_only_its_tenants_and_product_line(
    spark, data_dir, tmp_path, workspace
):
    extracts = Extracts(spark, data_dir)
    monthly_settings = Settings(frequency="M")
    initial_features = run_features_stage(
        extracts, workspace, monthly_settings
    ).toArrow()
    run_features_stage(
        extracts, workspace, replace(monthly_settings, tenants=("WREN",))
    )
    run_features_stage(
        extracts, workspace, replace(monthly_settings, product_line="Concert")
    )
    assert_same_table(workspace.feature_sets("Broadway").read(), initial_features)

    no_activity_dir = write_extracts(
        tmp_path / "extracts", performances=[{"org_mnemonic": "WREN", "event_id": "1"}]
    )
    run_features_stage(Extracts(spark, no_activity_dir), workspace, monthly_settings)
    assert workspace.feature_sets("Broadway").tenants() == ["OPAL"]


def evaluate_saved_model(trainer, df):
    return collect_sorted(
        classification_metrics(
            RenewalModel.load(trainer.model_folder).predict(df), [TENANT]
        )
    )


def test_cli_defaults_match_default_settings():
    settings = settings_from_args(
        build_parser().parse_args(["features", "--data", "in", "--workspace", "out"])
    )
    assert replace(settings, as_of=None) == Settings()
    assert (settings.product_line, settings.frequency, settings.publish) == (
        "Broadway",
        "W",
        False,
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"frequency": "2W"},
        {"tenants": "OPAL"},
        {"as_of": parse_datetime("2025-01-01T00:00+02:00")},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
