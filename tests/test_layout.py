"""Test that feature sets expand only the seasons they contain into panel rows. Uses synthetic extracts."""

from encore.columns import BOUGHT
from encore.operators import cohorts, panel
from encore.queries.common import build_feature_plan
from encore.queries.training_data import design_matrix
from encore.settings import Settings
from tests.compare import physical_plan, collect_sorted


def test_only_purchased_seasons_are_expanded_without_recomputation(
    spark, odd_dir, monkeypatch
):
    captured_dfs, original_lay_out = [], panel.lay_out
    monkeypatch.setattr(
        panel,
        "lay_out",
        lambda df, *args: captured_dfs.append(df) or original_lay_out(df, *args),
    )
    assert "collect_list" not in physical_plan(design_matrix(spark, odd_dir))
    assert [set(collect_sorted(df, BOUGHT)) for df in captured_dfs] == [{(1,)}]


def test_lifetime_totals_include_filtered_out_seasons(spark, odd_dir):
    plan = build_feature_plan(spark, odd_dir, Settings(frequency="Q"))
    feature_sets_df = plan.feature_sets()
    non_double_columns = [
        name for name, dtype in feature_sets_df.dtypes if dtype != "double"
    ]
    assert (
        collect_sorted(feature_sets_df, *non_double_columns)
        == collect_sorted(cohorts.feature_sets(plan.panel()), *non_double_columns)
        != []
    )
