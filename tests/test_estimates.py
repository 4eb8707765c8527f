"""Test approximate and random sampling queries against exact results."""

import math

import numpy as np
import pytest

from encore.columns import CUSTOMER, PANEL_KEY, TENANT
from encore.operators.audits import message_reach
from encore.queries import activity, training_data
from encore.queries.definitions import build_sql
from tests.compare import assert_same_table, run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_message_reach_is_close_to_exact_counts(spark, folder):
    exact_pdf = run_sql(build_sql("exact_message_reach"), folder).to_pandas()
    approx_pdf = activity.approx_message_reach(spark, folder).toArrow().to_pandas()
    joined_pdf = exact_pdf.merge(
        approx_pdf,
        on=[TENANT, "grain", "period_start", "row_count"],
        suffixes=("", "_estimate"),
    )
    assert len(joined_pdf) == len(exact_pdf) == len(approx_pdf)
    for column in ("customers_reached", "customers_engaged"):
        tolerance = np.where(
            joined_pdf[column] == 0, 0, np.maximum(2, 0.05 * joined_pdf[column])
        )
        assert (
            (joined_pdf[f"{column}_estimate"] - joined_pdf[column]).abs() <= tolerance
        ).all()


def test_message_reach_is_accurate_at_high_cardinality(spark):
    messages_df = spark.range(300_000).selectExpr(
        "'HALL' AS org_mnemonic",
        "string(id div 3) AS external_link_id",
        "if(id % 12 = 0, 'READ', 'SENT') AS status",
        "TIMESTAMP_NTZ '2024-12-30' + make_dt_interval(id % 3) AS datetime",
    )
    weekly, overall = (
        message_reach(messages_df).where(f"grain = '{grain}'").collect()
        for grain in ("week", "all")
    )
    for (row,) in (weekly, overall):
        assert (row.customers_reached, row.customers_engaged) == pytest.approx(
            (100_000, 25_000), rel=0.03
        )


def test_bin_edges_are_observed_values_near_exact_quantiles(spark, folder):
    sql = f"SELECT * FROM ({build_sql('feature_values')}) WHERE feature_set = 'train' AND amount IS NOT NULL"
    values_by_feature = (
        run_sql(sql, folder).to_pandas().groupby([TENANT, "feature"]).amount
    )
    approx_pdf = training_data.approx_feature_bins(spark, folder).toPandas()
    edges_by_feature = approx_pdf.sort_values("edge_index").groupby([TENANT, "feature"])
    assert set(edges_by_feature.groups) == set(values_by_feature.groups)
    for key, edges in edges_by_feature:
        values, quantiles = (
            np.sort(values_by_feature.get_group(key)),
            np.arange(1, 255) / 255,
        )
        tolerance = 0.002 + 1 / len(values)
        assert edges.edge_index.tolist() == list(range(1, 255)) and set(
            edges.n_values
        ) == {len(values)}
        assert edges.edge_value.is_monotonic_increasing
        lower_rank, upper_rank = (
            np.searchsorted(values, edges.edge_value + eps) / len(values)
            for eps in (-1e-6, 1e-6)
        )
        assert (
            (lower_rank < upper_rank).all()
            and (upper_rank >= quantiles - tolerance).all()
            and (lower_rank <= quantiles + tolerance).all()
        )


def test_validation_split_holds_out_about_ten_percent_of_customers(spark, folder):
    split = training_data.validation_split(spark, folder).toArrow()
    select_clause = f"SELECT {', '.join(CUSTOMER)}, count(*) AS n_rows, count(*) FILTER (target = 1) AS positives"
    expected = run_sql(
        f"{select_clause} FROM ({build_sql('weighted_holdout_split')}) GROUP BY ALL",
        folder,
    )
    assert_same_table(split.drop_columns("is_validation"), expected)
    for _, is_validation in split.to_pandas().groupby(TENANT).is_validation:
        assert abs(
            is_validation.sum() - len(is_validation) / 10
        ) <= 1 + 1.2 * math.sqrt(len(is_validation))


def test_importance_sample_keeps_all_rows_for_small_tenants(spark, folder):
    expected = run_sql(build_sql("weighted_holdout_split"), folder).select(
        [*PANEL_KEY, "target"]
    )
    assert_same_table(training_data.importance_row_sample(spark, folder), expected)
