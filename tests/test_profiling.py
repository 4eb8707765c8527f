"""Tests for feature statistics on synthetic data, checked against Spark's built-in aggregates."""

from pyspark.sql import functions as F

from encore.columns import FEATURE_SET, LABEL, NUMERIC_INPUTS, TENANT
from encore.operators.profiling import feature_statistics
from tests.compare import assert_same_table, physical_plan, new_session

VALUE_EXPRESSIONS = (
    "id * id",
    "NULL",
    "0.1",
    "1e7 + id % 7",
    "if(id = 5, 3, NULL)",
    "if(id > 150, -id, NULL)",
)
NON_FINITE_EXPRESSIONS = (
    "if(id = 9, double('nan'), id)",
    "if(id = 9, double('inf'), id)",
)


def test_merged_batch_statistics_match_spark_aggregates_without_exploding_rows(spark):
    session = new_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    expressions = VALUE_EXPRESSIONS + NON_FINITE_EXPRESSIONS
    key_exprs = (
        f"if(id < 90, 'HALL', NULL) {TENANT}",
        f"'train' {FEATURE_SET}",
        f"nullif(int(id % 3), 2) {LABEL}",
    )
    feature_exprs = (
        f"double({expressions[i % len(expressions)]}) {name}"
        for i, name in enumerate(NUMERIC_INPUTS)
    )
    features_df = session.range(200, numPartitions=3).selectExpr(
        *key_exprs, *feature_exprs
    )
    actual_df = feature_statistics(features_df)
    assert "Generate" not in physical_plan(actual_df)

    aggregates = [
        "count(*)",
        "count_if(x IS NULL)",
        "avg(x)",
        "stddev(x)",
        "min(x)",
        "max(x)",
    ]
    aggregates += [f"avg(x) FILTER (WHERE {LABEL} = {label})" for label in (1, 0)]
    unpivoted_df = features_df.unpivot(
        [TENANT, FEATURE_SET, LABEL], list(NUMERIC_INPUTS), "feature", "x"
    )
    expected_df = unpivoted_df.groupBy(TENANT, FEATURE_SET, "feature").agg(
        *map(F.expr, aggregates)
    )
    assert_same_table(actual_df, expected_df.toDF(*actual_df.columns))
    assert feature_statistics(features_df.filter(f"{LABEL} = 7")).collect() == []
