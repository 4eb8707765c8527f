"""Tests for the query plan properties that keep jobs fast on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from encore.operators.joins import Dimension, join_lookup
from encore.operators.ranking import with_running_totals, top_n_per_group
from encore.operators.validation import repeat_rows
from encore.plans.features import FeaturePlan
from encore.session import session_defaults
from encore.settings import Settings
from encore.sources.extracts import Extracts
from tests.compare import (
    NO_BROADCAST_CONFIG,
    physical_plan,
    collect_sorted,
    new_session,
)

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates large data by disabling broadcasts and lowering AQE size thresholds."""
    aqe_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return new_session(spark, {**NO_BROADCAST_CONFIG, **aqe_config})


def create_skewed_df(session):
    """Create a DataFrame in which 80% of the rows have key 0."""
    key = F.when(F.col("id") % 5 > 0, 0).otherwise(F.col("id"))
    text = F.md5(F.col("id").cast("string"))
    return session.range(ROW_COUNT, numPartitions=8).select(
        "id", key.alias("key"), text.alias("text")
    )


def largest_task_share(df):
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()
        .task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_broadcast_join_and_balances_partitions(
    spark, cluster, how
):
    def join_dimension(session):
        dimension_df = session.createDataFrame(
            [(0, "a"), (0, "b"), (5, "c"), (None, "d")], "key long, name string"
        )
        return Dimension(dimension_df).attach(create_skewed_df(session), ["key"], how)

    broadcast_df = join_dimension(spark)
    salted_df = join_dimension(cluster)
    assert "BroadcastHashJoin" in physical_plan(
        broadcast_df
    ) and "Broadcast" not in physical_plan(salted_df)
    assert collect_sorted(salted_df) == collect_sorted(broadcast_df)
    assert largest_task_share(salted_df) < 0.4


def test_hot_key_is_split_when_joining_an_aggregated_lookup(cluster):
    facts_df = create_skewed_df(cluster)
    lookup_df = create_skewed_df(cluster).select("key").distinct()
    assert largest_task_share(facts_df.join(lookup_df, "key")) > 0.8
    assert largest_task_share(join_lookup(facts_df, lookup_df, ["key"])) < 0.3


def test_running_totals_of_skewed_group_are_distributed_and_exact(cluster):
    totals_df = with_running_totals(
        create_skewed_df(cluster),
        ["key"],
        [F.desc("id")],
        {"place": F.lit(1), "sum": F.col("id")},
    )
    totals_pdf = totals_df.toPandas().sort_values("id", ascending=False)
    groups = totals_pdf.groupby("key")["id"]
    assert (totals_pdf["place"] == groups.cumcount() + 1).all()
    assert (totals_pdf["sum"] == groups.cumsum()).all()
    assert (totals_pdf["sum_overall"] == groups.transform("sum")).all()
    assert largest_task_share(totals_df) < 0.5


def test_top_n_applies_partial_limit_before_shuffle(cluster):
    top_df = top_n_per_group(
        create_skewed_df(cluster), ["key"], [F.desc("id")], 100, "place"
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", physical_plan(top_df))


def test_repeat_rows_distributes_copies_across_partitions(cluster):
    repeated_df = repeat_rows(
        cluster.createDataFrame([("a", 1), ("b", 4001)], "name string, n long"),
        "n",
        chunk=100,
    )
    assert collect_sorted(repeated_df.groupBy("name").count()) == [
        ("a", 1),
        ("b", 4001),
    ]
    assert largest_task_share(repeated_df) < 0.4


def test_partition_count_scales_with_activity_volume(spark, odd_dir, monkeypatch):
    extracts = Extracts(spark, odd_dir)
    fact_count = sum(
        extracts[table].count()
        for table in ("donor", "mobile_comms", "ticket_history", "touchpoints")
    )
    monkeypatch.setattr("encore.plans.features._TASK_FACTS", fact_count // 20)
    plan = FeaturePlan(extracts)
    assert (
        plan.activity.rdd.getNumPartitions() >= 20
        and plan.panel().rdd.getNumPartitions() >= 20
    )


@pytest.fixture(scope="module")
def panel_plan(spark, data_dir):
    plan = FeaturePlan(Extracts(spark, data_dir), Settings(tenants=("WREN",)))
    with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return physical_plan(plan.feature_sets())


def test_dense_panel_is_never_shuffled_sorted_or_joined(panel_plan):
    after_explode, explode_expr, _ = panel_plan.partition("explode(sequence(")
    assert explode_expr and not re.search("Exchange|Sort|Join|Window", after_explode)


def test_feature_plan_avoids_python_udfs_cross_joins_and_single_partitions(panel_plan):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", panel_plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(panel_plan):
    scans = re.findall(
        r"FileScan.*/(\w+)\.parquet.*PushedFilters: (.*), ReadSchema: (.*)", panel_plan
    )
    assert {table for table, _, _ in scans} >= {
        "ticket_history",
        "mobile_comms",
        "donor",
        "touchpoints",
    }
    for table, pushed_filters, read_schema in scans:
        assert table == "identity_map" or "EqualTo(org_mnemonic,WREN)" in pushed_filters
        assert table != "ticket_history" or re.search(
            "price_code,Subscription|status,SCANNED", pushed_filters
        )
        assert "loaded_at" not in read_schema and "note_text" not in read_schema
