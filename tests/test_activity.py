import re

from encore.columns import CUSTOMER_PERIOD, IDENTITY
from encore.operators.activity import ITEM, aggregate_by_period
from tests.compare import physical_plan, collect_sorted


def test_every_shuffle_uses_requested_partition_count(spark):
    scans = [("HALL", i % 2, 1, i % 10, 1) for i in range(100)]
    totals_df = aggregate_by_period(
        spark.createDataFrame(scans, [*CUSTOMER_PERIOD, ITEM, "count_of_scans"]),
        tasks=23,
    )
    assert set(
        re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", physical_plan(totals_df))
    ) == {"23"}
    assert collect_sorted(totals_df, IDENTITY, "count_of_scans") == [(0, 5), (1, 5)]


def test_each_source_is_shuffled_once(spark):
    scans = [("HALL", i % 2, 1, i % 10, 1) for i in range(100)]
    donations = [("HALL", i % 3, 1, 2.5) for i in range(6)]
    totals_df = aggregate_by_period(
        spark.createDataFrame(scans, [*CUSTOMER_PERIOD, ITEM, "count_of_scans"]),
        spark.createDataFrame(donations, [*CUSTOMER_PERIOD, "payment_amount"]),
        tasks=3,
    )
    assert physical_plan(totals_df).partition("Union")[0].count("Exchange") == 0
    assert physical_plan(totals_df).count("Exchange") == 2
    assert collect_sorted(totals_df, IDENTITY, "count_of_scans", "payment_amount") == [
        (0, 5, 5.0),
        (1, 5, 5.0),
        (2, 0, 5.0),
    ]
