"""Tests for session configuration, concurrent jobs and the query CLI."""

import pytest

from encore.parallel import run_concurrently, compute_partition_count
from encore.queries.__main__ import main
from encore.queries.catalog import all_queries
from encore.queries.definitions import build_sql
from encore.session import session_defaults
from tests.compare import assert_same_table, run_sql, new_session


def test_session_defaults_preserve_user_config_and_reset_after_outermost_exit(spark):
    session = new_session(spark, {"spark.encore.owned": "theirs"})
    defaults = dict.fromkeys(["spark.encore.owned", "spark.encore.free"], "ours")

    def get_config_values():
        return [session.conf.get(key, None) for key in defaults]

    with session_defaults(session, defaults):
        with session_defaults(session, defaults):
            assert get_config_values() == ["theirs", "ours"]
        assert get_config_values() == ["theirs", "ours"]
    assert get_config_values() == ["theirs", None]


def test_concurrent_jobs_preserve_order_inherit_local_properties_and_propagate_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("encore.test", "inherited")
    try:
        assert run_concurrently(
            spark, [lambda: sc.getLocalProperty("encore.test"), lambda: 2]
        ) == ["inherited", 2]
    finally:
        sc.setLocalProperty("encore.test", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_partition_count_bounds_rows_per_task():
    assert (
        compute_partition_count(rows=0, task_rows=100)
        == compute_partition_count(rows=100, task_rows=100)
        == 1
    )
    assert compute_partition_count(rows=10**11 + 1, task_rows=100) == 10**9 + 1


def test_cli_lists_every_query_with_its_description(capsys):
    main([])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_cli_writes_query_result_to_parquet(spark, data_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["weekly_donations", "--data", data_dir, "--output", output_path])
    assert_same_table(
        spark.read.parquet(output_path),
        run_sql(build_sql("period_donations"), data_dir),
    )
