"""Test helpers for comparing tables regardless of row order."""

import time
from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from encore.operators.joins import BROADCAST_LIMIT_SETTING
from encore.sources.schemas import SCHEMAS

# Disable broadcasting so that joins use the same strategy as they would on very large tables.
NO_BROADCAST_CONFIG = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the extracts in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas with scalar columns, sorting on rounded values so that float noise does not affect order."""
    columns = {}
    for name, values in zip(table.column_names, table.columns):
        if not pa.types.is_list(values.type):
            columns[name] = values.to_pandas()
        elif pa.types.is_floating(values.type.value_type) and len(values):
            matrix = (
                values.combine_chunks()
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(values), -1)
            )
            columns.update(
                {f"{name}[{index}]": column for index, column in enumerate(matrix.T)}
            )
        else:
            columns[name] = pd.Series(map(str, values.to_pylist()), dtype=object)
    pdf = pd.DataFrame(columns)
    return pdf.loc[pdf.round(5).sort_values(list(pdf.columns)).index].reset_index(
        drop=True
    )


def _type_name(kind: pa.DataType) -> str:
    return f"list<{kind.value_type}>" if pa.types.is_list(kind) else str(kind)


def _null_count(values: pa.ChunkedArray) -> int:
    return (
        values.combine_chunks().flatten() if pa.types.is_list(values.type) else values
    ).null_count


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows in any row order. Doubles match to nine digits; NaN differs from null."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    assert list(map(_null_count, actual.columns)) == list(
        map(_null_count, expected.columns)
    )
    actual_pdf = _to_sorted_pandas(actual)
    expected_pdf = _to_sorted_pandas(expected)
    for name in expected_pdf:
        if expected_pdf[name].dtype == float:
            np.testing.assert_allclose(
                actual_pdf[name], expected_pdf[name], rtol=1e-9, atol=1e-7, err_msg=name
            )
        elif not actual_pdf[name].equals(expected_pdf[name]):
            pd.testing.assert_series_equal(actual_pdf[name], expected_pdf[name])


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) of a small DataFrame as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def new_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """A second session with other settings, which leaves the shared one as it is."""
    session = spark.newSession()
    for name, value in options.items():
        session.conf.set(name, value)
    return session


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def total_shuffle_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    # Metrics are only refreshed when a task ends, at most every 100 ms, so run a short task to force an update.
    spark.sparkContext.parallelize([0.2], 1).foreach(time.sleep)
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def capture_arrow_input_columns(spark: SparkSession, monkeypatch) -> list[list[str]]:
    """Patch ``mapInArrow`` to record each call's input column names in the returned list."""
    df_class = type(spark.range(0))
    captured_columns = []
    map_in_arrow = df_class.mapInArrow

    def map_in_arrow_spy(df: DataFrame, *args) -> DataFrame:
        captured_columns.append(df.columns)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", map_in_arrow_spy)
    return captured_columns
