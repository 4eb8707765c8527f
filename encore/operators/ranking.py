"""Running totals and rankings over groups too large for a single task, such as all customers of a tenant."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.values import fill_null
from encore.operators.joins import Dimension
from encore.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each measure X, add its inclusive running total as ``X`` and its group total as ``X_overall``.

    A window partitioned by ``group_by`` would sort each group in a single task. Instead, the rows are
    range-partitioned, and each partition is summed independently and offset by the totals of the preceding ones.
    ``order_by`` must have no ties within a group, and the ``group_by`` columns must not be null.
    """
    # Range boundaries are sampled, so materialize to ensure both reads below see the same partition IDs.
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    keys = [*group_by, "_range"]

    group_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offsets = subtotals.select(
        *keys,
        *(
            fill_null(F.sum(name).over(preceding_window), 0).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_overall") for name in measures),
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.col(f"_before_{name}") + F.sum(expr).over(running_window)
        for name, expr in measures.items()
    }
    temp_cols = ["_range", *(f"_before_{name}" for name in measures)]
    return (
        Dimension.stored(offsets, "offsets")
        .attach(partitioned, keys)
        .withColumns(totals)
        .drop(*temp_cols)
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies rank filters of up to 1,000 before the shuffle, so each task shuffles only its local top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
