import pyarrow as pa
import pyarrow.parquet as pq

from encore.model.encoding import DesignEncoder


def test_only_columns_without_early_nulls_are_fully_scanned(spark):
    early_null_expr = "CASE WHEN id > 50000 THEN raise_error('read in full') WHEN id > 0 THEN id END AS early"
    columns = (
        "nullif(id, 59999) AS late",
        "id AS never",
        early_null_expr,
        "'F' AS gender",
    )
    df = spark.range(60_000, numPartitions=1).selectExpr(*columns)
    encoder = DesignEncoder.learn(df, ["late", "never", "early"], ["gender"])
    assert encoder.getOrDefault(encoder.flagged) == ["late", "early"]


def test_flags_all_columns_with_staggered_nulls(spark):
    names = [f"gap_{i}" for i in range(5)]
    columns = (f"nullif(id DIV 6000, {i}) AS {name}" for i, name in enumerate(names))
    df = spark.range(24_001, numPartitions=1).selectExpr(*columns, "'F' AS gender")
    encoder = DesignEncoder.learn(df, names, ["gender"])
    assert encoder.getOrDefault(encoder.flagged) == names
