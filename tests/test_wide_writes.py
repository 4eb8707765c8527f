from pyspark.sql import DataFrameWriter

from encore.columns import TENANT

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_writes_temporarily_cap_codegen_method_size_at_jit_limit(
    spark, workspace, monkeypatch
):
    recorded_limits = []
    original_parquet = DataFrameWriter.parquet
    original_limit = spark.conf.get(HUGE_METHOD_LIMIT_KEY)

    def record_limit_and_write(*args, **kwargs):
        recorded_limits.append(int(spark.conf.get(HUGE_METHOD_LIMIT_KEY)))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    workspace.report("Broadway", "projection").replace(
        spark.range(3).selectExpr(f"'HALL' AS {TENANT}", "id")
    )
    assert (
        recorded_limits == [8000]
        and spark.conf.get(HUGE_METHOD_LIMIT_KEY) == original_limit
    )
