from pyspark.sql import functions as F

from encore.model.encoding import DesignEncoder
from encore.model.projection import principal_components
from tests.compare import capture_arrow_input_columns


def test_pca_scans_training_rows_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(4000, numPartitions=4).select(
        F.sin("id").alias("gift"), F.sqrt("id").alias("spend")
    )
    principal_components(
        df,
        df.mapInArrow(count_rows, df.schema),
        DesignEncoder(numbers=["gift", "spend"]),
    )
    assert 4000 <= rows_read.value < 8000


def test_all_inputs_are_sent_to_python_in_one_column(spark, monkeypatch):
    df = spark.range(9).selectExpr("id AS gift", "id % 4 AS price")
    arrow_inputs = capture_arrow_input_columns(spark, monkeypatch)
    principal_components(df, df, DesignEncoder(numbers=df.columns))
    assert arrow_inputs == [["sources"]]
