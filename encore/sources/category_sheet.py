"""CSV reader and writer for the manually maintained event category sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from encore.columns import CATEGORY
from encore.functions.text import empty_to_null
from encore.sources.schemas import check_schema

ID_HEADER = "NEW event_id"
SHEET_SCHEMA = StructType(
    [StructField(ID_HEADER, DoubleType()), StructField(CATEGORY, StringType())]
)

# Match spreadsheet CSV exports: quotes are escaped by doubling, and whitespace in cells is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_category_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the category sheet into the ``event_categories`` schema.

    The two required columns are matched by header, so users can reorder them and add extra columns.
    A non-numeric ID fails the read instead of being parsed as null.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    expected_fields = {field.name: field for field in SHEET_SCHEMA}
    read_schema = StructType(
        [expected_fields.get(field.name, field) for field in reader.csv(path).schema]
    )
    check_schema(path, read_schema, SHEET_SCHEMA)
    sheet = reader.schema(read_schema).csv(path)
    return sheet.select(
        F.col(ID_HEADER).alias("new_event_id"),
        empty_to_null(F.col(CATEGORY)).alias(CATEGORY),
    )


def write_category_sheet(categories: DataFrame, path: str) -> None:
    """Export the ``event_categories`` table to a new directory as CSV for manual editing."""
    sheet = categories.select(F.col("new_event_id").alias(ID_HEADER), CATEGORY)
    sheet.write.options(**_CSV_OPTIONS).csv(path)
