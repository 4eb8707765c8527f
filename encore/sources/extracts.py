"""Access to the raw input tables of one or more tenants."""

import copy
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import LOADED_AT, TENANT
from encore.errors import MissingInputError
from encore.functions.times import timestamp_literal
from encore.functions.values import nan_to_null
from encore.sources.category_sheet import read_category_sheet
from encore.sources.files import Location
from encore.sources.schemas import SCHEMAS, check_schema

# Numeric columns used in calculations. Published attribute values belong to other systems and pass through unchanged.
_MEASUREMENT_COLUMNS = frozenset(
    {
        "price",
        "payment_amount",
        "pledge_amount",
        "distance_to_venue_miles",
        "household_income",
        "probability",
    }
)


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in measurement columns so that missing values have a single representation."""
    double_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "double" and name in _MEASUREMENT_COLUMNS
    ]
    return (
        df.withColumns({name: nan_to_null(F.col(name)) for name in double_columns})
        if double_columns
        else df
    )


def filter_tenants(df: DataFrame, tenants: Sequence[str] | None) -> DataFrame:
    """Filter ``df`` to the given tenants, unless ``tenants`` is ``None`` or the table has no tenant column."""
    if tenants is None or TENANT not in df.columns:
        return df
    return df.filter(F.col(TENANT).isin(list(tenants)))


class Extracts:
    """Reader for input tables, each stored as a ``<table>.parquet`` file or directory under a common root.

    ``extracts["donor"]`` returns that table with its declared schema. If ``category_sheet`` is set, event
    categories are read from that CSV file instead.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, category_sheet: str | None = None
    ):
        self.spark = spark
        self._folder = Location(spark, data_dir)
        self._category_sheet = category_sheet
        self._tenants: Sequence[str] | None = None
        self._loaded_before: datetime | None = None
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = without_nan(self._open(table))
        df = filter_tenants(self._opened[table], self._tenants)
        if self._loaded_before is None or LOADED_AT not in df.columns:
            return df
        return df.filter(F.col(LOADED_AT) < timestamp_literal(self._loaded_before))

    def __contains__(self, table: str) -> bool:
        return (self._folder / f"{table}.parquet").exists()

    def limited_to(self, tenants: Sequence[str] | None) -> "Extracts":
        """Return a view of these extracts filtered to ``tenants``. ``None`` adds no filter."""
        if tenants is None:
            return self
        view = copy.copy(self)
        view._tenants = tenants if self._tenants is None else self.covered(tenants)
        return view

    def loaded_before(self, cutoff: datetime) -> "Extracts":
        """Return a view of the rows loaded before ``cutoff``. Tables without a load timestamp are not filtered."""
        view = copy.copy(self)
        view._loaded_before = min(cutoff, self._loaded_before or cutoff)
        return view

    def covered(self, tenants: Sequence[str]) -> list[str]:
        """Return the ``tenants`` that match the tenant filter or, if no filter is set, that have performances."""
        if not tenants:
            return []
        if self._tenants is not None:
            return [tenant for tenant in tenants if tenant in self._tenants]
        return [
            row[TENANT]
            for row in filter_tenants(self["performances"], tenants)
            .select(TENANT)
            .distinct()
            .collect()
        ]

    def _open(self, table: str) -> DataFrame:
        if table == "event_categories" and self._category_sheet:
            return read_category_sheet(self.spark, self._category_sheet)
        path = f"{self._folder}/{table}.parquet"
        if table not in self:
            raise MissingInputError(f"input table {table} is not at {path}")
        # Validate the file schema first, because reading with an explicit schema fills missing columns with nulls.
        check_schema(table, self.spark.read.parquet(path).schema, SCHEMAS[table])
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)
