"""Directory layout for the tables and models shared between jobs."""

from pyspark.sql import SparkSession

from encore.columns import (
    ATTRIBUTE,
    CUSTOMER_WEEK,
    FEATURE_SET,
    MODEL_VERSION,
    PRODUCT_LINE,
    TICKET,
)
from encore.sources.files import Location, escape_path_segment
from encore.sources.scratch import create_scratch_folder
from encore.sources.tables import KeyedTable, TenantTable


class Workspace:
    """Catalog of the tables and models under one root. Feature sets, models and reports are kept per product line."""

    def __init__(self, spark: SparkSession, root: str | Location):
        self.spark = spark
        self.root = Location(spark, root)
        self.purchases = KeyedTable(self.root / "purchases", TICKET)
        self.weekly_activity = KeyedTable(self.root / "weekly_activity", CUSTOMER_WEEK)
        self.attributes = KeyedTable(self.root / "profile_attributes", ATTRIBUTE)
        self.latest_scores = TenantTable(self.root / "latest_scores", [PRODUCT_LINE])
        self.score_history = TenantTable(self.root / "score_history")
        self.product_scores = TenantTable(self.root / "product_scores")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the cluster's shared scratch directory for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "workspace"))

    def extract(self, name: str) -> TenantTable:
        return TenantTable(self.root / "extracts" / name)

    def validated(self, table: str) -> TenantTable:
        return TenantTable(self.root / "validated" / table)

    def quarantine(self, table: str) -> TenantTable:
        return TenantTable(self.root / "quarantine" / table)

    def feature_sets(self, product_line: str) -> TenantTable:
        return TenantTable(
            self.root / "features" / escape_path_segment(product_line), [FEATURE_SET]
        )

    def scored_snapshot(self, product_line: str) -> TenantTable:
        """Return the table of the latest published scores, including each score's period and features."""
        return TenantTable(
            self.root / "scored_snapshot" / escape_path_segment(product_line)
        )

    def model(self, product_line: str, tenant: str) -> Location:
        return (
            self.root
            / "models"
            / escape_path_segment(product_line)
            / escape_path_segment(tenant)
        )

    def report(self, product_line: str, name: str) -> TenantTable:
        """Return a training or evaluation report table, such as 'metrics' or 'importances'."""
        return TenantTable(
            self.root / "reports" / escape_path_segment(product_line) / name
        )

    def metric_history(self, product_line: str) -> TenantTable:
        """Return the metrics of all training runs, partitioned by model version so tenants can write concurrently."""
        return TenantTable(
            self.report(product_line, "metric_history").folder, [MODEL_VERSION]
        )

    def stream(self, name: str) -> Location:
        return self.root / "streams" / name

    def run(self, run_id: str) -> Location:
        return self.root / "runs" / escape_path_segment(run_id)
