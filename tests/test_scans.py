from encore.operators.tickets import TICKET_ACCOUNT_KEY, subscription_scans
from tests.compare import physical_plan, collect_sorted


def test_scan_with_duplicate_sales_counts_once_without_aggregation(spark):
    sales = [
        ("HALL", ticket, "holder", "Subscription", "SOLD")
        for ticket in ("a", "a", "b", None)
    ]
    scans = [
        ("HALL", *ticket_account, None, "SCANNED")
        for ticket_account in (("a", "holder"), ("b", "guest"), (None, "holder"))
    ]
    actual_df = subscription_scans(
        spark.createDataFrame(
            sales + scans, [*TICKET_ACCOUNT_KEY, "price_code", "status"]
        )
    )
    assert collect_sorted(actual_df, *TICKET_ACCOUNT_KEY) == [("HALL", "a", "holder")]
    assert "Aggregate" not in physical_plan(actual_df)
