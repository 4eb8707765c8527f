import re

from encore.columns import TICKET
from encore.operators.purchases import explode_listings, product_purchases
from encore.plans.features import FeaturePlan
from encore.sources.extracts import Extracts
from tests.compare import physical_plan, collect_sorted


def test_purchases_are_joined_without_aggregating_tickets(spark, odd_dir):
    plan = FeaturePlan(Extracts(spark, odd_dir))
    matched_df = product_purchases(
        plan.extracts["ticket_purchaser"], plan.performances
    ).join(plan.tickets, list(TICKET))
    assert not re.search(r"Aggregate\(.*ticket_id", physical_plan(plan.purchases))
    assert (
        collect_sorted(plan.purchases)
        == collect_sorted(explode_listings(matched_df), *plan.purchases.columns)
        != []
    )
