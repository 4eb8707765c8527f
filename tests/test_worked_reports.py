"""Report tests on the worked example's three synthetic customers, with all expected values calculated by hand.

Customer A buys seasons 2021 to 2024 for 150, 200, 250 and 400. B buys 2021 and 2023 for 80 and 120, with concerts in
between. C buys only 2022, with a null price. Season 2024 is on sale, 2023 is current, and 2021 and 2022 are complete.
"""

import pytest

from encore.columns import IDENTITY, INDEX, SEASON, TENANT
from encore.queries import activity, evaluation, panel, renewals, streams, tickets
from tests.compare import collect_sorted
from tests.test_worked_example import GIFTS, MESSAGES, PURCHASES, SHOWS
from tests.venues import parse_datetime, records, write_extracts

AUGUST = parse_datetime("2023-08-01")
SEPTEMBER = parse_datetime("2023-09-01")
SCANS = records(
    "ticket_id customer_id status",
    ("t1", "A", "SCANNED"),
    ("t3", "A", "SCANNED"),
    ("t6", "X", "SCANNED"),
)
NOTES = records(
    "external_link_id note_id touchpoint_type create_datetime",
    ("A", "n1", "INBOUND_CALL", parse_datetime("2022-01-29T11:00")),
    ("A", "n2", "VOICEMAIL", parse_datetime("2022-02-01T10:00")),
    ("B", "n3", "APPOINTMENT", AUGUST),
    ("B", "n3", "LETTER", SEPTEMBER),
)
SCORES = records(
    "external_link_id product_line season scoring_date probability",
    ("A", "Broadway", 2023, AUGUST, 0.25),
    ("B", "Broadway", 2023, AUGUST, 0.75),
    ("A", "Broadway", 2023, SEPTEMBER, 0.75),
    ("B", "Broadway", 2023, SEPTEMBER, -1.0),
)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a query and collects its sorted rows without the tenant column."""
    shows = [
        {
            "event_id": event_id,
            "new_event_id": float(event_id),
            "start_datetime": parse_datetime(start),
            "updated_event_category": category,
        }
        for event_id, (start, category) in SHOWS.items()
    ]
    extracts_dir = write_extracts(
        tmp_path_factory.mktemp("hall"),
        performances=shows,
        event_categories=shows,
        ticket_purchaser=PURCHASES,
        ticket_history=[
            *(
                {**purchase, "customer_id": purchase[IDENTITY]}
                for purchase in PURCHASES
            ),
            *SCANS,
        ],
        donor=GIFTS,
        mobile_comms=MESSAGES,
        touchpoints=NOTES,
        score_log=SCORES,
        customer_profiles=records("external_link_id gender", ("A", "F")),
    )
    return lambda query, *columns, where="true": collect_sorted(
        query(spark, extracts_dir).filter(where).drop(TENANT), *columns
    )


def test_renewal_rates(report):
    assert report(renewals.season_renewal_rates) == [
        (2021, 2, 1, 0.5, 230),
        (2022, 2, 1, 0.5, 200),
        (2023, 2, 1, 0.5, 370),
        (2024, 1, None, None, 400),
    ]


def test_renewal_by_segment_attendance_and_price_change(report):
    by_gender = report(
        renewals.renewal_by_segment,
        SEASON,
        "feature_level",
        "renewed",
        where="feature = 'gender'",
    )
    assert by_gender == [
        (2021, "F", 1),
        (2021, "Unknown", 0),
        (2022, "F", 1),
        (2022, "Unknown", 0),
    ]
    by_attendance = report(
        renewals.renewal_by_attendance,
        SEASON,
        "attendance_band",
        "subscribers",
        "renewed",
    )
    assert by_attendance == [
        (2021, 0, 1, 0),
        (2021, 2, 1, 1),
        (2022, 0, 1, 0),
        (2022, 4, 1, 1),
    ]
    assert report(renewals.renewal_by_price_change) == [(50, 1, 1, 1)]


def test_returning_customer_counts_in_cohort_but_not_as_continuously_retained(report):
    columns = SEASON, "cohort_size", "subscribers", "unbroken"
    first_cohort = report(
        renewals.cohort_retention, *columns, where="cohort_season = 2021"
    )
    assert first_cohort == [
        (2021, 2, 2, 2),
        (2022, 2, 1, 1),
        (2023, 2, 2, 1),
        (2024, 2, 1, 1),
    ]


def test_subscriber_flows(report):
    assert report(renewals.subscriber_flows, where="season IN (2022, 2023)") == [
        (2022, "lapsed", 1, 0, 80),
        (2022, "new", 1, 0, 0),
        (2022, "renewed", 1, 200, 150),
        (2023, "lapsed", 1, 0, 0),
        (2023, "renewed", 1, 250, 200),
        (2023, "returned", 1, 120, 0),
    ]


def test_renewal_pace(report):
    renewal_weeks = report(renewals.renewal_pace, where="renewed_this_week > 0")
    assert renewal_weeks == [
        (2021, 34, 2, 1, 1, 0.5),
        (2022, 34, 2, 1, 1, 0.5),
        (2023, 2, 2, 1, 1, 0.5),
    ]


def test_product_line_migration(report):
    transitions = report(
        renewals.product_line_migration,
        "from_state",
        "to_state",
        "customers",
        where="season = 2021",
    )
    assert transitions == [
        ("Broadway", "Broadway", 1),
        ("Broadway", "Concert", 1),
        ("None", "Broadway", 1),
    ]


def test_invalid_score_falls_back_to_previous_valid_score(report):
    assert report(renewals.at_risk_call_list) == [("B", 1, 120, 0.75, 30, AUGUST)]
    assert report(renewals.expected_renewal_revenue) == [
        (2, 1, 0, 0, 120, 0.75, 90),
        (3, 1, 1, 0, 250, 1, 250),
    ]


def test_last_contact_before_renewal_excludes_note_at_purchase_timestamp(report):
    contacts = report(
        renewals.last_contact_before_renewal, IDENTITY, SEASON, "note_id", "days_before"
    )
    assert contacts == [
        ("A", 2022, "n1", 2),
        ("A", 2023, "n2", 365),
        ("A", 2024, "n2", 515),
    ]


def test_season_to_date_views(report):
    filter_prefix = f"{INDEX} < 3 AND ({IDENTITY}, season) = "
    columns = INDEX, "messages", "viewed", "engaged", "mobile_comms_engagement_rate"
    rates = report(
        panel.message_engagement_rates, *columns, where=f"{filter_prefix}('A', 2021)"
    )
    assert rates == [(0, 1, 1, 0, 0), (1, 1, 1, 0, 0), (2, 3, 1, 1, 1 / 3)]
    columns = INDEX, "price_to_date", "tickets_to_date", "sees_future"
    purchases_to_date = report(
        panel.point_in_time_purchases, *columns, where=f"{filter_prefix}('B', 2023)"
    )
    assert purchases_to_date == [(0, 0, 0, True), (1, 0, 0, True), (2, 120, 1, False)]


def test_audits(report):
    purchase_audit = report(tickets.purchase_exclusion_audit)
    assert purchase_audit == [
        ("kept", 8, 1200),
        ("not_subscription", 1, 90),
        ("other_category", 2, 130),
    ]
    donation_audit = report(
        activity.lost_activity_audit,
        "verdict",
        "row_count",
        "customers",
        where="table_name = 'donor'",
    )
    assert donation_audit == [("counted", 3, 2), ("outside_calendar", 1, 1)]


def test_ticket_usage(report):
    columns = "event_id", "tickets", "used_by_subscriber", "used_by_other", "unused"
    usage = report(
        tickets.subscription_ticket_usage, *columns, where="event_id < '105'"
    )
    assert usage == [
        ("101", 2, 1, 1, 0),
        ("102", 1, 0, 0, 1),
        ("103", 2, 1, 0, 1),
        ("104", 1, 0, 0, 1),
    ]


def test_custom_period_activity_excludes_donations_in_quarters_spanning_two_seasons(
    report,
):
    quarters = report(panel.custom_period_activity, where="payments > 0")
    assert quarters == [("B", 2022, 0, parse_datetime("2022-07-01"), 1, 7, None)]


def test_late_arrivals(report):
    delays = report(activity.late_arrivals, where="table_name = 'mobile_comms'")
    assert delays == [("mobile_comms", 132, 2, 0.5), ("mobile_comms", 134, 2, 1)]


def test_score_drift(report):
    assert report(evaluation.score_drift) == [
        ("Broadway", AUGUST, 2, 0, 0.5, None),
        ("Broadway", SEPTEMBER, 1, 1, 0.75, pytest.approx(0.143866, abs=1e-6)),
    ]


def test_stream_contact_totals_counts_each_note_once_per_week(report):
    assert report(streams.stream_contact_totals) == [
        (
            "A",
            2,
            1,
            1,
            parse_datetime("2022-02-01T10:00"),
            parse_datetime("2022-01-29T11:00"),
        ),
        ("B", 2, 1, 1, SEPTEMBER, AUGUST),
    ]
