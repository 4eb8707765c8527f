"""Feature tests on three synthetic customers over four seasons, with all expected values calculated by hand."""

import pytest
from pyspark.sql import functions as F

from encore.columns import (
    BOUGHT,
    CATEGORY_INPUTS,
    IDENTITY,
    INDEX,
    LABEL,
    NUMERIC_INPUTS,
    SEASON,
)
from encore.errors import InsufficientHistoryError
from encore.model.holdout import Holdout
from encore.operators import cohorts
from encore.plans.features import FeaturePlan
from encore.settings import Settings
from encore.sources.extracts import Extracts
from encore.sources.scratch import materialize
from tests.compare import collect_sorted
from tests.venues import TENANT, parse_datetime, records, write_extracts

SHOWS = {
    "101": ("2021-06-02T19:30", "Broadway"),
    "102": ("2021-08-14T19:30", "Broadway"),
    "103": ("2022-06-01T19:30", "Broadway"),
    "104": ("2023-06-07T19:30", "Broadway"),
    "105": ("2023-08-12T19:30", "Broadway"),
    "106": ("2024-06-03T00:00", "Broadway"),
    "201": ("2022-07-04T20:00", "Concert"),
    "301": ("2022-05-01T19:30", "Musicals"),
}
PURCHASES = records(
    "ticket_id external_link_id event_id price transaction_datetime price_code",
    ("t1", "A", "101", 100, parse_datetime("2021-03-01T10:00"), "Subscription"),
    ("t2", "A", "102", 50, parse_datetime("2021-03-01T10:00"), "Subscription"),
    ("t3", "A", "103", 200, parse_datetime("2022-02-01T10:00"), "Subscription"),
    ("t4", "A", "104", 250, parse_datetime("2023-02-01T10:00"), "Subscription"),
    ("t5", "A", "106", 400, parse_datetime("2023-07-01T10:00"), "Subscription"),
    ("t6", "B", "101", 80, parse_datetime("2021-05-01T10:00"), "Subscription"),
    ("t7", "B", "105", 120, parse_datetime("2023-06-28T10:00"), "Subscription"),
    ("t8", "C", "103", None, parse_datetime("2022-06-01T20:30"), "Subscription"),
    ("t9", "B", "201", 60, parse_datetime("2022-03-01T10:00"), "Subscription"),
    ("t10", "B", "301", 70, parse_datetime("2022-03-01T10:00"), "Subscription"),
    ("t11", "C", "104", 90, parse_datetime("2023-03-01T10:00"), "Single"),
)
GIFTS = records(
    "external_link_id payment_amount received_date",
    ("A", 500, parse_datetime("2021-06-03T12:00")),
    ("A", 25, parse_datetime("2021-06-08T12:00")),
    ("A", 10, parse_datetime("2022-06-07T12:00")),
    ("B", 7, parse_datetime("2022-09-01T12:00")),
)
MESSAGES = records(
    "external_link_id communication_id status datetime",
    ("A", "m1", "SENT", parse_datetime("2021-06-07T00:00")),
    ("A", "m1", "VIEWED", parse_datetime("2021-06-13T23:59:59.999999")),
    ("A", "m1", "CLICKED", parse_datetime("2021-06-21T09:00")),
    ("A", "m2", "SENT", parse_datetime("2021-06-22T09:00")),
)


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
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
        ticket_history=PURCHASES,
        donor=GIFTS,
        mobile_comms=MESSAGES,
    )
    return Extracts(spark, extracts_dir)


@pytest.fixture(scope="module")
def plan(extracts):
    return FeaturePlan(extracts)


@pytest.fixture(scope="module")
def panel(plan):
    return materialize(plan.panel(), "panel")


def test_calendar_keeps_full_weeks_and_estimates_last_season_end(plan):
    seasons_df = plan.calendar.groupBy(SEASON).agg(
        F.min("start_of_freq"), F.max("start_of_freq"), F.count("*")
    )
    assert collect_sorted(seasons_df) == [
        (2021, parse_datetime("2021-06-07"), parse_datetime("2022-05-23"), 51),
        (2022, parse_datetime("2022-06-06"), parse_datetime("2023-05-29"), 52),
        (2023, parse_datetime("2023-06-12"), parse_datetime("2024-05-27"), 51),
        (2024, parse_datetime("2024-06-03"), parse_datetime("2025-05-26"), 52),
    ]
    assert collect_sorted(
        plan.bounds.filter("is_estimated"), SEASON, "next_season_start"
    ) == [(2024, parse_datetime("2025-06-03T08:00"))]


def test_rolling_features_span_seasons_without_purchases(plan):
    seasons_df = plan.season_rows.withColumn(
        "variance", F.round("rolling_price_variance")
    )
    base_columns = (
        IDENTITY,
        SEASON,
        "price",
        "tickets_bought",
        "purchase_days",
        BOUGHT,
    )
    assert collect_sorted(
        seasons_df,
        *base_columns,
        "rolling_price_sum",
        "rolling_price_mean",
        "variance",
        "price_yearly_delta",
        LABEL,
    ) == [
        ("A", 2021, 150, 2, 129.5, 1, 150, 150, None, None, 1),
        ("A", 2022, 200, 1, 120, 1, 350, 175, 1250, 50, 1),
        ("A", 2023, 250, 1, 126, 1, 600, 200, 2500, 50, 1),
        ("A", 2024, 400, 1, 337, 1, 1000, 250, 11667, 150, None),
        ("B", 2021, 80, 1, 32, 1, 80, 80, None, None, 0),
        ("B", 2022, None, None, None, 0, None, 80, None, None, 1),
        ("B", 2023, 120, 1, 45, 1, 200, 100, 800, None, 0),
        ("B", 2024, None, None, None, 0, None, 100, 800, None, None),
        ("C", 2021, None, None, None, 0, None, None, None, None, 1),
        ("C", 2022, 0, 0, -1, 1, 0, 0, None, None, 0),
        ("C", 2023, None, None, None, 0, None, 0, None, None, 0),
        ("C", 2024, None, None, None, 0, None, 0, None, None, None),
    ]


def test_panel_is_dense_and_has_all_58_features(panel):
    assert panel.count() == 3 * (51 + 52 + 51 + 52)
    assert len({*NUMERIC_INPUTS, *CATEGORY_INPUTS} & set(panel.columns)) == 58


def test_missing_profile_yields_unknown_categories_and_null_flags(panel):
    assert set(
        collect_sorted(panel, "gender", "income_level", "has_dob", "is_parent")
    ) == {("Unknown", "Unknown", None, None)}


def test_donation_totals_include_seasons_without_purchases_and_exclude_partial_weeks(
    panel,
):
    first_weeks_df = panel.filter(
        f"{INDEX} = 0 AND season < 2024 AND {IDENTITY} <> 'C'"
    )
    assert collect_sorted(
        first_weeks_df,
        IDENTITY,
        SEASON,
        "cumulative_season_payment_amount",
        "cumulative_payment_amount",
    ) == [
        ("A", 2021, 25, 25),
        ("A", 2022, 10, 35),
        ("A", 2023, 0, 35),
        ("B", 2021, 0, 0),
        ("B", 2022, 0, 0),
        ("B", 2023, 0, 7),
    ]


def test_message_totals_are_null_in_inactive_weeks_and_then_resume(panel):
    weeks_df = panel.filter(f"{IDENTITY} = 'A' AND season = 2021 AND {INDEX} < 4")
    count_columns = (
        "count_of_mobile_comms",
        "count_of_mobile_comms_viewed",
        "count_of_mobile_comms_engaged",
    )
    assert collect_sorted(
        weeks_df, INDEX, *count_columns, "cumulative_count_of_mobile_comms"
    ) == [
        (0, 1, 1, None, 1),
        (1, None, None, None, None),
        (2, 2, None, 1, 3),
        (3, None, None, None, None),
    ]


def test_purchase_between_season_start_and_first_full_week_has_no_period(panel):
    purchase_weeks_df = panel.filter(f"freq_of_purchase = 1 AND {IDENTITY} <> 'A'")
    purchase_periods = collect_sorted(
        purchase_weeks_df, IDENTITY, SEASON, INDEX, "rolling_mean_freq_of_purchase"
    )
    assert purchase_periods == [("B", 2021, 0, 0), ("B", 2023, 2, 1)]


def test_training_set_includes_current_season_only_for_renewed_customers(panel):
    assert collect_sorted(
        cohorts.feature_sets(panel).groupBy("feature_set", IDENTITY, SEASON).count()
    ) == [
        ("score", "A", 2023, 51),
        ("score", "B", 2023, 51),
        ("train", "A", 2021, 51),
        ("train", "A", 2022, 52),
        ("train", "A", 2023, 51),
        ("train", "B", 2021, 51),
        ("train", "C", 2022, 52),
    ]


@pytest.mark.parametrize(
    "as_of, index",
    [
        ("2023-07-12T12:00", 3),
        ("2023-06-19T00:00", 0),
        ("2023-06-18T23:59:59.999999", None),
        ("2024-07-01", None),
    ],
)
def test_snapshot_selects_last_completed_week_of_current_season(panel, as_of, index):
    snapshot_df = cohorts.snapshot(
        panel.filter(cohorts.is_current_subscriber()), parse_datetime(as_of)
    )
    assert collect_sorted(snapshot_df, IDENTITY, INDEX) == (
        [] if index is None else [("A", index), ("B", index)]
    )


def test_holdout_fit_raises_insufficient_history_with_four_seasons(panel):
    holdout = Holdout(panel.filter(cohorts.is_training_row()), TENANT)
    assert (holdout.test_season, holdout.n_fit, holdout.n_test) == (2021, 0, 102)
    with pytest.raises(InsufficientHistoryError, match="before 2021"):
        holdout.fit()


def test_recode_categories_maps_musicals_to_broadway(extracts):
    rollup_df = FeaturePlan(extracts, Settings(recode_categories=True)).rollup
    assert collect_sorted(rollup_df.filter(f"{IDENTITY} = 'B'"), SEASON, "price") == [
        (2021, 80),
        (2022, 70),
        (2023, 120),
    ]


def test_true_lead_delta_enables_year_over_year_lead_time_change(extracts, plan):
    def collect_deltas(feature_plan):
        customer_df = feature_plan.season_rows.filter(f"{IDENTITY} = 'A'")
        return [
            delta
            for _, delta in collect_sorted(
                customer_df, SEASON, "purchase_days_yearly_delta"
            )
        ]

    assert collect_deltas(plan) == [0, 0, 0, 0]
    assert collect_deltas(FeaturePlan(extracts, Settings(true_lead_delta=True))) == [
        None,
        -9.5,
        6,
        211,
    ]


def test_single_season_product_line_has_one_year_bounds_and_empty_feature_sets(
    extracts,
):
    concert_plan = FeaturePlan(extracts, Settings(product_line="Concert"))
    assert collect_sorted(concert_plan.bounds, "next_season_start") == [
        (parse_datetime("2023-07-04T20:00"),)
    ]
    assert concert_plan.feature_sets().isEmpty()
