"""Test column expressions against plain Python and pandas."""

import math
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.functions.codes import broad_category, income_band, is_one_of
from encore.functions.periods import FREQUENCIES, get_frequency
from encore.functions.text import event_id_text, concat_key, parse_price, parse_time
from encore.functions.times import plus_days, timestamp_literal, elapsed_days
from encore.functions.values import deterministic_uniform
from tests.compare import new_session
from tests.venues import parse_datetime


@pytest.fixture(scope="module")
def new_york(spark):
    return new_session(spark, {"spark.sql.session.timeZone": "America/New_York"})


def apply_column_function(spark, column_fn, dtype, values):
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@pytest.mark.parametrize("code", FREQUENCIES)
def test_period_bounds_match_pandas(new_york, code):
    frequency = FREQUENCIES[code]
    midnights = [
        parse_datetime(start_date) + timedelta(days=day)
        for start_date in ("1969-12-25", "2024-02-26")
        for day in range(15)
    ]
    timestamps = [
        *midnights,
        *(midnight - timedelta(microseconds=1) for midnight in midnights),
        parse_datetime("2024-03-10T02:30"),
    ]

    def get_period_bounds(ts):
        period = frequency.period_of(ts)
        first_full_period = frequency.first_period_from(ts)
        return F.array(
            frequency.start(period),
            frequency.end(period),
            frequency.start(first_full_period),
        )

    for ts, (start, end, first_full_start) in zip(
        timestamps,
        apply_column_function(new_york, get_period_bounds, "timestamp_ntz", timestamps),
    ):
        period = pd.Period(ts, code)
        assert (start, end) == (period.start_time, period.end_time.floor("us"))
        assert first_full_start == (ts if ts == start else (period + 1).start_time)


@pytest.mark.parametrize("code", ["2W", "w", "H", "W-", ""])
def test_unsupported_frequencies_are_rejected(code):
    with pytest.raises(ValueError, match="unsupported frequency"):
        get_frequency(code)


def test_elapsed_days_rounds_down_across_dst_transitions(new_york):
    event_time = parse_datetime("2024-03-11T02:30")
    offsets = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-25, -24, -1, 0, 23, 24, 48)
        for micros in (-1, 0, 1)
    ]
    purchase_times = [event_time - offset for offset in offsets]
    actual = apply_column_function(
        new_york,
        lambda purchase_time: elapsed_days(
            purchase_time, timestamp_literal(event_time)
        ),
        "timestamp_ntz",
        purchase_times,
    )
    assert actual == [offset.days for offset in offsets]


def test_plus_days_preserves_fractional_days(new_york):
    actual = apply_column_function(
        new_york,
        lambda days: plus_days(timestamp_literal(parse_datetime("2024-06-03")), days),
        "double",
        [1096 / 3],
    )
    assert actual == [parse_datetime("2025-06-03T08:00")]


# The malformed prices and timestamps below are synthetic.
@pytest.mark.parametrize(
    "function, kind, expected",
    [
        (
            income_band,
            "double",
            {None: "Unknown", math.nan: "Unknown", -1.0: "Unknown", 0.0: "0-25k"},
        ),
        (
            income_band,
            "double",
            {
                24_999.99: "0-25k",
                25_000.0: "25-50k",
                199_999.99: "175-200k",
                math.inf: "200k+",
            },
        ),
        (
            event_id_text,
            "double",
            {
                101.0: "101",
                101.7: "101",
                -0.5: "0",
                None: "0",
                math.nan: "0",
                1e15: str(10**15),
            },
        ),
        (
            event_id_text,
            "double",
            {math.inf: None, 2.0**63: None, -(2.0**63): str(-(2**63))},
        ),
        (
            broad_category,
            "string",
            {
                "Movies": "Broadway",
                "Uncategorized": "Concert",
                "movies": "movies",
                None: None,
            },
        ),
        (
            parse_price,
            "string",
            {
                "-3.50": -3.5,
                "007": 7.0,
                "1e3": None,
                "1.": None,
                "NaN": None,
                "5\n": None,
            },
        ),
        (parse_time, "string", {"2024-02-29": parse_datetime("2024-02-29")}),
        (
            parse_time,
            "string",
            {"2024-01-02T03:04:05.6": parse_datetime("2024-01-02T03:04:05.600")},
        ),
        (parse_time, "string", dict.fromkeys(["2023-02-29", "0000-01-01", "2024"])),
        (parse_time, "string", dict.fromkeys(["2024-01-01 24:00:00", "2024-01-01Z"])),
        (
            lambda value: ~is_one_of(value, ["a"]),
            "string",
            {"a": False, "ab": True, None: True},
        ),
        (
            lambda value: concat_key(value, F.lit("c")),
            "string",
            {"t": "t_c", None: None},
        ),
    ],
)
def test_scalar_function_edge_cases(spark, function, kind, expected):
    assert apply_column_function(spark, function, kind, expected) == list(
        expected.values()
    )


def test_deterministic_samples_are_uniform_and_uncorrelated(spark):
    salt_seed_pairs = [("validation", 0), ("validation", 1), ("fold", 0)]
    samples_pdf = (
        spark.range(20_000)
        .select(*(deterministic_uniform(["id"], *pair) for pair in salt_seed_pairs))
        .toPandas()
    )
    assert samples_pdf.min().min() >= 0 and samples_pdf.max().max() < 1
    assert (samples_pdf < 0.1).mean().tolist() == pytest.approx([0.1] * 3, abs=0.01)
    assert samples_pdf.corr().iloc[0, 1:].tolist() == pytest.approx([0, 0], abs=0.03)
