"""Helpers for building small test extracts. All names, IDs and malformed values are synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from encore.columns import VALIDITY_FLAGS
from encore.sources.schemas import SCHEMAS

TENANT = "HALL"
LOAD_TIMESTAMP = datetime(2024, 1, 1)


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_input_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow input table with a default tenant and load timestamp. Other omitted columns are null."""
    rows_with_defaults = [
        {"org_mnemonic": TENANT, "loaded_at": LOAD_TIMESTAMP, **row} for row in rows
    ]
    return pa.Table.from_pylist(
        rows_with_defaults, to_arrow_schema(SCHEMAS[table_name])
    )


def write_extracts(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write one Parquet file per input table and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_input_table(name, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


# First performance of each season, by tenant. Covers a start on a week boundary, a season with no full week,
# a skipped year, a single season, and tenant names that are problematic as directory names.
_EDGE_CASE_SEASONS = {
    "OPAL": "2020-06-03T19:30 2021-06-07 2022-12-29T20:00 2023-01-03T20:00 2024-06-01 2025-06-04 2026-06-01",
    "007": "2019-03-01T19:00 2020-02-29T23:59:59.999999 2022-03-13T02:30 2024-01-01 2025-12-31T12:00 2026-01-02",
    "a/b=c% *é}": "2023-10-01 2024-10-01 2025-10-08 2026-09-30",
    "": "2025-05-05T10:00",
}
_AMOUNTS = [None, math.nan, 0.0, -20.5, 12.25, 12.25, 47.5, 310.0]
_NOT_IN_CALENDAR = ("OPAL", 2021)
_NOT_SOLD = ("007", 2020)


class _EdgeCaseDataGenerator:
    """Generate rows from small value pools so that duplicate IDs, timestamps and entire rows are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.people = ["", " ", "Zoë", "😀", "\uffff", *(f"p{i}" for i in range(14))]
        self.accounts = ["", "a_b", *(f"c{i}" for i in range(16))]
        self.tables = {name: [] for name in SCHEMAS}

    def pick(self, values: Sequence, null_rate: float = 0.0):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def moment(self, base_time: datetime, null_rate: float = 0.05) -> datetime | None:
        """Sample a timestamp around ``base_time`` (often on a week boundary), a fixed time in a DST gap, or None."""
        monday = datetime.combine(
            base_time.date() - timedelta(days=base_time.weekday()), datetime.min.time()
        )
        week_start = monday + timedelta(
            weeks=self.pick([-30, -1, 0, 0, 1, 1, 2, 3, 18, 19, 51, 60])
        )
        offsets = [
            timedelta(0),
            timedelta(days=7, microseconds=-1),
            timedelta(days=3, hours=5),
        ]
        return self.pick(
            [
                base_time,
                datetime(2024, 3, 10, 2, 30),
                *(week_start + offset for offset in offsets * 3),
            ],
            null_rate,
        )

    def add(self, table_name: str, allow_duplicates: bool = True, **row) -> None:
        for _ in range(self.pick([1] * 8 + [2, 3]) if allow_duplicates else 1):
            loaded_at = self.pick(
                [
                    parse_datetime("2022-05-01"),
                    parse_datetime("2024-12-31T23:59:59"),
                    parse_datetime("2025-01-01"),
                    parse_datetime("2025-10-15"),
                ]
            )
            self.tables[table_name].append({"loaded_at": loaded_at, **row})

    def add_season(self, tenant: str, season_start: datetime) -> None:
        event_ids = [f"{season_start.year}{i}" for i in range(7)]
        for i, event_id in enumerate(event_ids):
            event_start = None if i == 6 else season_start + timedelta(hours=i)
            self.add(
                "performances",
                False,
                org_mnemonic=tenant,
                event_id=event_id,
                start_datetime=event_start,
            )
        for i in range(45):
            event_id = self.pick([*event_ids, *event_ids[:2] * 3, "0", "?"], 0.03)
            self.add_ticket(tenant, season_start, f"{season_start.year}_{i}", event_id)
        for _ in range(40):
            self.add_activity(tenant, season_start)
        for product_line in ("Broadway", "broadway", "Concert"):
            for month in (7, 8, 12):
                self.add_run(
                    tenant, product_line, datetime(season_start.year, month, 1)
                )

    def add_ticket(
        self, tenant: str, season_start: datetime, ticket_id: str, event_id: str | None
    ) -> None:
        ticket_id = self.pick([ticket_id] * 30 + [""], 0.03)
        account_id = self.pick(self.accounts, 0.05)
        ticket_key = {"org_mnemonic": tenant, "ticket_id": ticket_id}
        for _ in range(
            self.pick([0, 1, 1, 1, 2])
            if (tenant, season_start.year) != _NOT_SOLD
            else 0
        ):
            buyer_id = self.pick(self.people, 0.05)
            price = self.pick(_AMOUNTS)
            purchased_at = self.moment(season_start, 0.15)
            purchase = {
                "event_id": event_id,
                "external_link_id": buyer_id,
                "price": price,
                "transaction_datetime": purchased_at,
            }
            self.add("ticket_purchaser", **ticket_key, **purchase)
        for _ in range(self.pick([0, 2, 3, 4])):
            self.add(
                "ticket_history",
                **ticket_key,
                event_id=(
                    None
                    if (tenant, season_start.year) == _NOT_IN_CALENDAR
                    else event_id
                ),
                customer_id=self.pick([account_id] * 4 + [self.pick(self.accounts)]),
                price_code=self.pick(
                    ["Subscription"] * 5 + ["subscription", "Single"], 0.3
                ),
                status=self.pick(["SOLD", "SCANNED", "SCANNED", " SCANNED"], 0.05),
                transaction_datetime=self.moment(season_start),
            )
        for _ in range(self.pick([0, 0, 0, 1, 3])):
            self.add_feed_row(**ticket_key, event_id=event_id)

    def add_feed_row(self, **row) -> None:
        prices = [
            "12",
            " -3.50 ",
            "007",
            "",
            " ",
            "1.",
            ".5",
            "+1",
            "1e3",
            "NaN",
            "4,5",
            "١٢",
            "5\n",
            "\t5",
        ]
        timestamps = [
            "2024-02-29",
            "2024-02-29T23:59:59.123456",
            " 2024-03-10 02:30:00.5 ",
            "0001-01-01",
            "1582-10-10",
            "",
        ]
        invalid_timestamps = [
            "2023-02-29",
            "0000-01-01",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
        ]
        invalid_timestamps += ["2024-1-1", "2024-01-01\n"]
        self.add(
            "purchase_feed",
            False,
            **row,
            feed_id=self.random.getrandbits(62),
            external_link_id=self.pick(self.people, 0.1),
            price=self.pick(prices[:3] * 4 + prices, 0.1),
            transaction_datetime=self.pick(timestamps * 2 + invalid_timestamps, 0.1),
        )

    def add_activity(self, tenant: str, season_start: datetime) -> None:
        customer_key = {
            "org_mnemonic": tenant,
            "external_link_id": self.pick([*self.people, "stranger"], 0.05),
        }
        amounts = {
            name: self.pick(_AMOUNTS) for name in ("payment_amount", "pledge_amount")
        }
        self.add(
            "donor", **customer_key, **amounts, received_date=self.moment(season_start)
        )
        for _ in range(3):
            status = self.pick(
                ["SENT", "VIEWED", "RECEIVED", "READ", "LIKED", "viewed", ""], 0.1
            )
            touchpoint_type = self.pick(
                ["APPOINTMENT", "INBOUND_CALL", "VOICEMAIL", "inbound_call", ""], 0.2
            )
            record_id = self.pick(["", "1", "2"], 0.2)
            self.add(
                "mobile_comms",
                **customer_key,
                communication_id=record_id,
                status=status,
                datetime=self.moment(season_start),
            )
            note = {
                "note_id": record_id,
                "touchpoint_type": touchpoint_type,
                "note_text": self.pick(["", 'a "b"\nc'], 0.3),
            }
            self.add(
                "touchpoints",
                **customer_key,
                **note,
                create_datetime=self.moment(season_start),
            )

    def add_run(self, tenant: str, product_line: str, scoring_date: datetime) -> None:
        run_key = {
            "org_mnemonic": tenant,
            "product_line": product_line,
            "season": scoring_date.year,
            "scoring_date": scoring_date,
        }
        for person_id in self.random.sample(self.people, 12):
            scores = [
                math.nan,
                -1.0,
                1.5,
                0.0,
                0.3,
                0.5,
                0.5,
                0.7,
                0.9,
                1.0,
                self.random.random(),
            ]
            self.add(
                "score_log",
                **run_key,
                external_link_id=person_id,
                probability=self.pick(scores, 0.05),
            )

    def add_customer(self, **customer_key) -> None:
        self.add(
            "customer_profiles",
            False,
            **customer_key,
            **{
                name: self.pick([True, False], 0.2)
                for name in (*VALIDITY_FLAGS, "is_parent")
            },
            gender=self.pick(["F", "f", "M", "", "Unknown"], 0.2),
            marital_status=self.pick(
                ["Married", "Married ", "Séparé", "😀", "\uffff"], 0.2
            ),
            birth_date=self.pick([date(1900, 1, 1)], 0.5),
            distance_to_venue_miles=self.pick(_AMOUNTS),
            household_size=self.pick([1, 99], 0.2),
            household_income=self.pick(
                [math.nan, -1.0, 0.0, 24_999.99, 25_000.0, 199_999.99, 2e5, math.inf],
                0.1,
            ),
        )
        for name in self.random.sample(
            ["broadway_renewal_risk_score", "Broadway_renewal_risk_score", "parking"], 2
        ):
            value = self.pick([0.25, 7.0], 0.2)
            self.add(
                "profile_attributes",
                False,
                **customer_key,
                attr_name=name,
                attr_value=value,
                updated_at=parse_datetime("2030-01-01"),
            )

    def add_shared_tables(self) -> None:
        season_categories = [
            (0, "Broadway"),
            (1, "Broadway"),
            (1.7, "Broadway"),
            (1, "Concert"),
            (2, "Concert"),
            (3, "Musicals"),
        ]
        season_categories += [
            (3, "Chamber Music"),
            (3, "Visual Arts"),
            (3, "broadway"),
            (4, None),
            (6, "Broadway"),
        ]
        category_rows = [
            (10.0 * year + offset, category)
            for year in range(2019, 2027)
            for offset, category in season_categories
        ]
        category_rows += [
            (None, None),
            (math.nan, "Broadway"),
            (math.inf, ' "Gala", é '),
            (-0.5, ""),
            (2.0**63, "a\nb\\"),
        ]
        for event_id, category in category_rows:
            self.add(
                "event_categories",
                new_event_id=event_id,
                updated_event_category=category,
            )
        for _ in range(22):
            account_id = self.pick(self.accounts, 0.1)
            person_id = self.pick(self.people, 0.1)
            self.add("identity_map", customer_id=account_id, external_link_id=person_id)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, NaNs, duplicates, inconsistently formatted codes and boundary timestamps."""
    generator = _EdgeCaseDataGenerator(seed)
    generator.add_shared_tables()
    generator.add(
        "performances",
        False,
        org_mnemonic="OPAL",
        event_id="0",
        start_datetime=parse_datetime("2024-08-01T12:00"),
    )
    for _ in range(10):
        generator.add_activity("NO SHOWS", parse_datetime("2024-05-05"))
    for tenant, season_starts in _EDGE_CASE_SEASONS.items():
        for season_start in season_starts.split():
            generator.add_season(tenant, parse_datetime(season_start))
        for person_id in generator.random.sample(generator.people, 15):
            generator.add_customer(org_mnemonic=tenant, external_link_id=person_id)
    return generator.tables


def write_edge_case_extracts(output_dir: Path, seed: int) -> str:
    return write_extracts(output_dir, **generate_edge_case_tables(seed))
