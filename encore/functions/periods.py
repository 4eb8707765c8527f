"""Calendar periods encoded as consecutive integers.

Period indices reduce bucketing, indexing and finding the periods within a date range to integer arithmetic,
so no job has to join a date dimension table.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.times import minus_one_microsecond


@dataclass(frozen=True)
class Frequency:
    """A period length in ``months`` if set, otherwise in ``days``, anchored ``offset`` days after the Unix epoch."""

    days: int = 0
    months: int = 0
    offset: int = 0

    def period_of(self, timestamp: Column) -> Column:
        """Return the index of the period that contains ``timestamp``."""
        date = timestamp.cast("date")
        if self.months:
            return F.floor((F.year(date) * 12 + F.month(date) - 1) / self.months).cast(
                "int"
            )
        return F.floor((F.unix_date(date) - self.offset) / self.days).cast("int")

    def first_period_from(self, timestamp: Column) -> Column:
        """Return the index of the first period that starts at or after ``timestamp``."""
        return self.period_of(minus_one_microsecond(timestamp)) + 1

    def start(self, period: Column) -> Column:
        """Return the start timestamp of a period."""
        if self.months:
            date = F.add_months(
                F.date_from_unix_date(F.lit(0)), period * self.months - 1970 * 12
            )
        else:
            date = F.date_from_unix_date(period * self.days + self.offset)
        return date.cast("timestamp_ntz")

    def end(self, period: Column) -> Column:
        """Return the inclusive end timestamp of a period (its last microsecond)."""
        return minus_one_microsecond(self.start(period + 1))


_WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
_DAYS_TO_FIRST_MONDAY = 4

WEEKLY = Frequency(days=7, offset=_DAYS_TO_FIRST_MONDAY)

# 'W-MON' is the week that ends on Monday; plain 'W' ends on Sunday.
FREQUENCIES = {
    "D": Frequency(days=1),
    "W": WEEKLY,
    **{
        f"W-{last_day}": Frequency(days=7, offset=(_DAYS_TO_FIRST_MONDAY + shift) % 7)
        for shift, last_day in enumerate(_WEEKDAYS, start=1)
    },
    "M": Frequency(months=1),
    "Q": Frequency(months=3),
    "Y": Frequency(months=12),
}


def get_frequency(code: str) -> Frequency:
    """Look up a frequency by code, raising ``ValueError`` if it is not in ``FREQUENCIES``."""
    if code not in FREQUENCIES:
        raise ValueError(
            f"unsupported frequency {code!r}; choose one of {', '.join(FREQUENCIES)}"
        )
    return FREQUENCIES[code]
