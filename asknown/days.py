"""Date argument parsing and default dates for the built-in jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

ONE_DAY = timedelta(days=1)

JANUARY_START = date(2023, 1, 1)
JANUARY_CLOSE = date(2023, 1, 31)
REPLAY_DAY = date(2023, 2, 5)
MARCH_CLOSE = date(2023, 3, 31)
BATCH_DAY = date(2023, 8, 10)
AUGUST_CLOSE = date(2023, 8, 31)
WITHDRAWN_DAY = date(2023, 9, 18)
SEPTEMBER_CLOSE = date(2023, 9, 30)
FIRST_RETAINED_DAY = date(2023, 10, 1)
NOVEMBER_CLOSE = date(2023, 11, 30)
YEAR_CLOSE = date(2023, 12, 31)


def as_day(value: date | str) -> date:
    """Coerce a date or ISO string to a date. Raise ValueError for anything else, including a datetime."""
    if isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(value, datetime) or not isinstance(value, date):
        raise ValueError(f"not a date: {value!r}")
    return value
