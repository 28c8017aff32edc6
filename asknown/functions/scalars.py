"""Money, date and label expressions. All are independent of the session time zone and ANSI mode."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def round_to_cents(value: str) -> str:
    """Round a double to cents, half away from zero. Evaluates to null on NaN or overflow."""
    return f"try_cast({value} AS {MONEY})"


def coalesce_zero(amount: str, money_type: str = MONEY) -> str:
    """Replace a null amount with 0 and cast to `money_type`."""
    return f"CAST(coalesce({amount}, 0) AS {money_type})"


def total(amount: str, where: str = "true") -> str:
    """Compute the exact sum of an amount over the rows matching `where`, or 0 if none match."""
    return coalesce_zero(f"sum(IF({where}, {amount}, NULL))", MONEY_TOTAL)


def utc_date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def truncate_to_month(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def year_month(day: str) -> str:
    """Convert a date to an integer in yyyymm format."""
    return f"CAST(year({day}) * 100 + month({day}) AS bigint)"


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_one_of(text: str, values: Iterable[str]) -> str:
    """Check whether a string exactly matches one of `values`. Null input evaluates to false rather than null."""
    literals = ", ".join(map(text_literal, values))
    return f"coalesce({text} IN ({literals}), false)" if literals else "false"


def fields_differ(left: str, right: str, fields: Iterable[str]) -> str:
    """Check whether two structs differ in any of `fields` (null-safe). A null struct has all-null fields."""
    return (
        "NOT ("
        + " AND ".join(f"{left}.{field} <=> {right}.{field}" for field in fields)
        + ")"
    )


def labels_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, preserving their order.

    Uses `array_remove` because, unlike the higher-order array functions, it supports codegen.
    """
    label_exprs = ", ".join(
        f"IF({condition}, '{label}', '')" for label, condition in conditions.items()
    )
    return f"array_remove(array({label_exprs}), '')"
