"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def utc_day_sql(column: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp column."""
    midnight_micros = (
        f"unix_micros({column}) - pmod(unix_micros({column}), {MICROS_PER_DAY})"
    )
    return f"date_from_unix_date(int(({midnight_micros}) div {MICROS_PER_DAY}))"


def month_sql(date_expression: str) -> str:
    """Return a SQL expression for the month of a date as a yyyymm integer."""
    return f"year({date_expression}) * 100 + month({date_expression})"


def month_number(day: date) -> int:
    """Return the month of a date as a yyyymm integer."""
    return day.year * 100 + day.month
