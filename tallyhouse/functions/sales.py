"""Sales business rules: default values, the missing-value placeholder and predicates shared across reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, month, when, year

from tallyhouse.tables import MONEY

# Defaults that replace missing or unparseable values during cleaning.
DEFAULT_TEXT = "Unknown"
DEFAULT_NUMBER = 0
DEFAULT_DATE = date(1970, 1, 1)

# The placeholder that retailers send for a missing channel or location, and the valid channels.
PLACEHOLDER = "None"
ONLINE, OFFLINE = "Online", "Offline"
CHANNELS = (ONLINE, OFFLINE)


def sale_total() -> Column:
    """Return the exact product of price and quantity, or null if either is null."""
    return (col("price") * col("quantity")).cast(MONEY)


def earns_revenue() -> Column:
    """Check whether a sale counts toward reported revenue. Excludes returns, defaulted amounts and nulls."""
    return (col("price") > 0) & (col("quantity") > 0)


def is_known_id(id_column: str) -> Column:
    """Check that a product or retailer ID is neither null nor the default."""
    return col(id_column) != DEFAULT_NUMBER


def is_known_date(date_column: str = "sale_date") -> Column:
    """Check that a date is neither null nor the default."""
    return col(date_column) != date_literal(DEFAULT_DATE)


def null_if_placeholder(column: str) -> Column:
    """Replace exact matches of `PLACEHOLDER` with null, preserving the column name."""
    return when(col(column) != PLACEHOLDER, col(column)).alias(column)


def year_and_month(date_column: str = "sale_date") -> list[Column]:
    """Extract `year` and `month` columns from a date column."""
    return [year(date_column).alias("year"), month(date_column).alias("month")]


def date_literal(value: date) -> Column:
    """Return a date literal that is independent of time zone and calendar settings."""
    return lit(value.isoformat()).cast("date")
