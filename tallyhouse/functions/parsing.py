"""Parse numbers and dates from strings. Each function returns null for invalid input.

Spark's casts accept whitespace, partial dates and trailing text, so values are validated against a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when
from pyspark.sql.types import ByteType, DataType, IntegerType, ShortType

from tallyhouse.tables import DATE, LONG, PRICE

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Treat magnitudes below this as zero: rounding a decimal such as 1e-99999999 to four places would take minutes.
_ZERO_THRESHOLD = 1e-50

_NARROW_INT_LIMITS = {ByteType(): 2**7, ShortType(): 2**15, IntegerType(): 2**31}


def parse_integer(text: Column, dtype: DataType = LONG) -> Column:
    """Parse an optional sign followed by ASCII digits as an integer within the range of `dtype`."""
    value = when(text.rlike(_INTEGER_PATTERN), text.try_cast(LONG))
    if dtype == LONG:
        return value
    # An overflowing cast throws and catches an exception per value, which is far slower than a range check.
    limit = _NARROW_INT_LIMITS[dtype]
    return when(value.between(-limit, limit - 1), value.try_cast(dtype))


def parse_price(text: Column, dtype: DataType = PRICE) -> Column:
    """Parse a decimal with an optional exponent, rounding half away from zero to the scale of `dtype`."""
    value = when(
        F.abs(text.try_cast("double")) < _ZERO_THRESHOLD, lit(0).cast(dtype)
    ).otherwise(text.try_cast(dtype))
    return when(text.rlike(_NUMBER_PATTERN), value)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format, for years 0001 to 9999."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast(DATE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)
