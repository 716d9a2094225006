"""Parse and clean text records into typed sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, when
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

from tallyhouse.functions.parsing import (
    null_if_empty,
    parse_date,
    parse_integer,
    parse_price,
)
from tallyhouse.functions.sales import DEFAULT_DATE, DEFAULT_NUMBER, DEFAULT_TEXT
from tallyhouse.tables import LONG, PRICE, RAW, SALE_FIELDS

# Default values for missing or unparseable fields. The sale id and the location have no default.
DEFAULTS = {
    "productid": DEFAULT_NUMBER,
    "productname": DEFAULT_TEXT,
    "brand": DEFAULT_TEXT,
    "category": DEFAULT_TEXT,
    "retailerid": DEFAULT_NUMBER,
    "retailername": DEFAULT_TEXT,
    "channel": DEFAULT_TEXT,
    "quantity": DEFAULT_NUMBER,
    "price": DEFAULT_NUMBER,
    "date": DEFAULT_DATE,
}
INTEGER_FIELDS = ("productid", "retailerid", "quantity")


class InvalidFilter(ValueError):
    """Raised when a load filter names an unknown field or its value cannot be parsed as that field's type."""


def parse_as(text: Column, dtype: DataType) -> Column:
    """Parse text as `dtype`, returning null if it is missing or unparseable."""
    if isinstance(dtype, IntegralType):
        return parse_integer(text, dtype)
    if isinstance(dtype, FractionalType):
        return parse_price(text, dtype)
    if isinstance(dtype, DateType):
        return parse_date(text)
    return null_if_empty(text)


def clean_records(
    records: DataFrame, int_type: DataType = LONG, price_type: DataType = PRICE
) -> DataFrame:
    """Parse the twelve sale fields and fill in their defaults. Nothing is trimmed, and other columns pass through.

    An unparseable sale id becomes null so that the key check rejects it. Pass `ByteType` and `FloatType` to
    reproduce tables that were loaded under the legacy 8-bit and 32-bit rules.
    """
    field_types = {
        **RAW.types,
        **dict.fromkeys(INTEGER_FIELDS, int_type),
        "price": price_type,
    }
    cleaned = {
        field: coalesce(
            parse_as(col(field), field_types[field]),
            lit(str(default)).cast(field_types[field]),
        )
        for field, default in DEFAULTS.items()
    }
    return records.withColumns({"saleid": parse_integer(col("saleid")), **cleaned})


def filter_equal(
    sales: DataFrame, column: str | None = None, value: str | None = None
) -> DataFrame:
    """Filter cleaned sales to rows where `column` equals `value`, parsed as that column's type.

    The column name is case-insensitive. Defaults match like any other value, so `Brand` = `Unknown` finds sales
    without a brand. No filter is applied if either argument is missing or empty.
    """
    if not column or not value:
        return sales
    field = column.lower()
    if field not in SALE_FIELDS:
        raise InvalidFilter(
            f"cannot filter on {column!r}; the fields are {', '.join(SALE_FIELDS)}"
        )
    parsed_value = parse_as(lit(value), sales.schema[field].dataType)
    if sales.sparkSession.sql("VALUES (1)").select(parsed_value.isNull()).first()[0]:
        raise InvalidFilter(f"cannot read {value!r} as a value of {column}")
    return sales.filter(col(field) == parsed_value)


def clean_and_filter(
    records: DataFrame, filters: DataFrame, join_key: str
) -> DataFrame:
    """Clean the records of several loads, and apply `filter_equal` with each load's own arguments.

    `filters` has one row per `join_key` value, with its `filter_column` and `filter_value`. Records with no match in
    `filters` are dropped, and a filter on an unknown field matches no rows.
    """

    def get_field_as_string(field: Column, values: dict[str, Column]) -> Column:
        return coalesce(
            *(
                when(field == name, value.cast("string"))
                for name, value in values.items()
            )
        )

    field = col("_field")
    value = col("filter_value")
    expected = get_field_as_string(
        field, {name: parse_as(value, dtype) for name, dtype in RAW.types.items()}
    )
    actual = get_field_as_string(field, {name: col(name) for name in SALE_FIELDS})
    normalized_filters = filters.withColumn(
        "_field", when(value != "", lower(null_if_empty(col("filter_column"))))
    )
    sales = clean_records(
        records.join(
            normalized_filters.select(join_key, field, expected.alias("_wanted")),
            join_key,
        )
    )
    return sales.filter(field.isNull() | (actual == col("_wanted"))).drop(
        "_field", "_wanted"
    )
