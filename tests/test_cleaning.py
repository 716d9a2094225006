"""Tests for strict parsing of strings into typed values, with defaults for missing or invalid input."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.types import ByteType
from tallyhouse.functions.sales import DEFAULT_DATE
from tallyhouse.operators.cleaning import clean_records, filter_equal
from tallyhouse.queries.records import clean_sales_float_prices
from tallyhouse.tables import FEED, RECORDS
from tests.support import columns, make_df, record, values

# Synthetic, deliberately corrupted inputs mapped to their expected cleaned values.
INTEGER_CASES = {
    "+4": 4,
    "007": 7,
    "-0": 0,
    "0" * 40 + "5": 5,
    "-9223372036854775808": -(2**63),
    **dict.fromkeys(
        [
            None,
            "",
            "2.5",
            "2.0",
            "2e1",
            " 2",
            "2 ",
            "2\n",
            "2L",
            "+",
            "--2",
            "٣",
            str(2**63),
        ],
        0,
    ),
}
PRICE_CASES = {
    ".75": "0.75",
    "14.": "14",
    "14.e1": "140",
    "+1.25E+2": "125",
    "2.00005": "2.0001",
    "-2.00005": "-2.0001",
    "0.00004999999999999999999999999999999999999999": "0",
    "0" * 50 + "1." + "0" * 50: "1",
    "1" + "0" * 60 + "e-60": "1",
    "99999999999999.99994": "99999999999999.9999",
    **dict.fromkeys(
        [None, "", ".", "e5", "1e", "NaN", "inf", "12,50", " 8", "1d", "0x10"], "0"
    ),
    **dict.fromkeys(
        ["99999999999999.99995", "1e30", "1e999999999", "1e99999999999"], "0"
    ),
    **dict.fromkeys(["1e-999999999", "0e999999999"], "0"),
}
DATE_CASES = {
    "2024-02-29": date(2024, 2, 29),
    "0001-01-01": date.min,
    "1582-10-10": date(1582, 10, 10),
    "9999-12-31": date.max,
    **dict.fromkeys(
        [
            None,
            "",
            "2023-02-29",
            "2024-1-3",
            "2024-01-02T00",
            "0000-01-01",
            "2024-01-02\n",
        ],
        DEFAULT_DATE,
    ),
}
TEXT_CASES = {None: "Unknown", "": "Unknown", " ": " ", "None": "None", "é ": "é "}


def clean_field_values(spark, field: str, raw_values, **type_overrides) -> list:
    records_df = make_df(
        spark,
        RECORDS,
        [
            record(saleid, **{field: raw_value})
            for saleid, raw_value in enumerate(raw_values)
        ],
    )
    return [
        value
        for _, value in values(
            clean_records(records_df, **type_overrides), "saleid", field
        )
    ]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("field", "cases"),
    [
        ("quantity", INTEGER_CASES),
        ("price", {text: Decimal(price) for text, price in PRICE_CASES.items()}),
        ("date", DATE_CASES),
        ("brand", TEXT_CASES),
        ("location", {text: text for text in TEXT_CASES}),
    ],
)
def test_applies_parsing_rule_for_each_field(spark, configure, ansi, field, cases):
    configure({"spark.sql.ansi.enabled": ansi})
    assert dict(zip(cases, clean_field_values(spark, field, cases))) == cases


def test_narrow_integer_overflow_defaults_to_zero_instead_of_wrapping(spark):
    raw_values = ["127", "128", "-128", "-129", "300"]
    assert clean_field_values(spark, "productid", raw_values, int_type=ByteType()) == [
        127,
        0,
        -128,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("column", "value", "kept"),
    [
        ("Date", "2024-02-24", [1, 3]),
        ("Date", "1970-01-01", [2]),
        ("BRAND", "Unknown", [3]),
        ("Price", "9.990", [1, 2, 3]),
        ("Date", "", [1, 2, 3]),
        (None, "7", [1, 2, 3]),
    ],
)
def test_filter_matches_cleaned_values(spark, column, value, kept):
    sales_df = clean_records(
        make_df(
            spark, RECORDS, [record(1), record(2, date="soon"), record(3, brand="")]
        )
    )
    assert values(filter_equal(sales_df, column, value), "saleid") == kept


@pytest.mark.parametrize(
    ("column", "value"),
    [("Colour", "red"), ("Quantity", "two"), ("Date", "24/02/2024")],
)
def test_filter_raises_on_unknown_column_or_unparseable_value(spark, column, value):
    with pytest.raises(ValueError, match=column):
        filter_equal(clean_records(make_df(spark, RECORDS, [])), column, value)
