"""Data quality checks for the raw table and each model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import create_literal_df
from tallyhouse.functions.sales import CHANNELS, OFFLINE
from tallyhouse.operators.checks import (
    AllowedValues,
    Check,
    NotNull,
    Unique,
    count_failures,
    find_violations,
)
from tallyhouse.session import run_concurrently
from tallyhouse.tables import (
    BRANDS,
    CATEGORIES,
    FACT,
    LONG,
    MONTHLY,
    PRODUCTS,
    RAW,
    RETAILERS,
    STAGING,
    TEXT,
    Table,
)

REQUIRED_SALE_FIELDS = (
    "saleid",
    "productid",
    "productname",
    "quantity",
    "price",
    "date",
)

KNOWN_CHANNEL = AllowedValues("channel", CHANNELS, name="allowed_channels")
STORE_HAS_LOCATION = NotNull(
    "location", where=f"channel = '{OFFLINE}'", name="not_null_offline"
)


def _primary_key_checks(key: str, *required: str) -> tuple[Check, ...]:
    return (Unique(key), *(NotNull(column) for column in (key, *required)))


CHECKS: dict[Table, tuple[Check, ...]] = {
    RAW: _primary_key_checks(*REQUIRED_SALE_FIELDS),
    STAGING: _primary_key_checks("sale_id", "sale_date", "product_id", "product_name"),
    BRANDS: _primary_key_checks("brand_id", "brand_name"),
    CATEGORIES: _primary_key_checks("category_id", "category_name"),
    PRODUCTS: _primary_key_checks(
        "product_id", "product_name", "brand_id", "category_id"
    ),
    RETAILERS: (
        *_primary_key_checks("retailer_id", "retailer_name"),
        KNOWN_CHANNEL,
        STORE_HAS_LOCATION,
    ),
    FACT: _primary_key_checks(
        "sale_id", "sale_date", "product_id", "retailer_id", "price", "quantity"
    ),
    MONTHLY: (NotNull("year"), NotNull("month")),
}

CHECK_EVIDENCE = Table(
    "check_evidence",
    {
        "model": TEXT,
        "column_name": TEXT,
        "check_name": TEXT,
        "row_id": LONG,
        "member_name": TEXT,
        "brand_id": LONG,
        "category_id": LONG,
        "channel": TEXT,
        "location": TEXT,
    },
)

# For each table, maps the applicable `check_evidence` columns to their source columns.
_EVIDENCE_SOURCES = {
    RAW: {"row_id": "saleid"},
    STAGING: {"row_id": "sale_id"},
    FACT: {"row_id": "sale_id"},
    BRANDS: {"row_id": "brand_id", "member_name": "brand_name"},
    CATEGORIES: {"row_id": "category_id", "member_name": "category_name"},
    PRODUCTS: {
        "row_id": "product_id",
        "member_name": "product_name",
        "brand_id": "brand_id",
        "category_id": "category_id",
    },
    RETAILERS: {
        "row_id": "retailer_id",
        "member_name": "retailer_name",
        "channel": "channel",
        "location": "location",
    },
    MONTHLY: {},
}


def build_check_evidence(
    table: Table, df: DataFrame, failed_checks: Sequence[Check]
) -> DataFrame:
    """Return a table's violations of `failed_checks` in the `check_evidence` schema."""
    source_exprs = {
        "model": f"'{table.name}'",
        "column_name": "column_name",
        "check_name": "check_name",
    }
    source_exprs |= _EVIDENCE_SOURCES[table]
    column_types = CHECK_EVIDENCE.types.items()
    return find_violations(df, failed_checks).selectExpr(
        *(
            f"CAST({source_exprs.get(name, 'NULL')} AS {dtype.simpleString()}) AS {name}"
            for name, dtype in column_types
        )
    )


def check_label(table: Table, check: Check) -> str:
    """Return the qualified check name used in reports and options: `model.column.check`."""
    return f"{table.name}.{check.column}.{check.name}"


def run_suite(spark: SparkSession, tables: dict[Table, DataFrame]) -> DataFrame:
    """Run the tables' checks and return one row for each: `model`, `column_name`, `check_name`, `failures`, `passed`."""
    failure_counts = run_concurrently(
        spark,
        *(partial(count_failures, df, CHECKS[table]) for table, df in tables.items()),
    )
    results = [
        {
            "model": table.name,
            "column_name": check.column,
            "check_name": check.name,
            "failures": count,
        }
        for table, failures in zip(tables, failure_counts)
        for check, count in failures.items()
    ]
    schema = "struct<model:string,column_name:string,check_name:string,failures:bigint>"
    return create_literal_df(spark, results, schema).selectExpr(
        "*", "failures = 0 AS passed"
    )
