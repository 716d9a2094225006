"""The staging model, which all other models and all reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sales import sale_total
from tallyhouse.operators.incremental import get_latest_per_key
from tallyhouse.tables import STAGING, Table

# Maps raw column names to warehouse column names where they differ.
STAGED_NAMES = {
    "saleid": "sale_id",
    "date": "sale_date",
    "productid": "product_id",
    "productname": "product_name",
    "retailerid": "retailer_id",
    "retailername": "retailer_name",
}


def stage_sales(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Rename raw columns to their warehouse names and add the sale total, preserving values and `extra_columns`."""
    return (
        raw.withColumnsRenamed(STAGED_NAMES)
        .withColumn("total", sale_total())
        .select(*STAGING.columns, *extra_columns)
    )


def stage_latest(
    raw: DataFrame, version: str | None = "arrival_id", table: Table = STAGING
) -> DataFrame:
    """Stage the latest row per sale by `version`, returning that column and the columns of `table`.

    Pass None as `version` to skip the shuffle when the source already has one row per sale.
    """
    if version is None:
        return stage_sales(raw).select(*table.columns)
    return get_latest_per_key(
        stage_sales(raw, version).select(*table.columns, version),
        ["sale_id"],
        [version],
    )


def restore_raw_column_names(sales: DataFrame) -> DataFrame:
    """Rename staged sales columns back to their raw names."""
    return sales.withColumnsRenamed(
        {staged: raw for raw, staged in STAGED_NAMES.items()}
    )
