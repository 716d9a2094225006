"""Data quality checks that return their violations, and audits of loads and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.analytics import changes, prices, quality
from tallyhouse.functions.sales import null_if_placeholder
from tallyhouse.models.dimensions import (
    build_product_versions,
    build_retailer_dimension,
)
from tallyhouse.models.suite import KNOWN_CHANNEL, REQUIRED_SALE_FIELDS
from tallyhouse.operators.checks import Unique, find_missing_values
from tallyhouse.operators.joins import union_all
from tallyhouse.queries.inputs import union_by_dimension, read_staged_sales
from tallyhouse.sources.datasets import read_table
from tallyhouse.tables import ARRIVALS, RAW, STORED_PRODUCTS, STORED_RETAILERS

_KEY_COLUMNS = {
    ARRIVALS: "saleid",
    STORED_PRODUCTS: "product_id",
    STORED_RETAILERS: "retailer_id",
}
_DIMENSION_ATTRIBUTES = {
    "product": ("productname", "brand", "category"),
    "retailer": ("retailername", "channel", "location"),
}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the arrivals and in the stored product and retailer dimensions."""
    return union_all(
        Unique(key)
        .violations(read_table(spark, data_dir, table))
        .select(
            lit(table.name).alias("table_name"),
            col(key).alias("key_value"),
            "occurrences",
        )
        for table, key in _KEY_COLUMNS.items()
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each null required field in each arrival."""
    violations = find_missing_values(
        read_table(spark, data_dir, ARRIVALS),
        REQUIRED_SALE_FIELDS,
        ["arrival_id", "saleid"],
    )
    return violations.select(
        "arrival_id", "column_name", col("saleid").alias("sale_id")
    )


def check_offline_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offline stores with a missing location, and count the affected sales."""
    return quality.find_stores_without_location(read_staged_sales(spark, data_dir))


def check_allowed_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels in the retailer dimension that are neither `Online` nor `Offline`."""
    violations = KNOWN_CHANNEL.violations(
        build_retailer_dimension(read_staged_sales(spark, data_dir))
    )
    return violations.withColumnRenamed("occurrences", "dimension_rows")


def check_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the sales with no match in the stored dimensions, and the revenue missing from reports."""
    sales = read_staged_sales(spark, data_dir)
    return union_by_dimension(
        product=quality.find_orphan_sales(
            sales, read_table(spark, data_dir, STORED_PRODUCTS), "product_id"
        ),
        retailer=quality.find_orphan_sales(
            sales, read_table(spark, data_dir, STORED_RETAILERS), "retailer_id"
        ),
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and retailer ids with conflicting attribute values, and the value each conflict resolves to."""
    raw_sales = read_table(spark, data_dir, RAW)
    normalized_sales = raw_sales.withColumns(
        {name: null_if_placeholder(name) for name in ("channel", "location")}
    )
    return union_by_dimension(
        product=quality.find_attribute_conflicts(
            normalized_sales, "productid", _DIMENSION_ATTRIBUTES["product"]
        ),
        retailer=quality.find_attribute_conflicts(
            normalized_sales, "retailerid", _DIMENSION_ATTRIBUTES["retailer"]
        ),
    )


def monthly_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's revenue between the fact and monthly tables, breaking differences down by cause."""
    sales = read_staged_sales(spark, data_dir)
    return quality.reconcile_revenue(
        sales, build_product_versions(sales), build_retailer_dimension(sales)
    )


def retailer_reporting_gaps(
    spark: SparkSession, data_dir: str, min_days: int = 14
) -> DataFrame:
    """Find long periods in which a retailer reported no sales, which may indicate missed loads."""
    return quality.find_reporting_gaps(read_staged_sales(spark, data_dir), min_days)


def daily_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's sales count with its weekday baseline to detect missed and duplicate loads."""
    return quality.compute_daily_volumes(read_staged_sales(spark, data_dir))


def look_alike_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate sales that differ only by id, with the potentially double-counted revenue."""
    return quality.find_suspected_duplicate_sales(read_staged_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Find sales priced far from their product's median, for example because of a misplaced decimal point."""
    return prices.find_price_outliers(read_staged_sales(spark, data_dir), factor)


def repair_defaulted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with a missing price, imputing the last known price of their product."""
    return prices.impute_missing_prices(read_staged_sales(spark, data_dir))


def sales_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the upsert audit trail: the fields each arrival changes in its sale, and the revenue impact."""
    return changes.build_change_log(
        read_table(spark, data_dir, ARRIVALS), read_table(spark, data_dir, RAW)
    )


def incremental_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per month, the sales that loading by high-water mark misses or leaves stale."""
    return changes.measure_high_water_mark_drift(
        read_table(spark, data_dir, ARRIVALS), read_table(spark, data_dir, RAW)
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between sale and arrival, to help size the lookback window of incremental runs."""
    return changes.compute_arrival_lags(read_table(spark, data_dir, ARRIVALS))
