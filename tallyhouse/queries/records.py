"""Queries that read, profile and clean raw text records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import profiling
from tallyhouse.operators.cleaning import INTEGER_FIELDS, clean_records, filter_equal
from tallyhouse.queries.inputs import create_export_folder, write_and_read_table
from tallyhouse.sources.csv_files import REJECTS, read_sales_csv, records_of, rejects_of
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.line_archive import with_archived_names
from tallyhouse.tables import EXPORT_LINES, FEED


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export's records as string columns, with their source file name."""
    records = records_of(read_sales_csv(spark, create_export_folder(spark, data_dir)))
    return with_archived_names(records, read_table(spark, data_dir, EXPORT_LINES))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of export lines that cannot be loaded, each with its rejection reason."""
    rejects = write_and_read_table(
        REJECTS,
        rejects_of(read_sales_csv(spark, create_export_folder(spark, data_dir))),
    )
    return with_archived_names(rejects, read_table(spark, data_dir, EXPORT_LINES))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, rows with nulls and duplicate ids, per delivery and for the whole feed."""
    return profiling.profile_with_overall(
        read_table(spark, data_dir, FEED), "delivery_id"
    )


def feed_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records that contain nulls, before cleaning fills in defaults."""
    return profiling.records_with_nulls(read_table(spark, data_dir, FEED))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed to typed sales, replacing missing and unparseable values with defaults."""
    return clean_records(read_table(spark, data_dir, FEED))


def undated_feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales that have the default date, which no daily load will pick up."""
    return filter_equal(
        clean_records(read_table(spark, data_dir, FEED)), "Date", "1970-01-01"
    )


def clean_sales_narrow_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the legacy 8-bit integer cast to ids and quantity, and flag rows where it loses data."""
    downcast_sales = profiling.narrow_integer_losses(read_table(spark, data_dir, FEED))
    return downcast_sales.select(
        "delivery_id", "line_no", *INTEGER_FIELDS, "value_lost"
    )


def clean_sales_float_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each price with its value under the legacy 32-bit float cast."""
    prices = profiling.float_price_losses(read_table(spark, data_dir, FEED))
    return prices.select(
        "delivery_id", "line_no", "price", "float_price", "price_error"
    )


def cleaning_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning replaces with a default, per delivery and field."""
    return profiling.audit_defaults(read_table(spark, data_dir, FEED), "delivery_id")
