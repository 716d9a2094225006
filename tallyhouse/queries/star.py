"""Queries that build individual star schema models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import dimensions, facts
from tallyhouse.models.star import derive_product_dimensions
from tallyhouse.queries.inputs import (
    FULL_LOAD_DATE,
    read_staged_arrivals,
    read_staged_sales,
    write_and_read_table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.parquet_files import NO_SHUFFLE, choose_copy_layout
from tallyhouse.tables import (
    BRANDS,
    CATEGORIES,
    FACT,
    MONTHLY,
    PRODUCT_VERSIONS,
    PRODUCTS,
    RETAILERS,
    STAGING,
    STORED_BRANDS,
)


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the staging table: every raw sale with warehouse column names and its total."""
    staged = read_staged_sales(spark, data_dir)
    return write_and_read_table(STAGING, staged, choose_copy_layout(STAGING, staged))


def dim_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the brand dimension: distinct brands with sequential surrogate keys ordered by name."""
    return write_and_read_table(
        BRANDS,
        dimensions.named_dimension(
            read_staged_sales(spark, data_dir), "brand", FULL_LOAD_DATE
        ),
    )


def dim_brands_from_first_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the brand dimension, with each brand valid from its first sale date instead of the load date."""
    return write_and_read_table(
        BRANDS,
        dimensions.named_dimension(
            read_staged_sales(spark, data_dir), "brand", load_date=None
        ),
    )


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the category dimension: distinct categories with sequential surrogate keys ordered by name."""
    return write_and_read_table(
        CATEGORIES,
        dimensions.named_dimension(
            read_staged_sales(spark, data_dir), "category", FULL_LOAD_DATE
        ),
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the product dimension: one row per id and attribute set, with brand and category keys."""
    return write_and_read_table(
        PRODUCTS,
        derive_product_dimensions(read_staged_sales(spark, data_dir), FULL_LOAD_DATE)[
            PRODUCTS
        ],
    )


def dim_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the retailer dimension: one row per id and attribute set, with the string `None` as null."""
    return write_and_read_table(
        RETAILERS,
        dimensions.build_retailer_dimension(read_staged_sales(spark, data_dir)),
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table of raw sales and all arrivals, keeping every distinct version of a sale once."""
    staged = read_staged_sales(spark, data_dir).unionByName(
        read_staged_arrivals(spark, data_dir).drop("arrival_id")
    )
    fact, layout = run_concurrently(
        spark,
        lambda: facts.build_sales_fact(staged),
        lambda: choose_copy_layout(FACT, staged),
    )
    return write_and_read_table(FACT, fact, layout)


def monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly table: quantity and revenue by product name, retailer name and channel.

    The output has no surrogate keys, so none are generated for the product rows.
    """
    sales = read_staged_sales(spark, data_dir)
    products = dimensions.build_product_versions(sales)
    retailers = dimensions.build_retailer_dimension(sales)
    return write_and_read_table(
        MONTHLY,
        facts.build_monthly_sales(sales, products, retailers, grouped=True),
        NO_SHUFFLE,
    )


def dim_channel_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel-location dimension, with each pair valid from its first sale."""
    return dimensions.build_channel_location_dimension(
        read_staged_sales(spark, data_dir)
    )


def fact_product_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product version dimension and return each sale with its surrogate key, preventing join fan-out."""
    sales = read_staged_sales(spark, data_dir)
    versions = write_and_read_table(
        PRODUCT_VERSIONS, dimensions.build_keyed_product_versions(sales)
    )
    return dimensions.with_product_key(sales, versions).select(
        "sale_id", "product_id", "product_key"
    )


def brand_key_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand's stored key to the key a full refresh would assign, so foreign keys can be updated."""
    rebuilt = dimensions.named_dimension(
        read_staged_sales(spark, data_dir), "brand", FULL_LOAD_DATE
    )
    return dimensions.remap_keys(
        read_table(spark, data_dir, STORED_BRANDS), rebuilt, "brand"
    )
