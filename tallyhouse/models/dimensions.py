"""Build the star schema's dimension tables from staged sales.

A dimension's `start_date` is the load date passed by the caller, so reruns produce the same rows. If the load date
is None, the member's earliest known sale date is used instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.sales import date_literal, is_known_date, null_if_placeholder
from tallyhouse.operators.incremental import get_new_members
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordering import nulls_last, with_row_number
from tallyhouse.tables import PRODUCTS, RETAILERS

PRODUCT_ATTRIBUTES = ("product_name", "brand", "category")
RETAILER_ATTRIBUTES = ("retailer_name", "channel", "location")


def get_product_first_seen_dates(sales: DataFrame) -> DataFrame:
    """Return the earliest known `sale_date`, if any, for each combination of product id and attributes.

    The brand, category and product dimensions need nothing else from sales, so this can replace their sales input.
    """
    return sales.groupBy("product_id", *PRODUCT_ATTRIBUTES).agg(
        _first_known_sale_date().alias("sale_date")
    )


def named_dimension(
    sales: DataFrame, attribute: str, load_date: date | None
) -> DataFrame:
    """Build the `brand` or `category` dimension: distinct values, including null, keyed from 1 in name order."""
    return _assign_surrogate_keys(
        _build_dimension_members(sales, [attribute], load_date), attribute, first=1
    )


def get_new_named_members(
    sales: DataFrame, existing_dim: DataFrame, attribute: str, load_date: date | None
) -> DataFrame:
    """Return rows for names missing from an existing `named_dimension`, with keys continuing after its maximum id."""
    existing_names = existing_dim.select(col(f"{attribute}_name").alias(attribute))
    new_members = get_new_members(
        _build_dimension_members(sales, [attribute], load_date),
        existing_names,
        attribute,
    )
    max_id = existing_dim.agg(F.max(f"{attribute}_id")).first()[0]
    return _assign_surrogate_keys(
        new_members, attribute, first=1 if max_id is None else max_id + 1
    )


def build_product_dimension(
    sales: DataFrame, brands: DataFrame, categories: DataFrame, load_date: date | None
) -> DataFrame:
    """Build one row per combination of product id and attributes, with brand and category foreign keys."""
    return (
        _build_dimension_members(sales, ["product_id", *PRODUCT_ATTRIBUTES], load_date)
        .withColumnsRenamed({"brand": "brand_name", "category": "category_name"})
        .join(brands.select("brand_name", "brand_id"), "brand_name", "left")
        .join(
            categories.select("category_name", "category_id"), "category_name", "left"
        )
        .select(*PRODUCTS.columns)
    )


def get_new_products(
    sales: DataFrame,
    existing_dim: DataFrame,
    brands: DataFrame,
    categories: DataFrame,
    load_date: date | None,
) -> DataFrame:
    """Return the rows to insert into the product dimension. Duplicate brand or category names use their lowest key."""
    brands = brands.groupBy("brand_name").agg(F.min("brand_id").alias("brand_id"))
    categories = categories.groupBy("category_name").agg(
        F.min("category_id").alias("category_id")
    )
    return get_new_members(
        build_product_dimension(sales, brands, categories, load_date),
        existing_dim,
        "product_id",
    )


def build_retailer_dimension(sales: DataFrame) -> DataFrame:
    """Build one row per combination of retailer id and attributes, with placeholder values replaced by null."""
    return _mark_as_current(select_retailer_attributes(sales).distinct()).select(
        *RETAILERS.columns
    )


def get_new_retailers(sales: DataFrame, existing_dim: DataFrame) -> DataFrame:
    """Return the rows to insert into the retailer dimension."""
    return get_new_members(build_retailer_dimension(sales), existing_dim, "retailer_id")


def select_retailer_attributes(sales: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each sale's retailer attributes, normalized to match the retailer dimension."""
    return sales.select(
        "retailer_id",
        "retailer_name",
        null_if_placeholder("channel"),
        null_if_placeholder("location"),
        *extra_columns,
    )


def build_channel_location_dimension(sales: DataFrame) -> DataFrame:
    """Build one row per channel and location pair, keyed from 1 and valid from its earliest known sale date."""
    key_columns = ["channel", "location"]
    members = _build_dimension_members(
        select_retailer_attributes(sales, "sale_date"), key_columns, load_date=None
    )
    return with_row_number(
        members, nulls_last(*key_columns), "channel_location_id"
    ).select("channel_location_id", *members.columns)


def build_product_versions(sales: DataFrame) -> DataFrame:
    """Return the distinct combinations of product id and attributes: the dimension rows without surrogate keys."""
    return sales.select("product_id", *PRODUCT_ATTRIBUTES).distinct()


def build_keyed_product_versions(sales: DataFrame) -> DataFrame:
    """Return product versions with a sequential `product_key`, which unlike `product_id` is unique per row."""
    versions = build_product_versions(sales)
    return with_row_number(versions, nulls_last(*versions.columns), "product_key")


def with_product_key(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Add each sale's `product_key` by joining to the output of `build_keyed_product_versions`."""
    return null_safe_join(sales, versions, ["product_id", *PRODUCT_ATTRIBUTES], "left")


def remap_keys(
    existing_dim: DataFrame, rebuilt_dim: DataFrame, attribute: str
) -> DataFrame:
    """Map the old key to the new key for each name, including null, so foreign keys can be updated after a rebuild.

    `status` is `added`, `dropped`, `kept` or `renumbered`.
    """
    name_col = f"{attribute}_name"
    key_col = f"{attribute}_id"
    old_key = f"old_{attribute}_id"
    new_key = f"new_{attribute}_id"
    status = (
        when(col(old_key).isNull(), "added")
        .when(col(new_key).isNull(), "dropped")
        .when(col(old_key) == col(new_key), "kept")
        .otherwise("renumbered")
    )
    return (
        existing_dim.select(name_col, col(key_col).alias(old_key))
        .unionByName(
            rebuilt_dim.select(name_col, col(key_col).alias(new_key)),
            allowMissingColumns=True,
        )
        .groupBy(name_col)
        .agg(F.min(old_key).alias(old_key), F.min(new_key).alias(new_key))
        .withColumn("status", status)
    )


def _first_known_sale_date() -> Column:
    return F.min(when(is_known_date(), col("sale_date")))


def _build_dimension_members(
    sales: DataFrame, columns: list[Column | str], load_date: date | None
) -> DataFrame:
    if load_date is None:
        members = sales.groupBy(*columns).agg(
            _first_known_sale_date().alias("start_date")
        )
    else:
        members = (
            sales.select(*columns)
            .distinct()
            .withColumn("start_date", date_literal(load_date))
        )
    return _mark_as_current(members)


def _mark_as_current(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {"end_date": lit(None).cast("date"), "is_current": lit(True)}
    )


def _assign_surrogate_keys(members: DataFrame, attribute: str, first: int) -> DataFrame:
    keyed_members = with_row_number(
        members, nulls_last(attribute), f"{attribute}_id", first
    )
    return keyed_members.select(f"{attribute}_id", *members.columns).withColumnRenamed(
        attribute, f"{attribute}_name"
    )
