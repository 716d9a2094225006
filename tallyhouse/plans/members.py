"""Update the dimension tables from newly staged sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.models import dimensions
from tallyhouse.operators.history import merge_scd2
from tallyhouse.operators.incremental import get_latest_per_key
from tallyhouse.sources.warehouse import Draft
from tallyhouse.tables import BRANDS, CATEGORIES, PRODUCTS, RETAILERS


def add_brands(draft: Draft, sales: DataFrame, load_date: date | None) -> None:
    """Append new brands, leaving existing rows and their keys unchanged."""
    draft.append(
        BRANDS,
        dimensions.get_new_named_members(sales, draft.read(BRANDS), "brand", load_date),
    )


def add_categories(draft: Draft, sales: DataFrame, load_date: date | None) -> None:
    """Append new categories, leaving existing rows and their keys unchanged."""
    draft.append(
        CATEGORIES,
        dimensions.get_new_named_members(
            sales, draft.read(CATEGORIES), "category", load_date
        ),
    )


def add_products(draft: Draft, sales: DataFrame, load_date: date | None) -> None:
    """Append new products. Add their brands and categories first, or those foreign keys will be null."""
    existing_products, brands, categories = (
        draft.read(table) for table in (PRODUCTS, BRANDS, CATEGORIES)
    )
    draft.append(
        PRODUCTS,
        dimensions.get_new_products(
            sales, existing_products, brands, categories, load_date
        ),
    )


def add_retailers(draft: Draft, sales: DataFrame) -> None:
    """Append new retailers. Existing retailers are not updated, even if their attributes have changed."""
    draft.append(RETAILERS, dimensions.get_new_retailers(sales, draft.read(RETAILERS)))


def merge_retailer_changes(
    draft: Draft,
    sales: DataFrame,
    change_date: date,
    version_column: str = "arrival_id",
) -> None:
    """Apply an SCD Type 2 merge in a single write, using the attributes from each retailer's latest sale."""
    attributes = dimensions.select_retailer_attributes(
        sales.filter(col("retailer_id").isNotNull()), "sale_date", version_column
    )
    incoming = get_latest_per_key(
        attributes, ["retailer_id"], ["sale_date", version_column]
    )
    merged = merge_scd2(
        draft.read(RETAILERS),
        incoming,
        "retailer_id",
        dimensions.RETAILER_ATTRIBUTES,
        change_date,
    )
    draft.replace(RETAILERS, merged)
