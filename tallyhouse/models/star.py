"""Build all seven star schema models for inspection without a warehouse."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.models.dimensions import (
    named_dimension,
    build_product_dimension,
    get_product_first_seen_dates,
    build_retailer_dimension,
)
from tallyhouse.models.facts import build_monthly_sales, build_sales_fact
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import (
    BRANDS,
    CATEGORIES,
    FACT,
    MONTHLY,
    PRODUCTS,
    RETAILERS,
    STAGING,
    Table,
)


def derive_product_dimensions(
    sales: DataFrame, load_date: date | None
) -> dict[Table, DataFrame]:
    """Build the brand, category and product dimensions from a single scan of the staged sales."""
    first_seen = materialize(get_product_first_seen_dates(sales))
    brands, categories = run_concurrently(
        sales.sparkSession,
        *(
            partial(named_dimension, first_seen, name, load_date)
            for name in ("brand", "category")
        ),
    )
    return {
        BRANDS: brands,
        CATEGORIES: categories,
        PRODUCTS: build_product_dimension(first_seen, brands, categories, load_date),
    }


def derive_models(sales: DataFrame, load_date: date | None) -> dict[Table, DataFrame]:
    """Build all seven models from staged sales. Only the dimensions are materialized; the other three stay lazy."""
    dimensions, retailers, fact = run_concurrently(
        sales.sparkSession,
        lambda: derive_product_dimensions(sales, load_date),
        lambda: materialize(build_retailer_dimension(sales)),
        lambda: build_sales_fact(sales),
    )
    products = materialize(dimensions[PRODUCTS])
    monthly = build_monthly_sales(fact, products, retailers)
    return {
        STAGING: sales,
        **dimensions,
        PRODUCTS: products,
        RETAILERS: retailers,
        FACT: fact,
        MONTHLY: monthly,
    }
