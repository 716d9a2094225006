"""Price analytics on staged sales: outlier detection, imputation and price elasticity."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    log,
    max_by,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from tallyhouse.functions.sales import earns_revenue, is_known_date, is_known_id
from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.ordering import with_grouped_running_total
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import MONEY


def compute_median_prices(sales: DataFrame) -> DataFrame:
    """Compute each product's exact lower median price from counts per price, without collecting prices in a list."""
    counts = sales.groupBy("product_id", "price").agg(count("*").alias("sales"))
    ranked = with_grouped_running_total(
        counts,
        ["product_id"],
        ["price"],
        col("sales"),
        "through",
        group_total="all_sales",
    )
    median_rank = expr("(all_sales + 1) div 2")
    is_median = (col("through") - col("sales") < median_rank) & (
        median_rank <= col("through")
    )
    return ranked.filter(is_median).select(
        "product_id", col("price").alias("median_price")
    )


def find_price_outliers(sales: DataFrame, factor: int | Decimal = 10) -> DataFrame:
    """Return sales priced above or below their product's median by a factor of at least `factor`."""
    price = col("price")
    median = col("median_price")
    priced_sales = sales.filter((price > 0) & is_known_id("product_id")).select(
        "sale_id", "product_id", "price"
    )
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        priced_sales.join(
            materialize(compute_median_prices(priced_sales)), "product_id"
        )
        .select(*priced_sales.columns, median, direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def impute_missing_prices(sales: DataFrame) -> DataFrame:
    """Impute null or zero prices from the product's latest positive price as of the sale date, and recompute totals.

    Sales with an unknown product or date are neither used as donors nor imputed.
    """
    has_known_keys = is_known_id("product_id") & is_known_date()
    last_prices = (
        sales.filter(has_known_keys & (col("price") > 0))
        .groupBy(col("product_id").alias("priced_product"), "sale_date")
        .agg(
            F.max("sale_id").alias("donor_sale_id"),
            max_by("price", "sale_id").alias("repaired_price"),
        )
    )
    unpriced_sales = sales.filter(
        col("price").isNull() | (col("price") == 0)
    ).withColumn("priced_product", when(has_known_keys, col("product_id")))
    return as_of_join(
        unpriced_sales, last_prices, "priced_product", on="sale_date", since="sale_date"
    ).select(
        "sale_id",
        "product_id",
        "donor_sale_id",
        "repaired_price",
        (col("repaired_price") * col("quantity")).cast(MONEY).alias("repaired_total"),
    )


def estimate_price_elasticity(sales: DataFrame) -> DataFrame:
    """Estimate elasticity per category by regressing log quantity on log price with product fixed effects.

    The least-squares slope is the pooled within-product covariance divided by the pooled within-product variance,
    so it takes only two aggregations. It is null if no product was sold at more than one price.
    """
    log_price = log("price")
    log_quantity = log("quantity")
    price_varies = F.min("price") < F.max("price")
    product_stats = (
        sales.filter(earns_revenue() & is_known_id("product_id"))
        .groupBy("category", "product_id")
        .agg(
            count("*").alias("sales"),
            when(price_varies, regr_sxy(log_quantity, log_price)).alias("covariation"),
            when(price_varies, regr_sxx(log_quantity, log_price)).alias("variation"),
        )
    )
    return product_stats.groupBy("category").agg(
        F.sum("sales").alias("sales_count"),
        count("*").alias("product_count"),
        try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
    )
