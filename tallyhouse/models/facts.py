"""The sales fact table and its monthly rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    octet_length,
)

from tallyhouse.functions.sales import earns_revenue, year_and_month
from tallyhouse.operators.joins import should_broadcast
from tallyhouse.operators.keys import split_duplicate_candidates
from tallyhouse.session import run_concurrently
from tallyhouse.sources.parquet_files import repartition_by_month
from tallyhouse.sources.scratch import materialize_with_metrics
from tallyhouse.tables import FACT, MONEY, MONTHLY

MONTHLY_KEY = ("year", "month", "product_name", "retailer_name", "channel")

_NAME_COLUMNS = {"product": ("product_name",), "retailer": ("retailer_name", "channel")}
_ENTRY_BYTES = 24


def build_sales_fact(sales: DataFrame) -> DataFrame:
    """Select the fact columns from staged sales and remove exact duplicates.

    Duplicates must share a sale id, so only duplicate candidates are shuffled. Other rows stay in their partitions,
    so input that is already partitioned by month can be written without repartitioning.
    """
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        sales.select(*FACT.columns), FACT.key
    )
    return unique_rows.unionByName(
        repartition_by_month(FACT, duplicate_candidates.distinct())
    )


def build_monthly_sales(
    fact: DataFrame, products: DataFrame, retailers: DataFrame, grouped: bool = False
) -> DataFrame:
    """Sum quantity and revenue of revenue-earning sales by month, product name, retailer name and channel.

    If `grouped` is set, the result is repartitioned by month so it can be written directly.
    """
    return roll_up(fact.filter(earns_revenue()), products, retailers, grouped)


def roll_up(
    amounts: DataFrame, products: DataFrame, retailers: DataFrame, grouped: bool = False
) -> DataFrame:
    """Sum `quantity` and `total` by month and by the name columns of the product and retailer dimensions.

    Follows inner join semantics: a row is dropped if an id is unmatched and counted several times if an id matches
    several dimension rows. Dimension rows with the same id and names become a multiplier to avoid join fan-out.
    """
    spark = amounts.sparkSession
    (products, product_bytes), (retailers, retailer_bytes) = run_concurrently(
        spark,
        lambda: _build_dimension_lookup(products, "product"),
        lambda: _build_dimension_lookup(retailers, "retailer"),
    )
    aggregate = (
        _sum_by_encoded_names
        if should_broadcast(spark, max(product_bytes, retailer_bytes))
        else _sum_by_names
    )
    return aggregate(amounts, products, retailers, grouped)


def _build_dimension_lookup(dimension: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Return a lookup with a row count and surrogate key per distinct id and names, and its estimated size in bytes."""
    row_counts = dimension.groupBy(f"{prefix}_id", *_NAME_COLUMNS[prefix]).agg(
        count("*").alias(f"{prefix}_rows")
    )
    lookup, metrics = materialize_with_metrics(
        row_counts.withColumn(f"{prefix}_no", monotonically_increasing_id()),
        size=F.sum(octet_length(concat_ws("", *_NAME_COLUMNS[prefix])) + _ENTRY_BYTES),
    )
    return lookup, metrics["size"] or 0


def _sum_by_encoded_names(
    amounts: DataFrame, products: DataFrame, retailers: DataFrame, grouped: bool
) -> DataFrame:
    """Aggregate with each name encoded as its smallest surrogate key, since names would dominate the shuffle size."""
    lookups = {"product": products, "retailer": retailers}
    df = amounts.select(
        *year_and_month(), "product_id", "retailer_id", "quantity", "total"
    )
    for prefix, lookup in lookups.items():
        name_code = (
            F.min(f"{prefix}_no")
            .over(Window.partitionBy(*_NAME_COLUMNS[prefix]))
            .alias(f"{prefix}_no")
        )
        df = df.join(
            broadcast(lookup.select(f"{prefix}_id", f"{prefix}_rows", name_code)),
            f"{prefix}_id",
        )
    totals = df.groupBy("year", "month", "product_no", "retailer_no").agg(
        *_fan_out_weighted_sums()
    )
    if grouped:
        totals = repartition_by_month(MONTHLY, totals)
    for prefix, lookup in lookups.items():
        totals = totals.join(
            broadcast(lookup.select(f"{prefix}_no", *_NAME_COLUMNS[prefix])),
            f"{prefix}_no",
        )
    return totals.select(*MONTHLY.columns)


def _sum_by_names(
    amounts: DataFrame, products: DataFrame, retailers: DataFrame, grouped: bool
) -> DataFrame:
    """Aggregate with dimensions of any size, pre-aggregating to one row per month and id pair before the joins."""
    pre_aggregated = amounts.groupBy(
        *year_and_month(), "product_id", "retailer_id"
    ).agg(F.sum("quantity").alias("quantity"), F.sum("total").alias("total"))
    joined = pre_aggregated.join(products, "product_id").join(retailers, "retailer_id")
    totals = joined.groupBy(*MONTHLY_KEY).agg(*_fan_out_weighted_sums())
    return repartition_by_month(MONTHLY, totals) if grouped else totals


def _fan_out_weighted_sums() -> list[Column]:
    fan_out = col("product_rows") * col("retailer_rows")
    return [
        F.sum(col("quantity") * fan_out).alias("total_quantity"),
        F.sum(col("total") * fan_out).cast(MONEY).alias("total_revenue"),
    ]
