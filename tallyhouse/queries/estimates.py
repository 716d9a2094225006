"""Approximate aggregations and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import demand, estimates, prices, products, retailers
from tallyhouse.analytics.price_index import compute_fixed_mix_price_index
from tallyhouse.queries.inputs import (
    read_staged_arrivals,
    read_staged_sales,
    write_and_read_table,
)
from tallyhouse.sources.datasets import read_table
from tallyhouse.tables import RAW


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and approximate distinct count of each column in the raw table."""
    return estimates.profile_columns(read_table(spark, data_dir, RAW))


def approx_brand_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's distinct retailer count per month and year from stored monthly sketches."""
    sketches = write_and_read_table(
        estimates.REACH_SKETCHES,
        estimates.build_reach_sketches(read_staged_sales(spark, data_dir)),
    )
    return estimates.estimate_brand_reach(sketches)


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale value per category and channel."""
    return estimates.estimate_sale_value_quantiles(read_staged_sales(spark, data_dir))


def approx_heavy_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products and retailers that each account for at least one percent of all sales."""
    return estimates.find_heavy_hitters(
        read_table(spark, data_dir, RAW),
        {"product": "productid", "retailer": "retailerid"},
    )


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for changes in product mix."""
    return compute_fixed_mix_price_index(read_staged_sales(spark, data_dir))


def demand_rate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's current daily demand from its full history using Croston's method."""
    return demand.estimate_croston_demand(read_staged_sales(spark, data_dir))


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return prices.estimate_price_elasticity(read_staged_sales(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category for the last four weeks, training on the earlier sales."""
    return demand.forecast_demand(read_staged_sales(spark, data_dir))


def product_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name."""
    return products.impute_categories(read_staged_sales(spark, data_dir))


def retailer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster retailers into six segments by category mix."""
    return retailers.segment_by_category_mix(read_staged_sales(spark, data_dir))


def assortment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per retailer, and flag those the arrivals show it later sold."""
    recommendations = retailers.recommend_products(read_staged_sales(spark, data_dir))
    return retailers.with_later_sales(
        recommendations, read_staged_arrivals(spark, data_dir)
    )
