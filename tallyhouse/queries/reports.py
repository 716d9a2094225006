"""Revenue and product history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import products, revenue
from tallyhouse.models.dimensions import PRODUCT_ATTRIBUTES
from tallyhouse.queries.inputs import read_staged_arrivals, read_staged_sales


def monthly_sales_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by the latest product and retailer names, without double counting."""
    return revenue.monthly_sales_by_latest_names(read_staged_sales(spark, data_dir))


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category net of returns, which the monthly table excludes."""
    return revenue.compute_net_revenue(read_staged_sales(spark, data_dir))


def category_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals by category and channel, with subtotals."""
    return revenue.build_category_channel_cube(read_staged_sales(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling product names per category and month."""
    return revenue.get_top_products(read_staged_sales(spark, data_dir))


def brand_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and market share per brand, with month-over-month and year-over-year comparisons."""
    return revenue.compute_brand_growth(read_staged_sales(spark, data_dir))


def retailer_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per retailer with rolling 7-day, rolling 28-day and month-to-date totals."""
    return revenue.compute_rolling_revenue(read_staged_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share."""
    return revenue.assign_abc_classes(read_staged_sales(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's year-over-year revenue change into volume and price effects."""
    return revenue.build_revenue_bridge(read_staged_sales(spark, data_dir))


def retailer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group retailers into cohorts by month of first sale and track their activity in subsequent months."""
    return revenue.compute_cohort_activity(read_staged_sales(spark, data_dir))


def product_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's SCD Type 2 history, with validity periods, from its sales records."""
    return products.build_product_history(read_staged_sales(spark, data_dir))


def sales_as_of_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each arrival to its product version as of the sale date."""
    arrival_columns = ["arrival_id", "sale_id", "product_id", "sale_date"]
    arrivals = read_staged_arrivals(spark, data_dir).select(*arrival_columns).distinct()
    history = products.build_product_history(read_staged_sales(spark, data_dir))
    return products.with_product_version(arrivals, history).select(
        *arrival_columns, "version_no", *PRODUCT_ATTRIBUTES
    )


def product_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster product ids that refer to the same item, following chains of renames and relistings."""
    return products.cluster_product_ids(read_staged_sales(spark, data_dir))
