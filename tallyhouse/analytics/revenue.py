"""Revenue reports over staged sales. All except `compute_net_revenue` include only revenue-earning sales.

Window functions run over daily, monthly or yearly aggregates, so window size is bounded by the date range rather
than by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    grouping,
    lag,
    lit,
    months_between,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from tallyhouse.functions.money import divide_exactly, sum_or_zero
from tallyhouse.functions.sales import (
    earns_revenue,
    is_known_date,
    is_known_id,
    null_if_placeholder,
    year_and_month,
)
from tallyhouse.models.dimensions import select_retailer_attributes
from tallyhouse.models.facts import build_monthly_sales
from tallyhouse.operators.incremental import get_latest_per_key
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import MONEY


def monthly_sales_by_latest_names(sales: DataFrame) -> DataFrame:
    """Build the monthly rollup using the latest product and retailer attributes, counting each sale once."""
    order_columns = ["sale_date", "sale_id"]

    def get_latest_attributes(df: DataFrame, key: str) -> DataFrame:
        return materialize(
            get_latest_per_key(
                df.filter(col(key).isNotNull()), [key], order_columns
            ).drop(*order_columns)
        )

    products, retailers = run_concurrently(
        sales.sparkSession,
        lambda: get_latest_attributes(
            sales.select("product_id", "product_name", *order_columns), "product_id"
        ),
        lambda: get_latest_attributes(
            select_retailer_attributes(sales, *order_columns).drop("location"),
            "retailer_id",
        ),
    )
    return build_monthly_sales(sales, products, retailers)


def build_category_channel_cube(sales: DataFrame) -> DataFrame:
    """Aggregate monthly totals by category and channel, flagging subtotals with `all_categories` and `all_channels`."""
    month_keys = ["year", "month"]
    per_product = (
        sales.filter(earns_revenue())
        .groupBy(
            *year_and_month(), "category", null_if_placeholder("channel"), "product_id"
        )
        .agg(
            count("*").alias("sales"),
            F.sum("quantity").alias("quantity"),
            F.sum("total").alias("total"),
        )
    )
    grouping_sets = [
        [*month_keys, "category", "channel"],
        [*month_keys, "category"],
        [*month_keys, "channel"],
        month_keys,
    ]
    return per_product.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        (grouping("category") == 1).alias("all_categories"),
        (grouping("channel") == 1).alias("all_channels"),
        F.sum("sales").alias("sales_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total").alias("total_revenue"),
        count_distinct("product_id").alias("product_count"),
    )


def compute_net_revenue(sales: DataFrame) -> DataFrame:
    """Compute revenue net of returns per month and category. The monthly table does not account for returns.

    A return is a sale with a negative quantity and a positive price. `return_rate` is returned over gross revenue.
    """
    is_return = col("quantity") < 0
    return (
        sales.filter((col("price") > 0) & (col("quantity") != 0))
        .groupBy(*year_and_month(), "category")
        .agg(
            count_if(is_return).alias("return_count"),
            sum_or_zero(when(~is_return, col("total"))).alias("gross_revenue"),
            sum_or_zero(when(is_return, -col("total"))).alias("returned_revenue"),
        )
        .withColumn(
            "net_revenue", (col("gross_revenue") - col("returned_revenue")).cast(MONEY)
        )
        .withColumn(
            "return_rate",
            try_divide(col("returned_revenue").cast("double"), "gross_revenue"),
        )
    )


def get_top_products(sales: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` product names by revenue per category and month, with their share of the group total."""
    group_keys = ["year", "month", "category"]
    product_revenue = (
        sales.filter(earns_revenue() & is_known_date())
        .groupBy(*year_and_month(), "category", "product_name")
        .agg(F.sum("total").alias("total_revenue"))
    )
    # With row_number as the only function over this window, Spark applies the top-N limit per task before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("total_revenue"), asc_nulls_last("product_name")
    )
    top_n_df = product_revenue.withColumn(
        "position", row_number().over(rank_window)
    ).filter(col("position") <= places)
    group_totals = product_revenue.groupBy(*group_keys).agg(
        F.sum("total_revenue").alias("overall")
    )
    share = col("total_revenue").cast("double") / col("overall")
    return null_safe_join(top_n_df, group_totals, group_keys).select(
        *group_keys,
        "position",
        "product_name",
        "total_revenue",
        share.alias("revenue_share"),
    )


def compute_brand_growth(sales: DataFrame) -> DataFrame:
    """Compute each brand's monthly revenue and market share, plus its revenue exactly 1 and 12 months earlier."""
    monthly = (
        sales.filter(earns_revenue() & is_known_date())
        .groupBy("brand", *year_and_month())
        .agg(F.sum("total").alias("revenue"))
    )
    market_totals = monthly.groupBy("year", "month").agg(
        F.sum("revenue").alias("market")
    )
    brand_window = Window.partitionBy("brand").orderBy(col("year") * 12 + col("month"))
    with_prior_periods = monthly.withColumns(
        {
            "previous_month_revenue": first("revenue").over(
                brand_window.rangeBetween(-1, -1)
            ),
            "previous_year_revenue": first("revenue").over(
                brand_window.rangeBetween(-12, -12)
            ),
        }
    )
    revenue = col("revenue").cast("double")
    # Broadcast the market totals, which have one row per month. A plain equi-join would add null filters and
    # cause a second scan of the sales.
    return null_safe_join(
        with_prior_periods, broadcast(market_totals), ["year", "month"]
    ).select(
        *with_prior_periods.columns,
        (revenue / col("previous_year_revenue")).alias("year_ratio"),
        (revenue / col("market")).alias("market_share"),
    )


def compute_rolling_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily, trailing 7-day, trailing 28-day and month-to-date revenue for each retailer and day with sales."""
    daily = (
        sales.filter(earns_revenue() & is_known_date() & col("retailer_id").isNotNull())
        .groupBy("retailer_id", "sale_date")
        .agg(F.sum("total").alias("revenue"))
    )
    rolling_window = Window.partitionBy("retailer_id").orderBy(unix_date("sale_date"))
    month_to_date_window = Window.partitionBy(
        "retailer_id", trunc("sale_date", "month")
    ).orderBy("sale_date")
    return daily.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(rolling_window.rangeBetween(-6, 0)),
            "revenue_28d": F.sum("revenue").over(rolling_window.rangeBetween(-27, 0)),
            "revenue_month_to_date": F.sum("revenue").over(month_to_date_window),
        }
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes.

    A product is class A if higher-ranked products account for less than `a_percent` of total revenue, B if they
    account for less than `b_percent`, and C otherwise.
    """
    product_revenue = materialize(
        sales.filter(earns_revenue() & is_known_id("product_id"))
        .groupBy("product_id")
        .agg(F.sum("total").alias("revenue"))
    )
    ranked = with_running_totals(
        product_revenue,
        [desc("revenue"), "product_id"],
        position=lit(1),
        cumulative_revenue=col("revenue"),
    )
    total = product_revenue.agg(F.sum("revenue")).scalar()
    preceding_x100 = (col("cumulative_revenue") - col("revenue")) * 100
    abc_class = (
        when(preceding_x100 < total * a_percent, "A")
        .when(preceding_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class)


def build_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each product's year-over-year revenue change into volume and price effects that sum to the change."""
    yearly = (
        sales.filter(earns_revenue() & is_known_date() & is_known_id("product_id"))
        .groupBy("product_id", year("sale_date").alias("year"))
        .agg(F.sum("quantity").alias("quantity"), F.sum("total").alias("revenue"))
    )
    previous_row = lag(struct("year", "quantity", "revenue")).over(
        Window.partitionBy("product_id").orderBy("year")
    )
    quantity_delta = col("quantity") - col("before.quantity")
    return (
        yearly.withColumn("before", previous_row)
        .filter(col("before.year") == col("year") - 1)
        .select(
            "product_id",
            "year",
            "revenue",
            col("before.revenue").alias("previous_revenue"),
            divide_exactly(
                quantity_delta * col("before.revenue"), col("before.quantity")
            ).alias("volume_effect"),
        )
        .withColumn(
            "price_effect",
            (col("revenue") - col("previous_revenue") - col("volume_effect")).cast(
                MONEY
            ),
        )
    )


def compute_cohort_activity(sales: DataFrame) -> DataFrame:
    """Group retailers into cohorts by the month of their first sale and count active retailers per cohort and month."""
    monthly = (
        sales.filter(earns_revenue() & is_known_date() & is_known_id("retailer_id"))
        .groupBy("retailer_id", trunc("sale_date", "month").alias("month"))
        .agg(F.sum("total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("retailer_id"))
        )
    )
    months_since = months_between("month", "cohort_month").cast("int")
    activity = monthly.groupBy("cohort_month", months_since.alias("months_since")).agg(
        count("*").alias("active_retailers"), F.sum("revenue").alias("revenue")
    )
    # All members of a cohort are active in its first month, so that month's count is the cohort size.
    cohort_size = first("active_retailers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return activity.select(
        "cohort_month",
        "months_since",
        "active_retailers",
        cohort_size.alias("cohort_size"),
        "revenue",
    )
