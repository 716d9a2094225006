"""Data quality diagnostics for staged sales, beyond the violation counts of the declared checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    lead,
    least,
    lit,
    min_by,
    sequence,
    sign,
    sort_array,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.money import sum_or_zero
from tallyhouse.functions.sales import (
    earns_revenue,
    is_known_date,
    is_known_id,
    sale_total,
    null_if_placeholder,
    year_and_month,
)
from tallyhouse.models.suite import STORE_HAS_LOCATION
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, materialize_with_metrics
from tallyhouse.tables import MONEY, STAGING


def find_stores_without_location(sales: DataFrame) -> DataFrame:
    """Return retailers that fail the location check, with the number of failing sales for each."""
    violations = STORE_HAS_LOCATION.violations(
        sales.withColumn("location", null_if_placeholder("location"))
    )
    return violations.groupBy("retailer_id", "retailer_name").agg(
        F.count("*").alias("sales_count")
    )


def find_orphan_sales(sales: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the sales count and revenue lost from the rollup per key missing from the dimension, including null."""
    totals_by_key = sales.groupBy(key).agg(
        F.count("*").alias("sales_count"),
        sum_or_zero(when(earns_revenue(), col("total"))).alias("lost_revenue"),
    )
    return totals_by_key.join(dimension.select(key).distinct(), key, "left_anti")


def find_attribute_conflicts(
    sales: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Find keys with conflicting values for a string attribute, which produce multiple dimension rows.

    `top_value` is the most frequent value, with ties broken in ascending order, nulls last. `other_sales` counts
    the sales with any other value.
    """
    value_counts = (
        sales.filter(col(key).isNotNull())
        .groupBy(key, *attributes)
        .agg(F.count("*").alias("sales"))
        .unpivot([key, "sales"], list(attributes), "attribute", "value")
        .groupBy(key, "attribute", "value")
        .agg(F.sum("sales").alias("sales"))
    )
    return (
        value_counts.groupBy(key, "attribute")
        .agg(
            F.count("*").alias("value_count"),
            min_by(
                "value", struct(-col("sales"), col("value").isNull(), "value")
            ).alias("top_value"),
            (F.sum("sales") - F.max("sales")).alias("other_sales"),
        )
        .filter(col("value_count") > 1)
    )


def reconcile_revenue(
    fact: DataFrame, products: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Reconcile monthly revenue between the fact table and the rollup.

    Reported revenue equals fact revenue, minus non-revenue rows (`filtered`), minus rows with no dimension match
    (`unmatched`), plus join fan-out from duplicate dimension keys (`overcounted`).
    """

    def count_rows_per_key(dimension: DataFrame, key: str, count_col: str) -> DataFrame:
        return materialize(dimension.groupBy(key).agg(F.count("*").alias(count_col)))

    product_counts, retailer_counts = run_concurrently(
        fact.sparkSession,
        lambda: count_rows_per_key(products, "product_id", "product_rows"),
        lambda: count_rows_per_key(retailers, "retailer_id", "retailer_rows"),
    )
    has_revenue = coalesce(earns_revenue(), lit(False)).alias("earning")
    joined = (
        fact.groupBy(*year_and_month(), has_revenue, "product_id", "retailer_id")
        .agg(F.sum("total").alias("total"))
        .join(product_counts, "product_id", "left")
        .join(retailer_counts, "retailer_id", "left")
    )
    total = col("total")
    fan_out = col("product_rows") * col("retailer_rows")
    revenue = when(col("earning"), total)
    return joined.groupBy("year", "month").agg(
        sum_or_zero(total).alias("fact_revenue"),
        sum_or_zero(when(~col("earning"), total)).alias("filtered_revenue"),
        sum_or_zero(when(fan_out.isNull(), revenue)).alias("unmatched_revenue"),
        sum_or_zero(revenue * (fan_out - 1)).alias("overcounted_revenue"),
        sum_or_zero(revenue * fan_out).alias("reported_revenue"),
    )


def find_reporting_gaps(sales: DataFrame, min_days: int = 14) -> DataFrame:
    """Find gaps of at least `min_days` days after a retailer's first sale. Open gaps end on the data's last date."""
    active_days = (
        sales.filter(is_known_date() & is_known_id("retailer_id"))
        .select("retailer_id", "sale_date")
        .distinct()
    )
    next_sale_date = lead("sale_date").over(
        Window.partitionBy("retailer_id").orderBy("sale_date")
    )
    gap_end = coalesce(date_sub("resumed", 1), sales.agg(F.max("sale_date")).scalar())
    return (
        active_days.withColumn("resumed", next_sale_date)
        .select(
            "retailer_id",
            date_add("sale_date", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            datediff(gap_end, "sale_date").alias("gap_days"),
            col("resumed").isNull().alias("is_open"),
        )
        .filter(col("gap_days") >= max(min_days, 1))
    )


def compute_daily_volumes(
    sales: DataFrame, weeks: int = 4, factor: int = 2
) -> DataFrame:
    """Compare each day's sales count with a baseline to detect partial, duplicate or missing loads.

    The baseline is the median count for the same weekday in the `weeks` before and after, limited to the date range
    of the sales; days without sales count as 0. Days with sales use the upper median and days without use the lower,
    so a mistyped year far outside the true range does not cause false positives at the range boundaries.

    `volume` is `low` or `high` if the count differs from the baseline by `factor` or more, otherwise `usual`, and null
    if there are no days to compare with. A day without sales is included only if its baseline is positive.
    """
    daily_counts, date_range = materialize_with_metrics(
        sales.filter(is_known_date())
        .groupBy(unix_date("sale_date").alias("day"))
        .count(),
        first=F.min("day"),
        last=F.max("day"),
    )
    # Explode each day's count to the same weekday in nearby weeks, avoiding a date spine and an unpartitioned window.
    exploded = daily_counts.withColumn(
        "shift", explode(sequence(lit(-weeks), lit(weeks)))
    )
    is_same_day = col("shift") == 0
    daily_stats = exploded.groupBy((col("day") + col("shift") * 7).alias("day")).agg(
        F.sum(when(is_same_day, col("count")).otherwise(0)).alias("sales_count"),
        sort_array(collect_list(when(~is_same_day, col("count"))), asc=False).alias(
            "busiest_first"
        ),
    )

    day, count = col("day"), col("sales_count")
    first_day, last_day = (
        lit(date_range[bound]).cast("int") for bound in ("first", "last")
    )
    sample_size = sum(
        least(floor(distance / 7), lit(weeks))
        for distance in (day - first_day, last_day - day)
    )
    median_index = ((sample_size - sign(count)) / 2).cast("int")
    baseline = when(
        sample_size > 0, coalesce(get("busiest_first", median_index), lit(0))
    )
    volume = (
        when(count * factor <= baseline, "low")
        .when(count >= baseline * factor, "high")
        .when(sample_size > 0, "usual")
    )
    return daily_stats.filter(
        day.between(first_day, last_day) & ((count > 0) | (baseline > 0))
    ).select(
        date_from_unix_date(day).alias("sale_date"),
        count,
        baseline.alias("usual_count"),
        volume.alias("volume"),
    )


def find_suspected_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find sales and returns that are identical except for their id, such as a file redelivered with new ids.

    Key-based deduplication misses these. Each output row is one duplicate group, with nulls treated as equal.
    `excess_revenue` is the revenue of all but one row in the group.
    """
    match_cols = [name for name in STAGING.columns if name not in ("sale_id", "total")]
    groups = sales.groupBy(*match_cols).agg(
        F.count("*").alias("sales_count"),
        F.min("sale_id").alias("first_sale_id"),
        F.max("sale_id").alias("last_sale_id"),
    )
    excess_revenue = sale_total() * (col("sales_count") - 1)
    return groups.filter(col("sales_count") > 1).withColumn(
        "excess_revenue", excess_revenue.cast(MONEY)
    )
