"""Approximate aggregations using fixed-size sketches, for queries whose exact answer would shuffle all sales."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tallyhouse.functions.sales import (
    earns_revenue,
    is_known_date,
    null_if_placeholder,
    year_and_month,
)
from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.sources.scratch import materialize_with_metrics
from tallyhouse.tables import INT, LONG, MONEY, TEXT, Table

# A HyperLogLog sketch with 2**14 registers takes at most 16 kB and has a standard error of about 0.8 percent.
SKETCH_BITS = 14

REACH_SKETCHES = Table(
    "brand_reach_sketches",
    {
        "brand": TEXT,
        "year": INT,
        "month": INT,
        "sales_count": LONG,
        "retailers": BinaryType(),
    },
    month="year * 100 + month",
)

# Below this, an amount with four decimal places has at most 15 digits and round-trips exactly through a double.
_MAX_EXACT_AS_DOUBLE = 10**11


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the exact null count and approximate distinct count of every column in a single pass."""

    def profile_column(name: str) -> Column:
        value = col(name)
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return df.agg(array(*map(profile_column, df.columns)).alias("columns")).select(
        inline("columns")
    )


def build_reach_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sales count and a HyperLogLog sketch of retailer ids per brand and month."""
    return (
        sales.filter(earns_revenue() & is_known_date() & col("retailer_id").isNotNull())
        .groupBy("brand", *year_and_month())
        .agg(
            count("*").alias("sales_count"),
            hll_sketch_agg("retailer_id", SKETCH_BITS).alias("retailers"),
        )
    )


def estimate_brand_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each brand's distinct retailers per month and year (null month) from `build_reach_sketches` output."""
    yearly_sketches = sketches.groupBy("brand", "year").agg(
        F.sum("sales_count").alias("sales_count"),
        hll_union_agg("retailers").alias("retailers"),
    )
    return sketches.unionByName(yearly_sketches, allowMissingColumns=True).select(
        "brand",
        "year",
        "month",
        "sales_count",
        hll_sketch_estimate("retailers").alias("retailers_estimate"),
    )


def estimate_sale_value_quantiles(
    sales: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate sale value quantiles per category and channel.

    Each result is an observed value, with a relative rank error of about 1 / `accuracy`.
    """
    group_cols = ["category", "channel"]
    quantile_cols = [f"p{percent}" for percent in percents]
    sale_values = sales.filter(earns_revenue()).select(
        "category", null_if_placeholder("channel"), "total"
    )
    total_as_double = col("total").cast("double")
    quantiles = percentile_approx(
        total_as_double, [percent / 100 for percent in percents], accuracy
    )
    estimates, metrics = materialize_with_metrics(
        sale_values.groupBy(*group_cols).agg(
            count("*").alias("sales_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(quantile_cols)),
        ),
        blurred=count_if(array_max(array(*quantile_cols)) >= _MAX_EXACT_AS_DOUBLE),
    )
    if not metrics["blurred"]:
        return estimates.withColumns(
            {name: col(name).cast(MONEY) for name in quantile_cols}
        )
    # The sketch stores doubles. If they may have lost precision, a second pass recovers matching decimal amounts.
    return (
        null_safe_join(sale_values, estimates, group_cols)
        .groupBy(*group_cols, "sales_count")
        .agg(
            *(
                F.min(when(total_as_double == col(name), col("total"))).alias(name)
                for name in quantile_cols
            )
        )
    )


def find_heavy_hitters(
    df: DataFrame, id_columns: dict[str, str], min_share: float = 0.01
) -> DataFrame:
    """Find ids that occur in at least `min_share` of the rows. `id_columns` maps each `dimension` to its id column.

    The first pass builds a bounded-size frequent-items sketch. Its error is far below `min_share`, so there are no
    false negatives. The second pass counts only those candidates to remove false positives.
    """
    top_k = ceil(2 / min_share)
    sketches = (
        expr(f"approx_top_k(`{column}`, {top_k}, {20 * top_k}).item")
        for column in id_columns.values()
    )
    row_count, *candidates = df.agg(count("*"), *sketches).first()
    threshold = ceil(row_count * Fraction(str(min_share)))
    return union_all(
        df.filter(
            col(column).isin([member for member in members if member is not None])
        )
        .groupBy(lit(dimension).alias("dimension"), col(column).alias("member_id"))
        .agg(count("*").alias("sales_estimate"))
        for (dimension, column), members in zip(id_columns.items(), candidates)
    ).filter(col("sales_estimate") >= threshold)
