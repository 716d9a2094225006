"""A monthly price index that holds the product mix constant, using the time-product dummy method.

The log of a product's monthly unit value is modelled as a product effect plus a month effect. Eliminating the
product effects leaves one linear equation per month, solved with the conjugate gradient method. Each iteration is
one Spark aggregation over the products; only vectors with one value per calendar month are collected, and the
month-by-month matrix is never built.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_overlap,
    avg,
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    year,
)

from tallyhouse.functions.columns import array_literal
from tallyhouse.functions.sales import (
    earns_revenue,
    is_known_date,
    is_known_id,
    year_and_month,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

_TOLERANCE = 1e-12


def compute_fixed_mix_price_index(sales: DataFrame) -> DataFrame:
    """Compute the product count and `price_index` per month, with the latest month as the base (100).

    The index is null for months not connected to the latest month by a chain of shared products.
    """
    sales = sales.filter(earns_revenue() & is_known_date() & is_known_id("product_id"))
    latest_month = sales.agg(
        F.max(year("sale_date") * 12 + F.month("sale_date"))
    ).scalar()
    # Months are keyed by `age`, the number of months before the latest one, which is also their vector index.
    observations = (
        sales.groupBy("product_id", *year_and_month())
        .agg(log(F.sum("total").cast("double") / F.sum("quantity")).alias("log_price"))
        .withColumn("age", latest_month - col("year") * 12 - col("month"))
    )
    products = materialize(
        observations.groupBy("product_id").agg(
            sort_array(collect_list(struct("age", "year", "month", "log_price"))).alias(
                "sold"
            ),
            avg("log_price").alias("mean"),
        )
    )
    month_stats, patterns = run_concurrently(
        sales.sparkSession,
        lambda: materialize(
            products.select(inline("sold"), "mean")
            .groupBy("age", "year", "month")
            .agg(
                count("*").alias("product_count"),
                F.sum(col("log_price") - col("mean")).alias("excess"),
            )
        ),
        # Products sold in the same set of months contribute identical coefficients, so a count per set is enough.
        lambda: materialize(
            products.filter(size("sold") > 1)
            .groupBy(col("sold.age").alias("ages"))
            .count()
        ),
    )
    month_effect = get(
        array_literal(_solve_month_effects(month_stats, patterns), "double"), "age"
    )
    return month_stats.select(
        "year", "month", "product_count", (100 * exp(month_effect)).alias("price_index")
    )


def _solve_month_effects(
    month_stats: DataFrame, patterns: DataFrame
) -> list[float | None]:
    """Return the month effects indexed by age, with None where an effect is undetermined."""
    month_rows = month_stats.collect()
    if not month_rows:
        return []
    connected = _find_connected_months(patterns, len(month_rows))
    deviations, preconditioner = np.zeros((2, max(connected) + 1))
    for month in month_rows:
        if month.age in connected and month.age > 0:
            deviations[month.age], preconditioner[month.age] = (
                month.excess,
                1 / month.product_count,
            )
    effects = _solve_conjugate_gradient(
        partial(_predict_month_deviations, patterns), deviations, preconditioner
    )
    return [
        float(effect) if age in connected else None
        for age, effect in enumerate(effects)
    ]


def _find_connected_months(patterns: DataFrame, month_count: int) -> set[int]:
    connected = {0}
    while len(connected) < month_count:
        overlapping = patterns.filter(
            arrays_overlap("ages", array_literal(sorted(connected), "int"))
        )
        reachable = {
            age for (age,) in overlapping.select(explode("ages")).distinct().collect()
        }
        if reachable <= connected:
            break
        connected |= reachable
    return connected


def _predict_month_deviations(patterns: DataFrame, effects: np.ndarray) -> np.ndarray:
    """Predict each month's total log-price deviation from the per-product means, given the month effects."""
    effect_array = array_literal(effects.tolist(), "double")
    mean_effect = aggregate(
        "ages", lit(0.0), lambda acc, age: acc + effect_array[age]
    ) / size("ages")
    monthly_sums = (
        patterns.filter(array_max("ages") < len(effects))
        .withColumn("mean", mean_effect)
        .select(explode("ages").alias("age"), "count", "mean")
        .groupBy("age")
        .agg(F.sum(col("count") * (effect_array[col("age")] - col("mean"))))
    )
    deviations = np.zeros_like(effects)
    for age, total in monthly_sums.collect():
        deviations[age] = total
    return deviations


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve `matvec(x) = rhs` with a diagonal preconditioner. Unknowns whose preconditioner entry is 0 stay at 0."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = preconditioner * residual
    rho = residual @ direction
    for _ in range(10 * np.count_nonzero(preconditioner) + 1):
        if np.abs(preconditioner * residual).max() <= _TOLERANCE:
            return solution
        matvec_result = matvec(direction)
        step_size = rho / (direction @ matvec_result)
        solution += step_size * direction
        residual -= step_size * matvec_result
        previous_rho = rho
        rho = residual @ (preconditioner * residual)
        direction = preconditioner * residual + rho / previous_rho * direction
    raise ArithmeticError("the price index did not converge")
