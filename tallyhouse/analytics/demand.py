"""Demand estimates from staged sales: a current rate per product, and a forecast per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from tallyhouse.functions.columns import array_literal
from tallyhouse.functions.sales import earns_revenue, is_known_date, is_known_id
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

_DAYS_PER_YEAR = 365.25
# Window length in days for the baseline demand level. Seasonality is smoothed over half this length on each side.
_BASE_DAYS = 28
# Pseudocount added to numerator and denominator. It shrinks ratios towards 1 to limit the effect of sparse history.
_PRIOR_UNITS = 100.0


def estimate_croston_demand(sales: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Estimate daily demand per product with Croston's method: smoothed demand size / smoothed demand interval.

    Exponential smoothing is computed as a weighted sum to avoid a sequential recurrence. Each value has weight
    `alpha * (1 - alpha) ** age`, and the initial value takes the remaining weight.
    """
    daily_demand = (
        sales.filter(earns_revenue() & is_known_date() & is_known_id("product_id"))
        .groupBy("product_id", "sale_date")
        .agg(F.sum("quantity").alias("size"))
    )
    window = Window.partitionBy("product_id").orderBy("sale_date")
    numbered = daily_demand.withColumns(
        {
            "day_no": row_number().over(window),
            "days": count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "interval": datediff("sale_date", lag("sale_date").over(window)),
        }
    )

    def smooth_exponentially(column: str, first_day_no: int) -> Column:
        decay = F.pow(lit(1 - alpha), col("days") - col("day_no"))
        return F.sum(
            col(column)
            * decay
            * when(col("day_no") == first_day_no, 1.0).otherwise(alpha)
        )

    return (
        numbered.groupBy("product_id")
        .agg(
            count("*").alias("demand_days"),
            smooth_exponentially("size", first_day_no=1).alias("smoothed_size"),
            smooth_exponentially("interval", first_day_no=2).alias("smoothed_interval"),
        )
        .withColumn("daily_rate", col("smoothed_size") / col("smoothed_interval"))
    )


def forecast_demand(
    sales: DataFrame, horizon: int = 28, hold_out: bool = True
) -> DataFrame:
    """Forecast daily units per category for `horizon` days, alongside the `actual_units` sold.

    With `hold_out`, the forecast covers the last days of the data, which are excluded from fitting; otherwise it
    covers the days that follow. The forecast is the product of four components:

    * level: the category's mean demand in the four weeks before the forecast begins;
    * seasonality: the change in its smoothed demand from those weeks to the forecast day in prior years;
    * the day-of-week factor;
    * lift: demand on that calendar day relative to nearby days in prior years, which captures annual sales events.

    The last two are pooled across categories, since a single category has too little data per day.
    """
    if not 0 < horizon <= 150:
        raise ValueError("the horizon must be between 1 and 150 days")
    valid_sales = sales.filter(earns_revenue() & is_known_date())
    daily_units, metrics = materialize_with_metrics(
        valid_sales.groupBy("category", "sale_date").agg(
            F.sum("quantity").alias("units")
        ),
        last_day=unix_date(F.max("sale_date")),
    )
    last_day = metrics["last_day"] or 0
    origin = date_from_unix_date(lit(last_day - horizon if hold_out else last_day))
    weekday_factors = _weekday_factors(daily_units.filter(col("sale_date") <= origin))
    days = materialize(
        _with_level_and_season(
            _align_prior_years(daily_units, origin, horizon, weekday_factors), horizon
        )
    )
    lifts = days.groupBy("ahead").agg(
        _smoothed_ratio(F.sum("earlier"), F.sum("usual")).alias("lift")
    )
    forecast_date = date_add(origin, col("ahead"))
    forecast = (
        col("level")
        * col("season")
        * weekday_factors[F.weekday(forecast_date)]
        * col("lift")
    )
    # Safe to broadcast: there is only one lift per day of the horizon.
    return days.join(broadcast(lifts), "ahead").select(
        "category",
        forecast_date.alias("forecast_date"),
        "actual_units",
        forecast.alias("forecast_units"),
    )


def _smoothed_ratio(units: Column, expected: Column) -> Column:
    return (units + _PRIOR_UNITS) / (expected + _PRIOR_UNITS)


def _weekday_factors(history: DataFrame) -> Column:
    units_by_weekday = dict(
        history.groupBy(F.weekday("sale_date")).agg(F.sum("units")).collect()
    )
    smoothed_units = [
        units_by_weekday.get(weekday, 0) + _PRIOR_UNITS for weekday in range(7)
    ]
    return array_literal(
        [7 * value / sum(smoothed_units) for value in smoothed_units], "double"
    )


def _align_prior_years(
    daily_units: DataFrame, origin: Column, horizon: int, weekday_factors: Column
) -> DataFrame:
    """Align prior years with the current one, returning a row per category with history and day offset `ahead`.

    `recent` and `earlier` are weekday-adjusted units, stored as decimals so their sums are order-independent. A year
    is excluded if its sales begin too late to estimate its baseline level.
    """
    min_offset = 1 - _BASE_DAYS
    max_offset = horizon + _BASE_DAYS // 2
    day_offset = datediff("sale_date", origin)
    years_back = F.round(-day_offset / _DAYS_PER_YEAR)
    aligned = daily_units.select(
        "category",
        "units",
        years_back.alias("years_back"),
        (day_offset + F.round(years_back * _DAYS_PER_YEAR)).cast("int").alias("ahead"),
        (col("units") / weekday_factors[F.weekday("sale_date")])
        .cast("decimal(28,6)")
        .alias("adjusted"),
        F.min(day_offset).over(Window.partitionBy("category")).alias("history_starts"),
    ).filter(col("history_starts") <= 0)
    is_current_year = col("years_back") == 0
    is_history = col("ahead") <= 0
    has_baseline = (
        col("history_starts") + col("years_back") * _DAYS_PER_YEAR <= min_offset + 7
    )
    units_by_period = aligned.filter(
        col("ahead").between(min_offset, max_offset)
    ).select(
        "category",
        "ahead",
        when(is_current_year & is_history, col("adjusted")).alias("recent"),
        when(~is_current_year & has_baseline, col("adjusted")).alias("earlier"),
        when(is_current_year & ~is_history, col("units")).alias("actual_units"),
    )
    categories = daily_units.filter(day_offset <= 0).select("category").distinct()
    date_spine = categories.withColumn(
        "ahead", explode(sequence(lit(min_offset), lit(max_offset)))
    )
    return (
        units_by_period.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("category", "ahead")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("recent", "earlier", "actual_units")
            )
        )
    )


def _with_level_and_season(days: DataFrame, horizon: int) -> DataFrame:
    category_window = Window.partitionBy("category")
    centered_window = category_window.orderBy("ahead").rowsBetween(
        -_BASE_DAYS // 2, _BASE_DAYS // 2
    )

    def baseline_mean(column: str) -> Column:
        return avg(when(col("ahead") <= 0, col(column))).over(category_window)

    return (
        days.withColumns(
            {
                "level": baseline_mean("recent"),
                "usual": avg("earlier").over(centered_window),
            }
        )
        .withColumn(
            "season",
            _smoothed_ratio(
                col("usual") * _BASE_DAYS, baseline_mean("earlier") * _BASE_DAYS
            ),
        )
        .filter(col("ahead").between(1, horizon))
    )
