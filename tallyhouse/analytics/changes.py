"""Change analysis: change logs, incremental load drift, late-arriving data and release diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from tallyhouse.functions.money import or_zero, sum_or_zero
from tallyhouse.functions.sales import is_known_date, year_and_month
from tallyhouse.functions.time import utc_day_sql
from tallyhouse.operators.joins import semi_join_on_key, anti_join_on_key
from tallyhouse.operators.keys import split_duplicate_candidates
from tallyhouse.operators.ordering import with_running_totals, with_lag
from tallyhouse.sources.scratch import materialize, materialize_with_metrics
from tallyhouse.sources.warehouse import Release
from tallyhouse.tables import MONEY, SALE_FIELDS, Table


def build_change_log(arrivals: DataFrame, raw: DataFrame) -> DataFrame:
    """Classify each arrival as `insert`, `update` or `unchanged`, with its changed columns and revenue change.

    Each arrival is compared with the sale's previous arrival, falling back to its row in `raw`. Most sales arrive
    once and have neither, so only the remaining ones are sorted.
    """
    existing = semi_join_on_key(raw, arrivals, "saleid")
    versions = arrivals.select("arrival_id", *SALE_FIELDS).unionByName(
        existing, allowMissingColumns=True
    )
    unique_rows, candidates = split_duplicate_candidates(versions, "saleid")
    sale = struct(*SALE_FIELDS)
    lagged = with_lag(
        materialize(candidates.distinct()),
        "saleid",
        [asc_nulls_first("arrival_id")],
        sale,
        "before",
    )
    compared = lagged.unionByName(unique_rows, allowMissingColumns=True).withColumn(
        "after", sale
    )
    is_new = col("before").isNull()
    changed_columns = (
        expr(f"if(after.{name} <=> before.{name}, NULL, '{name}')")
        for name in SALE_FIELDS
    )
    action = (
        when(is_new, "insert")
        .when(col("after") == col("before"), "unchanged")
        .otherwise("update")
    )
    return compared.filter(col("arrival_id").isNotNull()).select(
        "arrival_id",
        col("saleid").alias("sale_id"),
        action.alias("action"),
        when(is_new, "")
        .otherwise(concat_ws(",", *changed_columns))
        .alias("changed_columns"),
        (_sale_amount("after") - _sale_amount("before"))
        .cast(MONEY)
        .alias("revenue_change"),
    )


def measure_high_water_mark_drift(arrivals: DataFrame, raw: DataFrame) -> DataFrame:
    """Measure monthly drift between loading all arrivals and loading only those after the latest date in `raw`.

    `missing_sales` are never loaded, `stale_sales` keep an outdated version, and `revenue_gap` is their combined
    revenue impact. Sales without arrivals are identical in both loads, so they are only counted.
    """
    sale = struct(*SALE_FIELDS).alias("sale")
    # A sale's existing row is its oldest version and is also visible to the incremental load.
    versions = arrivals.select("saleid", sale, "arrival_id").unionByName(
        semi_join_on_key(raw, arrivals, "saleid").select("saleid", sale),
        allowMissingColumns=True,
    )
    is_arrival = col("arrival_id").isNotNull()
    recency = struct(is_arrival, "arrival_id")
    is_ignored = is_arrival & (col("sale.date") <= raw.agg(F.max("date")).scalar())
    compared = (
        versions.withColumn("ignored", is_ignored)
        .groupBy("saleid")
        .agg(
            max_by("sale", recency).alias("complete"),
            max_by("sale", when(col("ignored"), None).otherwise(recency)).alias(
                "incremental"
            ),
        )
    )
    affected_sales = compared.select(
        "complete.date",
        col("incremental").isNull().alias("missing"),
        (col("incremental") != col("complete")).alias("stale"),
        (_sale_amount("complete") - _sale_amount("incremental")).alias("gap"),
    )
    unaffected_sales = anti_join_on_key(raw, arrivals, "saleid").select("date")
    return (
        affected_sales.unionByName(unaffected_sales, allowMissingColumns=True)
        .groupBy(*year_and_month("date"))
        .agg(
            count("*").alias("sales_count"),
            count_if("missing").alias("missing_sales"),
            count_if("stale").alias("stale_sales"),
            sum_or_zero("gap").alias("revenue_gap"),
        )
    )


def compute_arrival_lags(arrivals: DataFrame) -> DataFrame:
    """Count dated arrivals by days from sale to load, with the share a lookback window of that length covers."""
    lags, metrics = materialize_with_metrics(
        arrivals.filter(is_known_date("date"))
        .select(
            "arrival_id",
            datediff(expr(utc_day_sql("loaded_at")), "date").alias("lag_days"),
        )
        .distinct()
        .groupBy("lag_days")
        .agg(count("*").alias("arrivals")),
        arrivals=F.sum("arrivals"),
    )
    share = col("so_far") / metrics["arrivals"]
    cumulative_counts = with_running_totals(lags, ["lag_days"], so_far=col("arrivals"))
    return cumulative_counts.select(
        "lag_days", "arrivals", share.alias("cumulative_share")
    )


def diff_releases(
    old_release: Release, new_release: Release, table: Table
) -> DataFrame:
    """Return the rows of a table that differ between releases. `row_change` is a row's new count minus its old one.

    Directories shared by both releases are skipped, so the cost scales with the change rather than the table size.
    """
    added = new_release.read_unshared(table, old_release).withColumn(
        "row_change", lit(1)
    )
    removed = old_release.read_unshared(table, new_release).withColumn(
        "row_change", lit(-1)
    )
    net_changes = (
        added.unionByName(removed)
        .groupBy(*table.columns)
        .agg(F.sum("row_change").alias("row_change"))
    )
    return net_changes.filter(col("row_change") != 0)


def _sale_amount(version: str) -> Column:
    return or_zero((col(f"{version}.price") * col(f"{version}.quantity")).cast(MONEY))
