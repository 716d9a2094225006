"""Select the rows for an incremental run and merge them into the target."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, max_by, struct, trunc

from tallyhouse.functions.sales import date_literal
from tallyhouse.operators.joins import anti_join_on_key


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to the `order_by` columns, which must not be null.

    Partial aggregation reduces each task to one row per key before the shuffle, so hot keys do not cause skew.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = max_by(
        struct(*value_columns), struct(*order_by) if len(order_by) > 1 else order_by[0]
    )
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_latest"))
        .select(*keys, "_latest.*")
        .select(*df.columns)
    )


def filter_after_high_water_mark(
    df: DataFrame, date_column: str, watermark: date | None, lookback_days: int = 0
) -> DataFrame:
    """Return rows dated strictly after `watermark` minus `lookback_days`, or all rows if there is no watermark yet."""
    if lookback_days < 0:
        raise ValueError("the lookback cannot be negative")
    return (
        df
        if watermark is None
        else df.filter(
            col(date_column) > date_sub(date_literal(watermark), lookback_days)
        )
    )


def filter_latest_day(df: DataFrame, date_column: str) -> DataFrame:
    """Return the rows with the latest date."""
    return df.filter(col(date_column) == df.agg(F.max(date_column)).scalar())


def filter_month_to_date(df: DataFrame, date_column: str) -> DataFrame:
    """Return the rows in the calendar month of the latest date."""
    return df.filter(
        col(date_column) >= df.agg(trunc(F.max(date_column), "month")).scalar()
    )


def get_new_members(candidates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return candidates whose key is non-null and absent from `existing`. Null keys in `existing` are ignored."""
    return candidates.filter(col(key).isNotNull()).join(
        existing.select(key).distinct(), key, "left_anti"
    )


def evaluate_not_in(candidates: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the distinct unmatched candidate keys, flagging those that SQL's `NOT IN` would keep as `admitted`.

    `NOT IN` keeps every key when `existing` is empty. Otherwise it drops nulls, and drops all keys if `existing` has
    a null key. Spark can run it only by broadcasting `existing`; two counts and an anti join need no broadcast.
    """
    existing_counts = existing.agg(
        struct(count("*").alias("rows"), count(key).alias("keys"))
    ).scalar()
    return (
        candidates.select(key)
        .distinct()
        .join(existing.select(key).distinct(), key, "left_anti")
        .withColumn("stored", existing_counts)
        .selectExpr(
            key,
            f"stored.rows = 0 OR ({key} IS NOT NULL AND stored.keys = stored.rows) AS admitted",
        )
    )


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Upsert `batch` into `target`, replacing rows with a matching key and inserting the rest."""
    return anti_join_on_key(target, batch, key).unionByName(
        batch.select(*target.columns)
    )
