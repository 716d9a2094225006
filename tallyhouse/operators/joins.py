"""Join helpers with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, expr, last, struct
from pyspark.sql.types import IntegralType

from tallyhouse.functions.bitmaps import bit_mask_sql, word_index_sql
from tallyhouse.session import get_setting_in_bytes

# The broadcast threshold has to allow for inaccurate estimates. A measured size may exceed it by this factor.
_BROADCAST_THRESHOLD_MULTIPLIER = 16
_BITMAP_WORD_BYTES = 48


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a measured size is within the session's broadcast join threshold."""
    return size_in_bytes <= get_setting_in_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )


def should_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a join input of this measured size is worth broadcasting to avoid shuffling a large table."""
    return fits_broadcast(spark, size_in_bytes // _BROADCAST_THRESHOLD_MULTIPLIER)


def build_key_bitmap(batch: DataFrame, key: str) -> DataFrame | None:
    """Return a broadcast bitmap of a batch's integer keys to join on `bitmap_contains_key`, or None if too large.

    Sequential ids share bitmap words, so the bitmap has up to 64 times fewer rows than keys.
    """
    bitmap = batch.groupBy(expr(f"{word_index_sql(key)} AS _word")).agg(
        expr(f"bit_or({bit_mask_sql(key)}) AS _bits")
    )
    return (
        broadcast(bitmap)
        if should_broadcast(batch.sparkSession, bitmap.count() * _BITMAP_WORD_BYTES)
        else None
    )


def bitmap_contains_key(key: str) -> Column:
    """Return a join condition that tests whether a row from `build_key_bitmap` contains the key."""
    return expr(f"_word = {word_index_sql(key)} AND _bits & {bit_mask_sql(key)} != 0")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping only the left copy of the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def semi_join_on_key(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large table whose key occurs in a batch.

    The table is the probe side, so it is only scanned, not shuffled, whenever the keys or their bitmap can be
    broadcast. Use this to pre-filter the table before a join that has the batch on the left.
    """
    return _join_on_batch_keys(table, batch, key, "left_semi")


def anti_join_on_key(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows that `semi_join_on_key` excludes, including those with a null key."""
    return _join_on_batch_keys(table, batch, key, "left_anti")


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, on: str, since: str
) -> DataFrame:
    """Join each row to the latest `history` version of its key dated on or before the row's date.

    `on` and `since` are the date columns of `df` and `history`, which must have at most one version per key and day.
    Rows that precede all versions get nulls. The lookup runs over distinct dates rather than rows, so each window
    partition holds at most two rows per day, even for a hot key.
    """
    value_columns = [name for name in history.columns if name not in (key, since)]
    versions = history.select(
        key, col(since).alias(on), struct(*value_columns).alias("_entry")
    )
    lookup_dates = df.select(key, on).distinct()
    is_lookup = col("_entry").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(on, is_lookup)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_values = (
        versions.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_latest", last("_entry", ignorenulls=True).over(running_window))
        .filter(is_lookup)
        .select(key, on, "_latest.*")
    )
    return df.join(as_of_values, [key, on], "left")


def _join_on_batch_keys(
    table: DataFrame, batch: DataFrame, key: str, how: str
) -> DataFrame:
    """Semi or anti join on a bitmap, or else on deduplicated keys, as Spark cannot split a hot key on the right side."""
    has_integer_keys = all(
        isinstance(side.select(key).schema[0].dataType, IntegralType)
        for side in (table, batch)
    )
    if has_integer_keys and (bitmap := build_key_bitmap(batch, key)) is not None:
        return table.join(bitmap, bitmap_contains_key(key), how).select(
            key, *table.drop(key).columns
        )
    return table.join(batch.select(key).distinct(), key, how)
