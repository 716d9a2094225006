"""Type 2 slowly changing dimensions (SCD2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct, when

from tallyhouse.functions.sales import date_literal
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.scratch import materialize


def build_scd2_history(
    snapshots: DataFrame, key: str, date_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD2 versions with contiguous validity periods from one snapshot per key and day.

    A version starts whenever the attributes differ from the key's previous snapshot. Its exclusive `end_date` is the
    next version's start date. With one row per key and day, window partition size is bounded by the date range.
    """
    state = struct(*attributes)
    window = Window.partitionBy(key).orderBy(date_column)
    changes = snapshots.withColumn(
        "_is_start", ~state.eqNullSafe(lag(state).over(window))
    ).filter("_is_start")
    return changes.select(
        key,
        row_number().over(window).alias("version_no"),
        *attributes,
        col(date_column).alias("start_date"),
        lead(date_column).over(window).alias("end_date"),
    ).withColumn("is_current", col("end_date").isNull())


def merge_scd2(
    dimension: DataFrame,
    incoming: DataFrame,
    key: str,
    attributes: Sequence[str],
    change_date: date,
) -> DataFrame:
    """Merge `incoming`, which has one row per non-null key, into an SCD2 dimension and return the full dimension.

    Current rows whose attributes changed are expired on `change_date`, and a new version is inserted for each
    incoming row that matches no current row. The merge is idempotent and never deletes rows.
    """
    incoming = materialize(incoming.select(key, *attributes))
    is_outdated = (
        col("is_current")
        & col("_state").isNotNull()
        & ~struct(*attributes).eqNullSafe(col("_state"))
    )
    expiry_values = {
        "end_date": when(is_outdated, date_literal(change_date)).otherwise(
            col("end_date")
        ),
        "is_current": col("is_current") & ~is_outdated,
    }
    existing = dimension.join(
        incoming.select(key, struct(*attributes).alias("_state")), key, "left"
    ).withColumns(expiry_values)
    insert_values = {
        "start_date": date_literal(change_date),
        "end_date": lit(None).cast("date"),
        "is_current": lit(True),
    }
    inserts = null_safe_join(
        incoming, dimension.filter("is_current"), [key, *attributes], "left_anti"
    )
    return existing.select(*dimension.columns).unionByName(
        inserts.withColumns(insert_values).select(*dimension.columns)
    )
