"""Upsert rows into a table, rewriting only the affected partitions (by month and id block)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.functions.time import month_number
from tallyhouse.models.staging import stage_latest
from tallyhouse.operators.incremental import filter_after_high_water_mark
from tallyhouse.operators.joins import (
    fits_broadcast,
    bitmap_contains_key,
    build_key_bitmap,
)
from tallyhouse.operators.keys import find_common_keys
from tallyhouse.sources.parquet_files import (
    NO_SHUFFLE,
    SHUFFLE_BY_MONTH,
    NO_MONTH,
    YEAR_MONTH,
    WriteLayout,
    Partition,
    decode_partitions,
    id_block_expr,
    repartition_by_month,
    month_partition_expr,
    collect_partitions_expr,
)
from tallyhouse.sources.scratch import materialize_with_metrics
from tallyhouse.sources.warehouse import Draft, Release
from tallyhouse.tables import RAW, STAGING, Table

_KEY_BYTES = 8


@dataclass(frozen=True)
class StoredBatch:
    """Rows materialized in scratch space or in a table's folders, along with their statistics.

    `in_key_range` is a predicate that matches every key in the batch. Pushed down to a table scan, it lets Parquet
    skip row groups outside the key range, which for new ids is nearly all of them. For sales selected by high-water
    mark, `next_mark` is the high-water mark of staging once the batch is loaded.
    """

    rows: DataFrame
    count: int
    parts: frozenset[Partition]
    in_key_range: Column
    next_mark: date | None = None

    @property
    def months(self) -> frozenset[int]:
        return frozenset(month for month, _ in self.parts)

    def possible_matches(self, release: Release, table: Table) -> DataFrame:
        """Return existing rows that may match the batch's keys, reading only the id blocks those keys fall in."""
        return release.read_blocks(table, {block for _, block in self.parts}).filter(
            self.in_key_range
        )


def materialize_batch(
    table: Table, rows: DataFrame, month: Column | None = None
) -> StoredBatch:
    """Materialize rows for `table`. Pass `month` if they lack the column the month partition is derived from."""
    return _batch_from_metrics(
        table, *materialize_with_metrics(rows, **_build_batch_metrics(table, month))
    )


def batch_from_stored_rows(table: Table, rows: DataFrame) -> StoredBatch:
    """Build a batch from rows read directly from warehouse folders. Folders are immutable, so no copy is needed."""
    metric_exprs = (
        expr.alias(name) for name, expr in _build_batch_metrics(table).items()
    )
    return _batch_from_metrics(table, rows, rows.agg(*metric_exprs).first().asDict())


def _build_batch_metrics(
    table: Table, month: Column | None = None
) -> dict[str, Column]:
    return {
        "count": F.count("*"),
        "parts": collect_partitions_expr(
            month_partition_expr(table) if month is None else month,
            id_block_expr(table),
        ),
        "lowest": F.min(table.key),
        "highest": F.max(table.key),
    }


def _batch_from_metrics(table: Table, rows: DataFrame, metrics: dict) -> StoredBatch:
    in_key_range = col(table.key).between(metrics["lowest"], metrics["highest"])
    return StoredBatch(
        rows, metrics["count"], decode_partitions(metrics["parts"]), in_key_range
    )


def high_water_mark(
    release: Release, table: Table = STAGING, date_column: str = "sale_date"
) -> date | None:
    """Return the maximum date in a table, or None if it is empty. Only the latest month partition is read."""
    latest_month = release.months(table)[-1:]
    return (
        release.read(table, latest_month).agg(F.max(date_column)).first()[0]
        if latest_month
        else None
    )


def get_sales_after_watermark(
    release: Release,
    source: DataFrame | None,
    lookback_days: int = 0,
    version: str | None = "arrival_id",
    mark: date | None = None,
) -> StoredBatch:
    """Return the sales in `source` dated after the staging high-water mark, in the staging schema.

    Earlier rows are ignored unless they fall within `lookback_days`. Sales are deduplicated by keeping the row with
    the highest `version`; pass None if the source has one row per sale. If `source` is None, the raw table is read
    with earlier month partitions pruned. Pass a known `mark` to avoid looking it up in staging.
    """
    mark = mark or high_water_mark(release)
    if source is None:
        first_month = (
            month_number(mark - min(timedelta(lookback_days), mark - date.min))
            if mark
            else NO_MONTH
        )
        source = release.read(
            RAW, [month for month in release.months(RAW) if month >= first_month]
        )
    recent_rows = filter_after_high_water_mark(source, "date", mark, lookback_days)
    sales = stage_latest(recent_rows, version).select(*STAGING.columns)
    observation = Observation()
    batch = materialize_batch(
        STAGING, sales.observe(observation, F.max("sale_date").alias("latest"))
    )
    # With a lookback, a correction can backdate the latest sale, so the next high-water mark must come from staging.
    return (
        batch
        if lookback_days
        else replace(batch, next_mark=observation.get["latest"] or mark)
    )


def upsert_table(draft: Draft, table: Table, batch: StoredBatch) -> StoredBatch:
    """Upsert a batch on the table's key, and return the keys of the replaced rows."""
    matched_keys = find_existing_keys(draft, table, batch)
    swap_rows(draft, table, matched_keys, batch.rows)
    return matched_keys


def find_existing_keys(
    release: Release, table: Table, batch: StoredBatch
) -> StoredBatch:
    """Return the batch keys that already exist in the table, with the partitions they are stored in."""
    candidate_rows = batch.possible_matches(release, table)
    matched_keys = find_common_keys(
        candidate_rows,
        batch.rows,
        table.key,
        month_partition_expr(table).alias(YEAR_MONTH),
    )
    return materialize_batch(table, matched_keys, col(YEAR_MONTH))


def swap_rows(
    draft: Draft,
    table: Table,
    old: StoredBatch,
    new: DataFrame,
    layout: WriteLayout = SHUFFLE_BY_MONTH,
) -> None:
    """Delete the rows matching the keys of `old` from the partitions in `old.parts`, and insert the `new` rows.

    Partitions with deletes are rewritten, or dropped if left empty; partitions with only inserts get a new file.
    If the old keys or their bitmap can be broadcast, the retained rows are rewritten without a shuffle.
    `layout` indicates whether the new rows are already partitioned by month.
    """
    new = new.select(*table.columns)
    if not old.parts:
        draft.append(table, new, layout)
        return
    existing_rows = draft.read_parts(table, old.parts)
    delete_keys = old.rows.select(table.key)
    if fits_broadcast(draft.spark, old.count * _KEY_BYTES):
        retained_rows = existing_rows.join(
            broadcast(delete_keys), table.key, "left_anti"
        )
    elif (key_bitmap := build_key_bitmap(delete_keys, table.key)) is not None:
        retained_rows = existing_rows.join(
            key_bitmap, bitmap_contains_key(table.key), "left_anti"
        )
    else:
        draft.replace_parts(
            table,
            existing_rows.join(delete_keys, table.key, "left_anti").unionByName(new),
            old.parts,
        )
        return
    insert_rows = repartition_by_month(table, new) if layout.shuffle else new
    draft.replace_parts(
        table, retained_rows.unionByName(insert_rows), old.parts, NO_SHUFFLE
    )


def with_upsert_action(
    batch: StoredBatch, matched_keys: StoredBatch, key: str = "sale_id"
) -> DataFrame:
    """Return the rows of an upserted batch with an `action` column set to `update` or `insert`."""
    updates = matched_keys.rows.select(key, lit("update").alias("action"))
    return batch.rows.join(updates, key, "left").fillna({"action": "insert"})
