"""Jobs that process arrivals in numbered batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.columns import any_null
from tallyhouse.models.staging import stage_sales
from tallyhouse.models.suite import REQUIRED_SALE_FIELDS
from tallyhouse.operators.incremental import (
    filter_after_high_water_mark,
    get_latest_per_key,
)
from tallyhouse.operators.joins import semi_join_on_key
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.plans.upserts import (
    high_water_mark,
    materialize_batch,
    get_sales_after_watermark,
    find_existing_keys,
    swap_rows,
    upsert_table,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.parquet_files import NO_SHUFFLE, Partition
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import ARRIVALS, BOOLEAN, FACT, INT, LONG, RAW, STAGING, Table

QUARANTINED_BATCHES = ARRIVALS.extended("held_batches")
BATCH_AUDIT = Table(
    "batch_audit",
    {
        "batch_no": INT,
        "row_count": LONG,
        "repeated_ids": LONG,
        "null_rows": LONG,
        "published": BOOLEAN,
        "table_rows": LONG,
    },
)

# Checkpoint keys: the last batch written to staging, and the partitions not yet synced to the fact table.
LAST_STAGED_BATCH = "last_staged_batch"
PENDING_FACT_PARTITIONS = "fact_parts_due"


def audit_and_publish(warehouse: Warehouse, arrivals: DataFrame) -> DataFrame:
    """Upsert batches that pass the source checks into the raw table, and quarantine the rest in `held_batches`.

    A batch fails if it has a duplicate sale id or a null required field. Batches are validated independently, so all
    are audited in one pass and the table is rewritten once, with later batches taking precedence. Returns the
    `batch_audit` table, where `table_rows` is the raw table's row count after each batch.
    """
    with warehouse.draft() as draft, scratch_scope(warehouse.spark):
        existing_rows = draft.read(RAW)
        rows = materialize(arrivals.distinct())
        audit = materialize(_audit_batches(rows))
        valid_rows = rows.join(audit.filter("published"), "batch_no", "left_semi")
        latest_sales = materialize_batch(
            RAW, get_latest_per_key(valid_rows, ["saleid"], ["batch_no"])
        )
        matched_keys = find_existing_keys(draft, RAW, latest_sales)
        run_concurrently(
            warehouse.spark,
            lambda: swap_rows(draft, RAW, matched_keys, latest_sales.rows),
            lambda: draft.append(
                QUARANTINED_BATCHES,
                _get_rows_to_quarantine(draft.read(QUARANTINED_BATCHES), rows, audit),
            ),
            lambda: draft.replace(
                BATCH_AUDIT,
                _with_table_row_count(
                    audit, valid_rows, matched_keys.rows, existing_rows.count()
                ),
            ),
        )
        return draft.publish().read(BATCH_AUDIT)


def run_batches(
    warehouse: Warehouse, arrivals: DataFrame, stop_after_staging: int | None = None
) -> None:
    """Process pending batches in order, incrementally updating staging and then the fact table.

    Every table write is published together with its checkpoint, so the job can resume from warehouse state alone after
    a stop or crash at any point. `stop_after_staging` is a batch number at which to stop before updating the fact table.

    Successive batches tend to update a few sales in the same large partitions. When several batches are pending, the
    first run therefore moves every sale they might replace into separate folders. All other existing folders are then
    known to be unaffected, so the runs neither scan them for matches nor rewrite them.
    """
    _sync_fact_from_staging(warehouse, set())
    last_staged = warehouse.release().progress.get(LAST_STAGED_BATCH)
    pending_arrivals = (
        arrivals
        if last_staged is None
        else arrivals.filter(col("batch_no") > last_staged)
    )
    batch_numbers = sorted(
        number for (number,) in pending_arrivals.select("batch_no").distinct().collect()
    )
    watermark, unaffected_folders = None, set()
    for batch_no in batch_numbers:
        with warehouse.draft() as draft, scratch_scope(warehouse.spark):
            if batch_no == batch_numbers[0] and len(batch_numbers) > 1:
                watermark = high_water_mark(draft)
                # The high-water mark never decreases, so rows filtered out now cannot qualify in a later run.
                unaffected_folders = _isolate_affected_sales(
                    draft,
                    filter_after_high_water_mark(pending_arrivals, "date", watermark),
                )
            watermark = _stage_batch(
                draft,
                batch_no,
                arrivals.filter(col("batch_no") == batch_no),
                watermark,
                unaffected_folders,
            )
            draft.publish()
        if batch_no == stop_after_staging:
            return
        unaffected_folders = _sync_fact_from_staging(warehouse, unaffected_folders)


def _isolate_affected_sales(draft: Draft, arrivals: DataFrame) -> set[str]:
    """Move staged sales that match the arrivals into separate folders, and return the unaffected folders."""
    incoming_keys = materialize_batch(
        STAGING, stage_sales(arrivals).select("sale_id", "sale_date")
    )
    matched_keys = find_existing_keys(draft, STAGING, incoming_keys)
    if not matched_keys.count:
        return set(draft.paths(STAGING))
    affected_sales = semi_join_on_key(
        draft.read_parts(STAGING, matched_keys.parts), matched_keys.rows, "sale_id"
    )
    swap_rows(draft, STAGING, matched_keys, affected_sales.limit(0), NO_SHUFFLE)
    unaffected_folders = set(draft.paths(STAGING))
    draft.append(STAGING, affected_sales)
    return unaffected_folders


def _stage_batch(
    draft: Draft,
    batch_no: int,
    rows: DataFrame,
    mark: date | None,
    unaffected_folders: set[str],
) -> date | None:
    """Upsert the rows after the high-water mark, update the checkpoint, and return the next high-water mark."""
    sales = get_sales_after_watermark(draft, rows, mark=mark)
    with draft.sparing(STAGING, unaffected_folders):
        upsert_table(draft, STAGING, sales)
    draft.progress[LAST_STAGED_BATCH] = batch_no
    draft.progress[PENDING_FACT_PARTITIONS] = sorted(
        draft.parts_changed_since(STAGING, draft.base)
    )
    return sales.next_mark


def _sync_fact_from_staging(
    warehouse: Warehouse, unaffected_folders: set[str]
) -> set[str]:
    """Copy the changed partitions from staging to the fact table.

    Reprocessing the batch instead would drop its rows, since the high-water mark has already advanced. An unaffected
    folder is copied only the first time its partition changes. Returns the unaffected folders and their copies.
    """
    with warehouse.draft() as draft:
        if partitions := set(
            map(tuple, draft.progress.pop(PENDING_FACT_PARTITIONS, []))
        ):
            unaffected_folders = unaffected_folders | _copy_unaffected_folders(
                draft, partitions, unaffected_folders
            )
            with draft.sparing(STAGING, unaffected_folders), draft.sparing(
                FACT, unaffected_folders
            ):
                draft.replace_parts(
                    FACT, draft.read_parts(STAGING, partitions), partitions, NO_SHUFFLE
                )
        draft.publish()
    return unaffected_folders


def _copy_unaffected_folders(
    draft: Draft, parts: set[Partition], unaffected_folders: set[str]
) -> set[str]:
    """Overwrite fact partitions with their unaffected staging folders unless already copied, and return the new paths."""
    uncopied_partitions = parts - {
        partition
        for path, partition in draft.paths(FACT).items()
        if path in unaffected_folders
    }
    folders = {
        path: partition
        for path, partition in draft.paths(STAGING).items()
        if path in unaffected_folders and partition in uncopied_partitions
    }
    if folders:
        draft.replace_parts(
            FACT,
            draft.read_folders(STAGING, folders),
            set(folders.values()),
            NO_SHUFFLE,
        )
    return draft.paths(FACT).keys() - draft.base.paths(FACT).keys()


def _audit_batches(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("batch_no", "saleid")
        .agg(
            count("*").alias("rows"),
            count_if(any_null(REQUIRED_SALE_FIELDS)).alias("null_rows"),
        )
        .groupBy("batch_no")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if(col("rows") > 1).alias("repeated_ids"),
            F.sum("null_rows").alias("null_rows"),
        )
        .withColumn("published", (col("repeated_ids") == 0) & (col("null_rows") == 0))
    )


def _get_rows_to_quarantine(
    quarantined_rows: DataFrame, rows: DataFrame, audit: DataFrame
) -> DataFrame:
    rejected_rows = rows.join(audit.filter(~col("published")), "batch_no", "left_semi")
    return rejected_rows.join(quarantined_rows, "arrival_id", "left_anti")


def _with_table_row_count(
    audit: DataFrame,
    valid_rows: DataFrame,
    matched_keys: DataFrame,
    initial_row_count: int,
) -> DataFrame:
    insert_counts = (
        valid_rows.groupBy("saleid")
        .agg(F.min("batch_no").alias("batch_no"))
        .join(matched_keys, "saleid", "left_anti")
        .groupBy("batch_no")
        .agg(count("*").alias("new_ids"))
    )
    batch_stats = audit.join(insert_counts, "batch_no", "left").fillna({"new_ids": 0})
    running_totals = with_running_totals(
        batch_stats, ["batch_no"], gained=col("new_ids")
    )
    return running_totals.withColumn("table_rows", col("gained") + initial_row_count)
