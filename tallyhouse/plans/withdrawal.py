"""Roll back a bad batch from the staging, fact and monthly tables after later batches have been loaded."""

from __future__ import annotations

from functools import partial
from heapq import nlargest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.money import or_zero
from tallyhouse.models.staging import stage_sales
from tallyhouse.operators.incremental import get_latest_per_key
from tallyhouse.operators.joins import semi_join_on_key
from tallyhouse.plans.monthly import recompute_months
from tallyhouse.plans.upserts import StoredBatch, materialize_batch, swap_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.parquet_files import id_block_expr
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import FACT, INT, MONEY, STAGING, TEXT, Table

_FACT_FIELD_TYPES = {
    name: data_type
    for name, data_type in FACT.types.items()
    if name not in ("sale_id", "total")
}
WITHDRAWN_SALES = Table(
    "withdrawn_sales",
    {
        "batch_no": INT,
        "sale_id": FACT.types["sale_id"],
        "action": TEXT,
        **_FACT_FIELD_TYPES,
        "revenue_change": MONEY,
    },
)

# Checkpoint key: the numbers of all withdrawn batches.
WITHDRAWN_BATCHES = "withdrawn_batches"

# Each gap adds a predicate evaluated on every scanned row, so only the largest few are worth skipping.
_MAX_SKIPPED_GAPS = 8


def withdraw_batch(
    warehouse: Warehouse, batch_no: int, originals: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Idempotently roll back a batch from the staging, fact and monthly tables, as if it had never been loaded.

    The warehouse must contain the raw `originals` with all `arrivals` upserted. A sale whose latest version came from
    the batch is `restored` to its latest remaining version, or `deleted` if there is none. Returns those sales as
    recorded in `withdrawn_sales`.
    """
    in_batch = col("batch_no") == batch_no
    with warehouse.draft() as draft, scratch_scope(warehouse.spark):
        already_withdrawn = draft.progress.get(WITHDRAWN_BATCHES, [])
        if batch_no not in already_withdrawn:
            active_arrivals = stage_sales(
                arrivals.filter(~col("batch_no").isin(already_withdrawn)),
                "arrival_id",
                "batch_no",
            )
            history = materialize(
                semi_join_on_key(
                    active_arrivals, active_arrivals.filter(in_batch), "sale_id"
                )
            )
            withdrawn = materialize_batch(
                STAGING,
                get_latest_per_key(history, ["sale_id"], ["arrival_id"]).filter(
                    in_batch
                ),
            )
            restored_sales = materialize(
                _surviving_versions(
                    withdrawn, stage_sales(originals), history.filter(~in_batch)
                )
            )
            run_concurrently(
                warehouse.spark,
                *(
                    partial(swap_rows, draft, table, withdrawn, restored_sales)
                    for table in (STAGING, FACT)
                ),
                lambda: draft.append(
                    WITHDRAWN_SALES,
                    _compute_withdrawal_outcomes(withdrawn, restored_sales),
                ),
            )
            recompute_months(draft, draft.changed_months(FACT))
            draft.progress[WITHDRAWN_BATCHES] = [*already_withdrawn, batch_no]
        return draft.publish().read(WITHDRAWN_SALES).filter(in_batch).drop("batch_no")


def _surviving_versions(
    withdrawn: StoredBatch, originals: DataFrame, other_arrivals: DataFrame
) -> DataFrame:
    # One old sale can widen the id range to the whole table. Filter out the gaps so Parquet skips their row groups.
    for gap_start, gap_end in _find_largest_id_gaps(withdrawn.rows):
        originals = originals.filter(
            (col("sale_id") <= gap_start) | (col("sale_id") >= gap_end)
        )
    versions = other_arrivals.unionByName(
        originals.filter(withdrawn.in_key_range), allowMissingColumns=True
    )
    candidates = versions.withColumn("arrived", col("arrival_id").isNotNull()).fillna(
        {"arrival_id": 0}
    )
    return get_latest_per_key(
        semi_join_on_key(candidates, withdrawn.rows, "sale_id"),
        ["sale_id"],
        ["arrived", "arrival_id"],
    )


def _find_largest_id_gaps(sales: DataFrame) -> list[tuple[int, int]]:
    """Return the largest sale id gaps between id blocks as exclusive bounds. Only one row per block is collected."""
    sales_by_block = sales.groupBy(id_block_expr(STAGING))
    id_ranges = sales_by_block.agg(
        F.min("sale_id").alias("lowest"), F.max("sale_id").alias("highest")
    ).collect()
    starts = sorted(id_range.lowest for id_range in id_ranges)
    ends = sorted(id_range.highest for id_range in id_ranges)
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if end + 1 < start]
    return nlargest(_MAX_SKIPPED_GAPS, gaps, key=lambda gap: gap[1] - gap[0])


def _compute_withdrawal_outcomes(
    withdrawn: StoredBatch, restored_sales: DataFrame
) -> DataFrame:
    before = withdrawn.rows.select(
        "batch_no", "sale_id", col("total").alias("withdrawn_total")
    )
    after = restored_sales.select(*FACT.columns, lit("restored").alias("action"))
    revenue_change = or_zero(col("total")) - or_zero(col("withdrawn_total"))
    return (
        before.join(after, "sale_id", "left")
        .fillna({"action": "deleted"})
        .withColumn("revenue_change", revenue_change)
    )
