"""Row numbers, running totals and lag without sorting a whole table, or a hot key, in one task.

A window function processes each window partition in one task. These operators instead range-partition the rows
evenly, compute within each partition, and add offsets aggregated from the preceding partitions.

The sort order must be total, as ties are numbered nondeterministically. The partitions are materialized to shared
storage before use, so executor loss cannot move a row to another partition between two reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import MAX_PREC, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from tallyhouse.functions.columns import array_literal
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.scratch import materialize_with_metrics

SortOrder = Sequence[Column | str]

_PARTITION_ID_COL = "_block"
_ROW_OFFSET_COL = "_place"

# `monotonically_increasing_id` stores the zero-based row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last. Spark compares strings by their UTF-8 bytes."""
    return [asc_nulls_last(name) for name in columns]


def with_row_number(
    df: DataFrame, order_by: SortOrder, name: str, first: int = 1
) -> DataFrame:
    """Add a bigint column of consecutive row numbers, ordered by `order_by` and starting at `first`."""
    partitioned, max_partition_id = _sort_into_partitions(df, order_by)
    (partition_offset,) = _compute_partition_offsets(
        partitioned, max_partition_id, [lit(1)]
    )
    return partitioned.withColumn(
        name, partition_offset + col(_ROW_OFFSET_COL) + first
    ).drop(_PARTITION_ID_COL, _ROW_OFFSET_COL)


def with_running_totals(
    df: DataFrame, order_by: SortOrder, **amounts: Column
) -> DataFrame:
    """Add an inclusive running total column for each named amount. Amounts must not be null."""
    partitioned, max_partition_id = _sort_into_partitions(df, order_by)
    offsets = dict(
        zip(
            amounts,
            _compute_partition_offsets(
                partitioned, max_partition_id, list(amounts.values())
            ),
        )
    )
    running_window = (
        Window.partitionBy(_PARTITION_ID_COL)
        .orderBy(_ROW_OFFSET_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: offsets[name] + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return partitioned.withColumns(totals).drop(_PARTITION_ID_COL, _ROW_OFFSET_COL)


def with_grouped_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    name: str,
    group_total: str | None = None,
) -> DataFrame:
    """Add a running total per group of `keys`, and optionally each group's total in a column named by `group_total`."""
    partitioned, _ = _sort_into_partitions(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, _PARTITION_ID_COL)
        .agg(F.sum(amount).alias("_part"))
        .withColumn(
            "_carried",
            F.sum("_part").over(group_window.orderBy(_PARTITION_ID_COL)) - col("_part"),
        )
    )
    if group_total:
        offsets = offsets.withColumn(group_total, F.sum("_part").over(group_window))
    running_window = (
        Window.partitionBy(*keys, _PARTITION_ID_COL)
        .orderBy(_ROW_OFFSET_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        null_safe_join(partitioned, offsets, [*keys, _PARTITION_ID_COL])
        .withColumn(name, col("_carried") + F.sum(amount).over(running_window))
        .drop(_PARTITION_ID_COL, _ROW_OFFSET_COL, "_part", "_carried")
    )


def with_lag(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    value: Column,
    name: str,
    chunk_rows: int = 10_000,
) -> DataFrame:
    """Add a skew-safe `lag` column: `value` from the previous row with the same key, or null for the first row.

    The window runs over chunks of `chunk_rows` consecutive rows. The last row of each chunk is copied into the next
    so that `lag` works across chunk boundaries.
    """
    numbered = with_row_number(df, [key, *order_by], "_position", first=0)
    row_chunk = expr(f"_position div {chunk_rows}")
    next_row_chunk = expr(f"(_position + 1) div {chunk_rows}")
    return (
        numbered.withColumn("_chunk", explode(sequence(row_chunk, next_row_chunk)))
        .withColumn(
            name,
            lag(value).over(Window.partitionBy(key, "_chunk").orderBy("_position")),
        )
        .filter(col("_chunk") == row_chunk)
        .drop("_position", "_chunk")
    )


def _sort_into_partitions(df: DataFrame, order_by: SortOrder) -> tuple[DataFrame, int]:
    """Return the sorted, range-partitioned rows with their partition id and row offset, and the highest partition id."""
    position_columns = {
        _PARTITION_ID_COL: spark_partition_id(),
        _ROW_OFFSET_COL: monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
    }
    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(position_columns)
    )
    partitioned, metrics = materialize_with_metrics(
        sorted_df, last_block=F.max(_PARTITION_ID_COL)
    )
    return partitioned, metrics["last_block"] or 0


def _compute_partition_offsets(
    partitioned: DataFrame, max_partition_id: int, amounts: Sequence[Column]
) -> list[Column]:
    """Sum each amount over all preceding partitions. Collects at most one row per shuffle partition to the driver."""
    if max_partition_id == 0:
        return [lit(0)] * len(amounts)
    summary = partitioned.groupBy(_PARTITION_ID_COL).agg(
        *(F.sum(amount).alias(f"_{i}") for i, amount in enumerate(amounts))
    )
    summary_rows = summary.collect()
    offsets = []
    for field in summary.schema[1:]:
        totals = {row[_PARTITION_ID_COL]: row[field.name] for row in summary_rows}
        with localcontext(prec=MAX_PREC):
            prefix_sums = list(
                accumulate(
                    (
                        totals.get(partition_id, 0)
                        for partition_id in range(max_partition_id)
                    ),
                    initial=0,
                )
            )
        offsets.append(
            array_literal(prefix_sums, field.dataType.simpleString())[
                col(_PARTITION_ID_COL)
            ]
        )
    return offsets
