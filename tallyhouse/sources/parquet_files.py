"""Write tables as Parquet, partitioned by month and id block and sorted for lookups."""

from __future__ import annotations

from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    collect_set,
    count,
    expr,
    lit,
    posexplode,
    spark_partition_id,
)

from tallyhouse.session import small_tasks
from tallyhouse.tables import Table

YEAR_MONTH = "year_month"
ID_BLOCK = "id_block"
NO_MONTH = 0
ROWS_PER_PAGE = 1_000

# (month, id block): the smallest unit that an update rewrites.
Partition = tuple[int, int]

# Late-arriving and undated sales produce extra small files. Allow a few per task, plus more in proportion to the
# row count. Above that threshold, a shuffle is cheaper.
_EXTRA_FILES_PER_TASK = 8
_ROWS_PER_EXTRA_FILE = 10_000

# Id ranges map to blocks round-robin, so that sparse ids cannot each create a partition.
_BLOCKS_PER_MONTH = 256
_PAGES_PER_STRIPE = 8

# Parquet falls back to plain encoding once a dictionary is full. The 1 MB default holds only about 40,000 names.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 8 * 2**20,
}


@dataclass(frozen=True)
class WriteLayout:
    """File layout options for writing a month-partitioned table.

    Rows are shuffled by month to produce fewer, larger files. Rows read from another month-partitioned table are
    already grouped and need no `shuffle`. `sort_by` overrides the table's sort columns.
    """

    shuffle: bool = True
    sort_by: tuple[str, ...] = ()
    rows_per_page: int = ROWS_PER_PAGE


SHUFFLE_BY_MONTH = WriteLayout()
NO_SHUFFLE = WriteLayout(shuffle=False)


def month_partition_expr(table: Table) -> Column:
    """Return the month partition expression for `table`."""
    return expr(f"coalesce({table.month or 'NULL'}, {NO_MONTH})")


def id_block_expr(table: Table) -> Column:
    """Return the id block expression for `table`, which evaluates to 0 if the key is absent or null."""
    return expr(
        f"int(pmod(coalesce({table.key or 'NULL'}, 0) div {table.ids_per_block}, {_BLOCKS_PER_MONTH}))"
    )


def collect_partitions_expr(month: Column, block: Column) -> Column:
    """Return an aggregate that collects distinct partitions, encoded for `decode_partitions`. Ignores null months."""
    return collect_set(month.cast("bigint") * _BLOCKS_PER_MONTH + block)


def decode_partitions(encoded_partitions: list[int]) -> frozenset[Partition]:
    return frozenset(divmod(value, _BLOCKS_PER_MONTH) for value in encoded_partitions)


def repartition_by_month(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance `df` by the month and id block of `table`. Adaptive query execution splits skewed partitions."""
    partition_exprs = {
        YEAR_MONTH: month_partition_expr(table),
        ID_BLOCK: id_block_expr(table),
    }
    return (
        df.withColumns(partition_exprs)
        .hint("rebalance", *partition_exprs)
        .drop(*partition_exprs)
    )


def choose_copy_layout(table: Table, df: DataFrame) -> WriteLayout:
    """Choose the cheaper write layout for data read from externally written files.

    Sales are mostly stored in arrival order, so few tasks share an output partition and each can write without a
    shuffle. One scan of dates and ids determines how many files a shuffle would save and whether there are enough
    tasks to keep the cores busy.
    """
    block = id_block_expr(table) if table.key in df.columns else lit(0)
    with small_tasks(df.sparkSession):
        task_count, row_count, file_count, partition_count, month_count = (
            df.groupBy(spark_partition_id())
            .agg(
                count("*").alias("rows"),
                collect_partitions_expr(month_partition_expr(table), block).alias(
                    "parts"
                ),
            )
            .select("rows", posexplode("parts").alias("place", "part"))
            .selectExpr(
                "count_if(place = 0)",
                "coalesce(sum(rows) FILTER (WHERE place = 0), 0)",
                "count(*)",
                "size(collect_set(part))",
                f"size(collect_set(part div {_BLOCKS_PER_MONTH}))",
            )
            .first()
        )
    has_enough_tasks = 2 * task_count >= min(
        df.sparkSession.sparkContext.defaultParallelism, month_count
    )
    max_extra_files = (
        _EXTRA_FILES_PER_TASK * task_count + row_count // _ROWS_PER_EXTRA_FILE
    )
    return (
        NO_SHUFFLE
        if has_enough_tasks and file_count <= partition_count + max_extra_files
        else SHUFFLE_BY_MONTH
    )


def write_parquet(
    table: Table, df: DataFrame, layout: WriteLayout, path: str
) -> tuple[int, dict[Partition, str]]:
    """Cast the table's columns to their declared types and write them to a new directory.

    Returns the row count and a mapping from each non-empty partition to its suffix under `path`.
    """
    cast_exprs = (
        f"CAST({name} AS {data_type.simpleString()}) AS {name}"
        for name, data_type in table.types.items()
    )
    df = df.selectExpr(
        *cast_exprs, *(name for name in layout.sort_by if name not in table.types)
    )
    if table.month and layout.shuffle:
        df = repartition_by_month(table, df)
    partition_exprs = {
        YEAR_MONTH: month_partition_expr(table),
        ID_BLOCK: id_block_expr(table),
    }
    observation = Observation()
    df = df.observe(
        observation,
        expr("count(*) AS rows"),
        collect_partitions_expr(*partition_exprs.values()).alias("parts"),
    )

    partition_columns = (
        [] if not table.month else [YEAR_MONTH, ID_BLOCK] if table.key else [YEAR_MONTH]
    )
    if partition_columns:
        df = _sort_for_page_skipping(
            table, df.withColumns(partition_exprs), partition_columns, layout
        ).select(*table.columns, *partition_columns)
    page_options = (
        {"parquet.page.row.count.limit": layout.rows_per_page} if table.sort_by else {}
    )
    with small_tasks(df.sparkSession) if partition_columns else nullcontext():
        df.write.partitionBy(partition_columns).options(
            **_PARQUET_WRITE_OPTIONS, **page_options
        ).parquet(path)
    partitions = sorted(decode_partitions(observation.get["parts"]))
    return observation.get["rows"], {
        partition: "".join(map("/{}={}".format, partition_columns, partition))
        for partition in partitions
    }


def _sort_for_page_skipping(
    table: Table, df: DataFrame, partition_columns: list[str], layout: WriteLayout
) -> DataFrame:
    """Sort within partitions by all lookup columns but the last, then sort each stripe (a few pages) by the last.

    Parquet stores each column's min/max per page, and Spark skips pages that cannot match. A lookup therefore reads
    a few stripes, or about one page per stripe. This requires neither a shuffle nor precomputed statistics.
    """
    if layout.sort_by or not table.sort_by:
        return df.sortWithinPartitions(
            *partition_columns, *(layout.sort_by or table.packed_by)
        )
    *leading_columns, last_column = table.sort_by
    stripe_id = expr(
        f"monotonically_increasing_id() % {2**33} div {_PAGES_PER_STRIPE * layout.rows_per_page}"
    )
    striped_df = df.sortWithinPartitions(
        *partition_columns, *leading_columns
    ).withColumn("_stripe", stripe_id)
    return striped_df.sortWithinPartitions(*partition_columns, "_stripe", last_column)
