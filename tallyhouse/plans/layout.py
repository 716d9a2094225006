"""File layout for data skipping without indexes: month partitions for date ranges, sorted pages for point lookups.

Every write sorts its own rows. Compaction merges the writes of a month and clusters them by all lookup columns.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    dayofmonth,
    inline,
    lit,
    regexp_extract,
    size,
    struct,
    xxhash64,
)

from tallyhouse.functions.sales import date_literal
from tallyhouse.functions.time import month_number
from tallyhouse.operators.z_order import with_z_order
from tallyhouse.sources.parquet_files import (
    ROWS_PER_PAGE,
    WriteLayout,
    id_block_expr,
    month_partition_expr,
)
from tallyhouse.sources.warehouse import Draft, Release
from tallyhouse.tables import DATE, FACT, MONTHLY, RAW, Table

# The columns used to look up rows in each table.
LOOKUP_COLUMNS = {
    RAW: ("productid", "retailerid", "date"),
    FACT: ("product_id", "retailer_id", "sale_date"),
    MONTHLY: ("month", "channel", "product_name", "retailer_name"),
}
ROWS_PER_FILE = 4_000_000

_MAX_BITS_PER_COLUMN = 9


def read_date_range(
    release: Release, table: Table, date_column: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the rows from `start_date` to `end_date` inclusive, pruning month partitions outside that range."""
    months = [
        month
        for month in release.months(table)
        if month_number(start_date) <= month <= month_number(end_date)
    ]
    return release.read(table, months).filter(
        col(date_column).between(date_literal(start_date), date_literal(end_date))
    )


def look_up(
    release: Release, table: Table, column: str, value: int | str | date
) -> DataFrame:
    """Return rows where `column` equals `value`. Dates and months prune partitions; other values skip Parquet pages."""
    if column not in LOOKUP_COLUMNS.get(table, ()):
        raise ValueError(f"{table.name} is not laid out for lookups by {column}")
    if isinstance(value, date):
        return read_date_range(release, table, column, value, value)
    months = [
        month
        for month in release.months(table)
        if column != "month" or month % 100 == value
    ]
    return release.read(table, months).filter(col(column) == value)


def merge_writes(
    draft: Draft, table: Table, months: Iterable[int] | None = None
) -> None:
    """Compact the month partitions that contain files from more than one write."""
    fragmented_months = [
        month
        for month in months or draft.months(table)
        if draft.write_count(table, month) > 1
    ]
    if fragmented_months:
        rows = draft.read(table, fragmented_months)
        draft.replace_months(
            table, rows if table.month else rows.hint("rebalance"), fragmented_months
        )


def cluster_table(
    draft: Draft,
    table: Table,
    months: Iterable[int] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    rows_per_page: int = ROWS_PER_PAGE,
    source: DataFrame | None = None,
) -> None:
    """Rewrite a table, or the given months of it, into a few files Z-ordered by its lookup columns.

    Parquet stores min/max statistics per row group and page, and Spark skips those that cannot match a filter.
    The rewrite also compacts the small files left by appends. If `source` is given, its rows are written instead
    of the existing ones, so a table can be clustered on its initial load.
    """
    months = draft.months(table) if months is None else list(months)
    rows = (
        draft.read(table, months) if source is None else source.select(*table.columns)
    )
    row_count, month_count = rows.agg(
        count("*"), size(collect_set(month_partition_expr(table)))
    ).first()
    # The table is already partitioned by month, so dates only need clustering by day of month.
    column_names = [name for name in LOOKUP_COLUMNS[table] if name != "month"]
    cluster_columns = [
        dayofmonth(name) if table.types[name] == DATE else col(name)
        for name in column_names
    ]
    num_partitions = max(
        row_count // rows_per_file + 1,
        min(month_count, draft.spark.sparkContext.defaultParallelism),
    )
    # The Z-order curve only needs slightly finer granularity than the Parquet pages.
    bits_per_column = min(
        (row_count // rows_per_page).bit_length() // len(cluster_columns) + 2,
        _MAX_BITS_PER_COLUMN,
    )
    # The last column is a tiebreaker, so rows with the same Z-value can be split across range partitions.
    partitioned_rows = with_z_order(
        rows, cluster_columns, "_z", row_count, bits_per_column
    ).repartitionByRange(
        num_partitions,
        month_partition_expr(table),
        id_block_expr(table),
        "_z",
        table.key or xxhash64(*table.columns),
    )
    draft.replace_months(
        table,
        partitioned_rows,
        months,
        WriteLayout(shuffle=False, sort_by=("_z",), rows_per_page=rows_per_page),
    )


def compute_file_stats(release: Release, table: Table) -> DataFrame:
    """Compute the exact row count, null count, minimum and maximum for each file and lookup column of a table."""
    column_stats = [
        struct(
            lit(name).alias("lookup_column"),
            count_if(col(name).isNull()).alias("null_count"),
            F.min(name).cast("string").alias("lowest"),
            F.max(name).cast("string").alias("highest"),
        )
        for name in LOOKUP_COLUMNS[table]
    ]
    partition_columns = month_partition_expr(table).alias("year_month"), id_block_expr(
        table
    ).alias("id_block")
    rows_by_file = (
        release.read(table)
        .select("*", "_metadata.file_path")
        .groupBy(*partition_columns, "file_path")
    )
    return rows_by_file.agg(
        count("*").alias("row_count"), array(*column_stats).alias("ranges")
    ).select(
        lit(table.name).alias("table_name"),
        "year_month",
        "id_block",
        regexp_extract("file_path", r"/part-(\d+)[^/]*$", 1)
        .cast("int")
        .alias("file_no"),
        "row_count",
        inline("ranges"),
    )
