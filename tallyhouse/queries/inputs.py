"""Query helpers for reading input tables and loading them into a scratch warehouse."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.models.staging import stage_sales
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.build import BuildOptions, Mode, build_warehouse
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.line_archive import restore_files
from tallyhouse.sources.parquet_files import (
    SHUFFLE_BY_MONTH,
    WriteLayout,
    choose_copy_layout,
)
from tallyhouse.sources.scratch import runs_on_one_machine, new_scratch_path
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import (
    ARRIVALS,
    BRANDS,
    CATEGORIES,
    EXPORT_LINES,
    PRODUCTS,
    RAW,
    RETAILERS,
    STORED_BRANDS,
    STORED_CATEGORIES,
    STORED_PRODUCTS,
    STORED_RETAILERS,
    Table,
)

FULL_LOAD_DATE = date(2024, 1, 1)
INCREMENTAL_LOAD_DATE = date(2024, 3, 11)

JDBC_URL_SETTING = "spark.tallyhouse.jdbc.url"

_STORED_DIMENSIONS = {
    BRANDS: STORED_BRANDS,
    CATEGORIES: STORED_CATEGORIES,
    PRODUCTS: STORED_PRODUCTS,
    RETAILERS: STORED_RETAILERS,
}


def read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table with staging column names."""
    return stage_sales(read_table(spark, data_dir, RAW))


def read_staged_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrivals with staging column names, keeping `arrival_id`."""
    return stage_sales(read_table(spark, data_dir, ARRIVALS), "arrival_id")


def read_stored_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: Table
) -> dict[Table, DataFrame]:
    """Read the given dimension tables as persisted by previous runs."""
    return {
        table: read_table(spark, data_dir, _STORED_DIMENSIONS[table])
        for table in dimensions
    }


def create_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived export's CSV files to a scratch folder and return its path."""
    folder = new_scratch_path(spark, "export")
    restore_files(read_table(spark, data_dir, EXPORT_LINES), folder)
    return folder


def create_scratch_warehouse(
    spark: SparkSession,
    tables: dict[Table, DataFrame] | None = None,
    copies: dict[Table, DataFrame] | None = None,
) -> Warehouse:
    """Create a warehouse in scratch space with the given tables. `copies` holds sales read directly from files."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    draft = warehouse.draft()

    def copy_table(table: Table, sales: DataFrame) -> None:
        draft.replace(table, sales, choose_copy_layout(table, sales))

    run_concurrently(
        spark,
        *(partial(copy_table, table, sales) for table, sales in (copies or {}).items()),
        *(partial(draft.replace, table, df) for table, df in (tables or {}).items()),
    )
    draft.publish()
    return warehouse


def create_warehouse_with_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with a copy of the raw table in `data_dir`."""
    return create_scratch_warehouse(
        spark, copies={RAW: read_table(spark, data_dir, RAW)}
    )


def build_scratch_warehouse(
    spark: SparkSession, data_dir: str, sales: DataFrame | None = None
) -> Warehouse:
    """Seed a scratch warehouse with the stored dimensions, then build the other models from `sales` or the raw table."""
    warehouse = create_scratch_warehouse(
        spark, read_stored_dimensions(spark, data_dir, *_STORED_DIMENSIONS)
    )
    source = read_table(spark, data_dir, RAW) if sales is None else sales
    build_warehouse(
        warehouse, source, FULL_LOAD_DATE, BuildOptions(Mode.MISSING_ONLY, gate=False)
    )
    return warehouse


def write_and_read_table(
    table: Table, df: DataFrame, layout: WriteLayout = SHUFFLE_BY_MONTH
) -> DataFrame:
    """Write `df` to a table in a scratch warehouse and read it back."""
    draft = create_scratch_warehouse(df.sparkSession).draft()
    draft.replace(table, df, layout)
    return draft.publish().read(table)


def create_embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new scratch Derby database, with its log alongside. Only this process can open it."""
    location = urlparse(new_scratch_path(spark, "database"))
    if not runs_on_one_machine(spark) or location.scheme not in ("", "file"):
        raise ValueError(
            f"set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    folder = Path(location.path)
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", str(folder.parent / "derby.log")
    )
    return f"jdbc:derby:{folder};create=true"


def union_by_dimension(**results: DataFrame) -> DataFrame:
    """Union the results, adding a `dimension` label and renaming each one's first column (its id) to `member_id`."""
    return union_all(
        df.select(
            lit(dimension).alias("dimension"),
            col(df.columns[0]).alias("member_id"),
            *df.columns[1:],
        )
        for dimension, df in results.items()
    )
