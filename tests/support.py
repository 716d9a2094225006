"""Helpers for building small test tables and comparing results. All test data is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse import tables
from tallyhouse.models.staging import stage_sales
from tallyhouse.sources.warehouse import Release, Warehouse
from tallyhouse.tables import RAW, Table

INPUT_TABLES = (
    tables.EXPORT_LINES,
    tables.DELIVERIES,
    tables.FEED,
    tables.RAW,
    tables.ARRIVALS,
    tables.STORED_BRANDS,
    tables.STORED_CATEGORIES,
    tables.STORED_PRODUCTS,
    tables.STORED_RETAILERS,
)


def sale(saleid: int | None, **changes) -> dict:
    """Build a typed sale row whose defaults pass every check. Price and date may be passed as strings."""
    row = {
        "saleid": saleid,
        "productid": 10,
        "productname": "Lamp",
        "brand": "Acme",
        "category": "Home",
        "retailerid": 5,
        "retailername": "Shop",
        "channel": "Offline",
        "location": "Paris",
        "quantity": 2,
        "price": "9.99",
        "date": "2024-02-24",
        **changes,
    }
    parsers = {
        "price": Decimal,
        "date": date.fromisoformat,
        "loaded_at": datetime.fromisoformat,
    }
    return row | {
        name: parse(row[name])
        for name, parse in parsers.items()
        if isinstance(row.get(name), str)
    }


def arrival(arrival_id: int, saleid: int, **changes) -> dict:
    return sale(
        saleid,
        **{
            "arrival_id": arrival_id,
            "batch_no": 1,
            "loaded_at": "2024-03-01 12:00",
            **changes,
        },
    )


def record(saleid: object, **changes) -> dict:
    """Build a `sale` row with non-null values converted to strings, then apply `changes`."""
    fields = {
        name: None if value is None else str(value)
        for name, value in sale(saleid).items()
    }
    return fields | changes


def csv_line(saleid: object, **changes) -> str:
    return ",".join(value or "" for value in record(saleid, **changes).values())


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(table.schema, timestamp_utc=False)
    )


def write_tables(data_dir: Path, rows_by_table: dict[Table, list[dict]]) -> str:
    for table, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table, rows), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, interpreting timestamps as UTC."""
    return spark.createDataFrame(
        make_arrow_table(table, rows).cast(to_arrow_schema(table.schema)), table.schema
    )


def make_staged_df(spark: SparkSession, sales: Iterable[dict]) -> DataFrame:
    return stage_sales(make_df(spark, RAW, sales))


def columns(spark: SparkSession, **values_by_column: Iterable) -> DataFrame:
    return spark.createDataFrame(
        pa.table({name: list(column) for name, column in values_by_column.items()})
    )


def populate_warehouse(
    warehouse: Warehouse, dfs_by_table: dict[Table, DataFrame]
) -> Release:
    draft = warehouse.draft()
    for table, df in dfs_by_table.items():
        draft.replace(table, df)
    return draft.publish()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""

    def to_naive_utc(value: object) -> object:
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [
        {name: to_naive_utc(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def values(df: DataFrame, *column_names: str) -> list:
    """Collect sorted values if exactly one column is named, otherwise sorted row tuples."""
    rows = sort_rows(
        tuple(row.values())
        for row in collect_dicts(df.select(*column_names or df.columns))
    )
    return [value for (value,) in rows] if len(column_names) == 1 else rows


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last. Floats are excluded from the sort key because their last digits may differ."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            if table.name in query:
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
                )
        cursor = connection.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert row equality, ignoring order. Floats are compared approximately, keyed by the non-float columns."""

    def get_row_key(row: dict) -> tuple:
        return tuple(
            (name, float if isinstance(value, float) else value)
            for name, value in row.items()
        )

    def get_float_values(rows: list[dict]) -> dict:
        return {
            (get_row_key(row), name): value
            for row in rows
            for name, value in row.items()
            if isinstance(value, float)
        }

    assert Counter(map(get_row_key, actual)) == Counter(map(get_row_key, expected))
    assert get_float_values(actual) == pytest.approx(
        get_float_values(expected), rel=1e-9, abs=1e-9
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
