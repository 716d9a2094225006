"""Input tables stored as `<name>.parquet` in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.tables import Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are interpreted as UTC."""
    return spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")
