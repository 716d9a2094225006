"""Tests for the physical plan properties that let jobs scale well beyond test data volumes."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count_distinct, spark_partition_id

from tallyhouse.analytics.prices import find_price_outliers
from tallyhouse.models.dimensions import build_keyed_product_versions, with_product_key
from tallyhouse.plans.upserts import (
    materialize_batch,
    get_sales_after_watermark,
    upsert_table,
)
from tallyhouse.sources.parquet_files import repartition_by_month, choose_copy_layout
from tallyhouse.tables import FACT, RAW, STAGING
from tests.support import populate_warehouse, make_df, sale, make_staged_df, values


@pytest.fixture
def written_plans(monkeypatch) -> dict[str, str]:
    """Record the physical plan of each Parquet write during the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan(writer, path):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    return plans


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})


@pytest.mark.parametrize(
    ("day", "shuffled"),
    [("id div 10", False), ("id % 1000", True)],
    ids=["in order", "mixed"],
)
def test_copy_shuffles_only_when_tasks_span_many_months(spark, day, shuffled):
    num_tasks = max(spark.sparkContext.defaultParallelism, 8)
    df = spark.range(10_000 * num_tasks, numPartitions=num_tasks).selectExpr(
        f"date_from_unix_date(int({day})) AS date"
    )
    assert choose_copy_layout(RAW, df).shuffle == shuffled


def test_repartition_by_month_splits_only_skewed_month(spark, many_partitions):
    df = spark.range(0, 5_000_000, 100).selectExpr(
        "id AS saleid", "make_date(2024, if(id < 9000, 1, 2), 1) AS date"
    )
    partitioned_df = repartition_by_month(RAW, df).select(
        "date", spark_partition_id().alias("task")
    )
    (_, small_month_tasks), (_, skewed_month_tasks) = values(
        partitioned_df.groupBy("date").agg(count_distinct("task"))
    )
    assert small_month_tasks == 1 and skewed_month_tasks > 4


def test_incremental_run_prunes_raw_partitions_before_lookback_window(
    spark, warehouse, written_plans
):
    sales = [
        sale(i, date=day)
        for i, day in enumerate(
            ["2024-01-31", "2024-02-29", "2024-03-02", "2024-04-01"]
        )
    ]
    release = populate_warehouse(
        warehouse,
        {RAW: make_df(spark, RAW, sales), STAGING: make_staged_df(spark, sales[2:3])},
    )
    assert values(
        get_sales_after_watermark(release, None, lookback_days=3, version=None).rows,
        "sale_id",
    ) == [1, 2, 3]
    *_, batch_plan = written_plans.values()
    assert re.findall(r"year_month=(\d+)", batch_plan) == ["202402", "202403", "202404"]


@pytest.mark.parametrize(
    ("limit", "join"), [("10MB", "BroadcastHashJoin"), (-1, "SortMergeJoin")]
)
def test_upsert_broadcasts_existing_keys_only_within_threshold(
    spark, warehouse, configure, written_plans, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    populate_warehouse(
        warehouse, {FACT: make_staged_df(spark, [sale(1), sale(2), sale(9)])}
    )
    upsert_table(
        warehouse.draft(),
        FACT,
        materialize_batch(FACT, make_staged_df(spark, [sale(2), sale(3)])),
    )
    *_, lookup_plan, rewrite_plan = written_plans.values()
    assert "GreaterThanOrEqual(sale_id,2), LessThanOrEqual(sale_id,3)" in lookup_plan
    assert join in rewrite_plan
