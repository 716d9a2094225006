"""Tests that full sales tables are copied without a shuffle, in tasks of bounded size. All test data is synthetic."""

from __future__ import annotations

import re
from decimal import Decimal
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse.analytics import changes
from tallyhouse.models.facts import build_monthly_sales
from tallyhouse.operators.incremental import upsert
from tallyhouse.operators.joins import semi_join_on_key, anti_join_on_key
from tallyhouse.plans.upserts import materialize_batch, upsert_table
from tallyhouse.queries import get_all_queries
from tallyhouse.session import in_long_tasks, small_tasks
from tallyhouse.sources.parquet_files import (
    NO_SHUFFLE,
    choose_copy_layout,
    write_parquet,
)
from tallyhouse.tables import ARRIVALS, FACT, RAW, STAGING
from tests.support import (
    INPUT_TABLES,
    arrival,
    columns,
    get_executed_plan,
    populate_warehouse,
    make_df,
    sale,
    make_staged_df,
    values,
    write_tables,
)

SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def late_sales(spark, tmp_path_factory) -> tuple[str, int]:
    """Return an input directory and its sales count. Each raw file has its own ID range but spans twelve months."""
    input_dir = tmp_path_factory.mktemp("late")
    empty_tables = {table: [] for table in INPUT_TABLES if table != RAW}
    write_tables(input_dir, empty_tables | {ARRIVALS: [arrival(1, 3, batch_no=7)]})
    num_files = max(spark.sparkContext.defaultParallelism, 8)
    defaults_df = make_df(spark, RAW, [sale(0)]).drop("saleid", "date")
    ids_df = spark.range(12 * num_files, numPartitions=num_files).selectExpr(
        f"id div 12 * {RAW.ids_per_block} + id % 12 AS saleid",
        "make_date(2023, int(id % 12) + 1, 1) AS date",
    )
    ids_df.crossJoin(defaults_df.hint("broadcast")).write.parquet(
        f"{input_dir}/{RAW.name}.parquet"
    )
    return str(input_dir), 12 * num_files


@pytest.fixture
def sales_written(monkeypatch) -> list[tuple[int, bool]]:
    """Record the row count and shuffle flag of each write to the raw, staging or fact table."""
    writes = []

    def record_write(table, rows, layout, path):
        row_count, partitions = write_parquet(table, rows, layout, path)
        if table in (RAW, STAGING, FACT):
            writes.append((row_count, layout.shuffle))
        return row_count, partitions

    monkeypatch.setattr("tallyhouse.sources.warehouse.write_parquet", record_write)
    return writes


@pytest.mark.parametrize(
    "query",
    [
        "warehouse_batch_withdrawal",
        "warehouse_restart_after_stop",
        "stg_sales",
        "incr_staging_high_water_mark",
    ],
)
def test_sales_sorted_by_id_are_written_without_shuffle(
    spark, late_sales, sales_written, query
):
    input_dir, sales_count = late_sales
    get_all_queries()[query](spark, input_dir)
    assert {
        shuffled for row_count, shuffled in sales_written if row_count >= sales_count
    } == {False}


def test_long_task_count_exceeds_core_count_for_large_input(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.session._ROWS_PER_LONG_TASK", 50)
    cores = spark.sparkContext.defaultParallelism
    with in_long_tasks(spark.range(100 * cores, numPartitions=4 * cores)) as df:
        assert df.rdd.getNumPartitions() == 2 * cores + 1
        assert values(df, "id") == list(range(100 * cores))


def test_single_month_is_shuffled_when_every_task_spans_all_id_blocks(spark):
    ids_df = spark.range(8_000, numPartitions=8).selectExpr(
        f"id % 200 * {RAW.ids_per_block} + id AS saleid"
    )
    assert choose_copy_layout(
        RAW, ids_df.selectExpr("saleid", "date'2024-01-01' AS date")
    ).shuffle


def test_sorted_write_splits_large_input_across_tasks(
    spark, warehouse, configure, tmp_path
):
    configure({"spark.sql.files.minPartitionNum": 1})
    padding_expr = (
        "concat_ws('', transform(sequence(1, 32), n -> sha2(id || '-' || n, 512)))"
    )
    ids_df = spark.range(6_000, numPartitions=6).selectExpr(
        "id AS saleid", f"{padding_expr} AS location"
    )
    defaults_df = make_df(spark, RAW, [sale(0)]).drop("saleid", "location")
    ids_df.crossJoin(defaults_df.hint("broadcast")).write.parquet(
        source_path := str(tmp_path / "source"), compression="none"
    )
    draft = warehouse.draft()
    draft.replace(RAW, spark.read.parquet(source_path), NO_SHUFFLE)
    assert len(draft.read(RAW).inputFiles()) == 2 and draft.read(RAW).count() == 6_000


def test_small_tasks_restores_config_on_outermost_exit_even_after_error(
    spark, configure
):
    configure({SPLIT_SIZE_SETTING: "1g", "spark.sql.files.openCostInBytes": "1k"})
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), small_tasks(spark):
        with small_tasks(spark):
            assert spark.conf.get("spark.sql.files.openCostInBytes") == "1k"
        assert spark.conf.get(SPLIT_SIZE_SETTING) != "1g"
        raise OSError("the write fails")
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("limit", ["10MB", -1])
def test_semi_and_anti_joins_split_rows_exactly_by_batch_keys(spark, configure, limit):
    configure({BROADCAST_THRESHOLD_SETTING: limit})
    target_df = columns(
        spark, id=[-(2**63), -65, -64, -1, 0, 0, 1, 63, 64, 64, 2**63 - 1, None]
    )
    batch_df = columns(spark, id=[-(2**63), -64, 0, 63, 63, 65, 2**63 - 1, None])
    assert values(semi_join_on_key(target_df, batch_df, "id"), "id") == [
        -(2**63),
        -64,
        0,
        0,
        63,
        2**63 - 1,
    ]
    assert values(anti_join_on_key(target_df, batch_df, "id"), "id") == [
        -65,
        -1,
        1,
        64,
        64,
        None,
    ]
    assert values(
        anti_join_on_key(columns(spark, id=["a", "b"]), columns(spark, id=["a"]), "id"),
        "id",
    ) == ["b"]


def test_upsert_above_broadcast_threshold_does_not_shuffle_target(spark, configure):
    configure({BROADCAST_THRESHOLD_SETTING: "1k"})
    target_df = columns(spark, id=range(900), v=[0] * 900)
    batch_df = columns(spark, id=range(500, 1000), v=[1] * 500)
    merged_df = upsert(target_df, batch_df, "id")
    assert "SortMergeJoin" not in get_executed_plan(merged_df)
    assert values(merged_df) == [(key, int(key >= 500)) for key in range(1000)]


def test_large_upsert_does_not_shuffle_unchanged_rows(
    spark, warehouse, configure, sales_written
):
    configure({BROADCAST_THRESHOLD_SETTING: "1k"})
    draft = warehouse.draft()
    draft.replace(FACT, make_staged_df(spark, map(sale, range(1000))))
    upsert_table(
        draft,
        FACT,
        materialize_batch(
            FACT,
            make_staged_df(spark, (sale(key, quantity=9) for key in range(0, 1000, 2))),
        ),
    )
    assert sales_written[-1] == (1000, False)
    assert values(draft.read(FACT), "sale_id", "quantity") == [
        (key, 2 if key % 2 else 9) for key in range(1000)
    ]


def probing_joins(rows) -> set[str]:
    """Return the join strategies used for semi and anti joins in the DataFrame's physical plan."""
    return set(
        re.findall(
            r"(\w+Join) .*Left(?:Semi|Anti)",
            rows._jdf.queryExecution().executedPlan().toString(),
        )
    )


def test_drift_for_large_batch_does_not_sort_raw_table(spark, configure):
    configure({BROADCAST_THRESHOLD_SETTING: "1k"})
    arrivals_df = make_df(
        spark, ARRIVALS, (arrival(key, key, quantity=3) for key in range(500, 1000))
    )
    drift_df = changes.measure_high_water_mark_drift(
        arrivals_df, make_df(spark, RAW, map(sale, range(900)))
    )
    assert probing_joins(drift_df) == {"BroadcastHashJoin"}
    assert values(drift_df) == [
        (2024, 2, 1000, 100, 400, Decimal("9.99") * (400 + 3 * 100))
    ]


@pytest.mark.parametrize(("limit", "names_shuffled"), [("10MB", False), (-1, True)])
def test_monthly_sales_shuffle_excludes_names_when_dimensions_fit_broadcast(
    spark, configure, limit, names_shuffled
):
    configure({BROADCAST_THRESHOLD_SETTING: limit})
    products_df = columns(
        spark,
        product_id=[1, 1, 2, 2, 3, None],
        product_name=["Lamp"] * 3 + [None, None, "Rug"],
    )
    retailers_df = columns(
        spark,
        retailer_id=[5, 6, 7],
        retailer_name=["Shop"] * 3,
        channel=[None, None, "Online"],
    )
    key_pairs = [(1, 5), (2, 6), (3, 5), (1, 7), (4, 5), (None, 5)]
    sales_df = make_staged_df(
        spark,
        (
            sale(i, productid=product_id, retailerid=retailer_id, price="3")
            for i, (product_id, retailer_id) in enumerate(key_pairs)
        ),
    )
    totals_df = build_monthly_sales(sales_df, products_df, retailers_df)
    assert (
        bool(
            re.search(
                r"Exchange hashpartitioning\(year.*_name", get_executed_plan(totals_df)
            )
        )
        == names_shuffled
    )
    expected = [
        ("Lamp", "Shop", "Online", 4, 12),
        ("Lamp", "Shop", None, 6, 18),
        (None, "Shop", None, 4, 12),
    ]
    assert values(totals_df) == [(2024, 2, *row) for row in expected]
    assert values(
        build_monthly_sales(sales_df, products_df, retailers_df, grouped=True)
    ) == values(totals_df)


def test_change_log_for_large_batch_does_not_shuffle_raw_table(
    spark, configure, monkeypatch
):
    materialized_dfs = []
    original_materialize = changes.materialize
    monkeypatch.setattr(
        changes,
        "materialize",
        lambda rows: materialized_dfs.append(rows) or original_materialize(rows),
    )
    configure({BROADCAST_THRESHOLD_SETTING: "1k"})
    arrivals_df = make_df(
        spark, ARRIVALS, (arrival(key, key, quantity=3) for key in range(500, 1000))
    )
    change_log_df = changes.build_change_log(
        arrivals_df, make_df(spark, RAW, map(sale, range(900)))
    )
    assert list(map(probing_joins, materialized_dfs)) == [{"BroadcastHashJoin"}]
    assert values(change_log_df, "sale_id", "action") == [
        (key, "update" if key < 900 else "insert") for key in range(500, 1000)
    ]


def test_restoring_unchanged_table_skips_rewrite(spark, warehouse, sales_written):
    populate_warehouse(
        warehouse, {RAW: make_df(spark, RAW, [sale(1), sale(2, date="2024-03-01")])}
    )
    snapshot_df = warehouse.read(RAW)
    populate_warehouse(
        warehouse, {RAW: make_df(spark, RAW, [sale(3, date="2024-04-01")])}
    )
    sales_written.clear()
    with warehouse.draft() as unpublished_draft:
        unpublished_draft.replace(RAW, snapshot_df, NO_SHUFFLE)
    with warehouse.draft() as draft:
        draft.replace(RAW, snapshot_df, NO_SHUFFLE)
        assert draft.rows_written[RAW] == 2
        draft.publish()
    assert not sales_written and values(warehouse.read(RAW), "saleid") == [1, 2]
    assert re.findall(r"year_month=(\d+)", str(warehouse.unused_folders())) == [
        "202404"
    ]

    with warehouse.draft() as draft:
        draft.replace(RAW, snapshot_df.filter("saleid = 2"), NO_SHUFFLE)
        assert sales_written == [(1, False)] and values(draft.read(RAW), "saleid") == [
            2
        ]


def test_staging_files_are_sorted_by_product_and_retailer(spark, warehouse):
    sales = [sale(key, productid=key % 7, retailerid=key % 3) for key in range(100)]
    (file,) = (
        populate_warehouse(warehouse, {STAGING: make_staged_df(spark, sales)})
        .read(STAGING)
        .inputFiles()
    )
    stored_rows = pq.ParquetFile(urlparse(file).path).read().to_pylist()
    key_pairs = [(row["product_id"], row["retailer_id"]) for row in stored_rows]
    assert key_pairs == sorted((row["productid"], row["retailerid"]) for row in sales)


def test_product_names_in_large_catalogue_are_dictionary_encoded(spark, warehouse):
    num_products, name_bytes = 12_000, 128
    ids_df = spark.range(4 * num_products, numPartitions=1).selectExpr(
        "id AS saleid",
        "id div 4 AS productid",
        "sha2(string(id div 4), 512) AS productname",
    )
    defaults_df = make_df(spark, RAW, [sale(0)]).drop(*ids_df.columns)
    draft = warehouse.draft()
    draft.replace(RAW, ids_df.crossJoin(defaults_df.hint("broadcast")), NO_SHUFFLE)
    (file,) = draft.read(RAW).inputFiles()
    column_metadata = (
        pq.read_metadata(urlparse(file).path)
        .row_group(0)
        .column(RAW.columns.index("productname"))
    )
    assert column_metadata.total_uncompressed_size < 1.2 * num_products * name_bytes
    assert values(
        draft.read(RAW).filter("productname = sha2('11999', 512)"), "saleid"
    ) == list(range(47_996, 48_000))
