"""Tests for restoring the original sales when a batch is withdrawn. All test data is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import withdrawal
from tallyhouse.plans.withdrawal import withdraw_batch
from tallyhouse.tables import ARRIVALS, FACT, RAW, STAGING
from tests.support import (
    arrival,
    make_arrow_table,
    populate_warehouse,
    make_df,
    sale,
    make_staged_df,
    values,
)

IDS_PER_BLOCK = STAGING.ids_per_block


def count_raw_rows_scanned(df) -> int:
    """Run the query and return the number of rows output by the raw sales scan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if RAW.key in leaf.schema().fieldNames()
    )
    return scan.metrics().apply("numOutputRows").value()


def test_withdrawal_skips_raw_row_groups_between_distant_ids(
    spark, warehouse, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.adaptive.enabled": False})
    rows_read = []
    original_surviving_versions = withdrawal._surviving_versions

    def record_rows_read(*args):
        versions_df = original_surviving_versions(*args)
        rows_read.append(count_raw_rows_scanned(versions_df))
        return versions_df

    monkeypatch.setattr(withdrawal, "_surviving_versions", record_rows_read)
    original_sales = [
        sale(block * IDS_PER_BLOCK + offset)
        for block in range(10)
        for offset in range(5)
    ]
    pq.write_table(
        make_arrow_table(RAW, original_sales),
        path := str(tmp_path / "raw.parquet"),
        row_group_size=5,
    )
    batch = [arrival(1, 0, quantity=9), arrival(2, 9 * IDS_PER_BLOCK + 4, quantity=9)]
    populate_warehouse(
        warehouse,
        dict.fromkeys(
            (STAGING, FACT), make_staged_df(spark, original_sales[1:-1] + batch)
        ),
    )
    withdraw_batch(
        warehouse, 1, spark.read.parquet(path), make_df(spark, ARRIVALS, batch)
    )
    assert values(warehouse.read(STAGING)) == values(
        make_staged_df(spark, original_sales)
    )
    assert rows_read == [10]


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [-(2**63), -1, 0, 3 * IDS_PER_BLOCK, 259 * IDS_PER_BLOCK, 2**63 - 1],
        [i * abs(i) * IDS_PER_BLOCK for i in range(-6, 7)],
    ],
    ids=["none", "overlapping blocks", "many gaps"],
)
def test_withdrawal_restores_sparse_ids_with_nulls_and_duplicates(
    spark, warehouse, ids
):
    original_sales = [sale(key, price=None, productname=None) for key in ids]
    batch = [arrival(i, key) for i, key in enumerate(ids)]
    unaffected_rows = [sale(7), arrival(99, None)]
    populate_warehouse(
        warehouse,
        dict.fromkeys((STAGING, FACT), make_staged_df(spark, batch + unaffected_rows)),
    )
    history_dfs = make_df(spark, RAW, (original_sales + unaffected_rows) * 2), make_df(
        spark, ARRIVALS, (batch + unaffected_rows[1:]) * 2
    )
    assert values(withdraw_batch(warehouse, 1, *history_dfs), "sale_id", "action") == [
        (key, "restored") for key in ids
    ]
    for table in (STAGING, FACT):
        assert values(warehouse.read(table)) == values(
            make_staged_df(spark, original_sales + unaffected_rows), *table.columns
        )
