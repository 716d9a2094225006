"""Tests for full and incremental builds: written output, failed data quality checks and crash recovery."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.models.facts import build_monthly_sales
from tallyhouse.models.suite import CHECKS
from tallyhouse.plans.batches import QUARANTINED_BATCHES, audit_and_publish, run_batches
from tallyhouse.plans.members import merge_retailer_changes
from tallyhouse.queries.updates import warehouse_restart_after_stop
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.tables import (
    ARRIVALS,
    DELIVERIES,
    FACT,
    FEED,
    RAW,
    RETAILERS,
    STAGING,
    STORED_RETAILERS,
)
from tests.support import (
    arrival,
    populate_warehouse,
    make_df,
    sale,
    make_staged_df,
    values,
)

LOAD_DATE = date(2024, 4, 1)
INITIAL_SALES = [
    sale(1, date="2023-02-10"),
    sale(2, date="2024-01-10"),
    sale(3, date="2024-02-10"),
]
INCREMENTAL_SALES = [
    sale(
        4,
        date="2024-02-11",
        productid=11,
        productname="Tent",
        brand="Aaa",
        category="Camping",
    ),
    sale(
        5,
        date="2024-03-01",
        retailerid=6,
        retailername="Web",
        channel="Online",
        location="None",
    ),
]


def get_non_passing_statuses(report) -> dict[str, str]:
    return {
        table.name: result.status
        for table, result in report.results.items()
        if result.status != "passed"
    }


def crash_on_write(monkeypatch, table) -> None:
    original_replace_parts = Draft.replace_parts

    def replace_parts_or_raise(draft, target_table, *args):
        if target_table == table:
            raise OSError("the job is killed here")
        original_replace_parts(draft, target_table, *args)

    monkeypatch.setattr(Draft, "replace_parts", replace_parts_or_raise)


def test_thirty_seven_checks_are_declared():
    assert sum(map(len, CHECKS.values())) == 37


def test_publishes_only_batches_that_pass_audit(spark, warehouse):
    populate_warehouse(warehouse, {RAW: make_df(spark, RAW, [sale(1)])})
    arrivals = [
        *[arrival(10, 2, batch_no=1)] * 2,
        arrival(11, 1, batch_no=1, quantity=5),
        arrival(20, 3, batch_no=2),
        arrival(21, 1, batch_no=2, price=None),
        arrival(5, 2, batch_no=3, quantity=7),
    ]
    for _ in range(2):
        audit_df = audit_and_publish(warehouse, make_df(spark, ARRIVALS, arrivals))
        assert values(audit_df, "batch_no", "published", "table_rows") == [
            (1, True, 2),
            (2, False, 2),
            (3, True, 2),
        ]
        assert values(warehouse.read(RAW), "saleid", "quantity") == [(1, 5), (2, 7)]
        assert values(warehouse.read(QUARANTINED_BATCHES), "arrival_id") == [20, 21]


def test_batches_resume_after_crash_between_staging_and_fact(
    spark, warehouse, monkeypatch
):
    populate_warehouse(
        warehouse, dict.fromkeys([STAGING, FACT], make_staged_df(spark, INITIAL_SALES))
    )
    arrivals_df = make_df(
        spark,
        ARRIVALS,
        [
            arrival(1, 1, date="2024-02-20"),
            arrival(2, 7, batch_no=2, date="2024-03-01"),
        ],
    )
    crash_on_write(monkeypatch, FACT)
    with pytest.raises(OSError):
        run_batches(warehouse, arrivals_df)
    assert warehouse.release().months(STAGING) != warehouse.release().months(FACT)

    monkeypatch.undo()
    for _ in range(2):
        run_batches(Warehouse(spark, warehouse.root), arrivals_df)
    assert warehouse.release().number == 5
    assert values(warehouse.read(FACT)) == values(
        warehouse.read(STAGING), *FACT.columns
    )
    assert warehouse.release().months(FACT) == [202401, 202402, 202403]
