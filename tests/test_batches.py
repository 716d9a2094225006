"""Tests that the cost of processing a batch backlog scales with the changed data. All rows are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tallyhouse.plans import batches, upserts
from tallyhouse.plans.batches import run_batches
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.tables import ARRIVALS, FACT, STAGING
from tests.support import (
    arrival,
    populate_warehouse,
    make_df,
    sale,
    make_staged_df,
    values,
)

CORRECTIONS = [
    arrival(day, day, batch_no=day, date=f"2024-03-0{day}") for day in (1, 2, 3)
]


def seed_staging_and_fact(warehouse: Warehouse, sales: list[dict]) -> None:
    populate_warehouse(
        warehouse,
        dict.fromkeys((STAGING, FACT), make_staged_df(warehouse.spark, sales)),
    )


def assert_staging_and_fact_match(
    warehouse: Warehouse, expected_sales: list[dict]
) -> None:
    for table in (STAGING, FACT):
        assert values(warehouse.read(table)) == values(
            make_staged_df(warehouse.spark, expected_sales), *table.columns
        )


def test_backlog_rewrites_unchanged_sales_once_and_reads_watermark_once(
    spark, warehouse, monkeypatch
):
    lookup_calls = []
    original_lookup = upserts.high_water_mark
    for module in (upserts, batches):
        monkeypatch.setattr(
            module,
            "high_water_mark",
            lambda release: lookup_calls.append(release) or original_lookup(release),
            raising=False,
        )
    unchanged_sales = [sale(saleid) for saleid in range(4, 100)]
    seed_staging_and_fact(warehouse, [sale(1), sale(2), sale(3), *unchanged_sales])
    run_batches(warehouse, make_df(spark, ARRIVALS, CORRECTIONS))
    assert_staging_and_fact_match(warehouse, CORRECTIONS + unchanged_sales)

    releases = list(map(warehouse.release, warehouse.release_numbers()))
    assert len(releases) == 1 + 2 * len(CORRECTIONS)
    for table in (STAGING, FACT):
        written_paths = {
            path for release in releases for path in release.paths(table)
        } - releases[0].paths(table).keys()
        assert releases[0].read_folders(table, written_paths).filter(
            "sale_id > 3"
        ).count() == len(unchanged_sales)
    assert len(lookup_calls) == 1


@pytest.mark.parametrize(("stop", "limit"), [(None, "10MB"), (1, "10MB"), (3, -1)])
def test_edge_case_results_are_independent_of_backlog_restart_point(
    spark, warehouse, configure, stop, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    unchanged_sales = [sale(None), sale(4), sale(4), sale(5, date=None)]
    seed_staging_and_fact(
        warehouse,
        [
            sale(1),
            sale(1, date="2024-01-05"),
            sale(2, date=None),
            sale(3),
            *unchanged_sales,
        ],
    )
    retained_arrivals = [
        arrival(2, 1, date="2024-02-25", price=None),
        arrival(6, 2, batch_no=3, date="2024-02-27", productname=None),
        arrival(8, 7, batch_no=4, date="2024-03-01"),
        arrival(9, 3, batch_no=4, date="2024-02-28"),
        arrival(10, None, batch_no=4, date="2024-02-28"),
    ]
    superseded_arrivals = [
        arrival(1, 1, date="2024-12-31"),
        arrival(3, 7, date="2024-02-26"),
    ]
    late_arrivals = [
        arrival(4, 4, batch_no=2, date="2024-02-26"),
        arrival(5, 8, batch_no=3, date="2024-02-26"),
        arrival(7, 2, batch_no=3, date=None),
    ]
    arrivals_df = make_df(
        spark, ARRIVALS, (retained_arrivals + superseded_arrivals + late_arrivals) * 2
    )
    run_batches(warehouse, arrivals_df, stop_after_staging=stop)
    run_batches(Warehouse(spark, warehouse.root), arrivals_df)
    assert_staging_and_fact_match(warehouse, retained_arrivals + unchanged_sales)


def test_backlog_populates_empty_warehouse(spark, warehouse):
    run_batches(warehouse, make_df(spark, ARRIVALS, []))
    assert warehouse.release().number == 0
    run_batches(
        warehouse,
        make_df(spark, ARRIVALS, [arrival(0, 2, date="2024-03-01"), *CORRECTIONS[:2]]),
    )
    assert_staging_and_fact_match(warehouse, CORRECTIONS[:2])


def test_next_watermark_is_set_only_without_lookback(spark, warehouse):
    seed_staging_and_fact(warehouse, [sale(1)])
    release = warehouse.release()
    arrivals_df = make_df(spark, ARRIVALS, [arrival(1, 1, date="2024-02-22")])
    assert upserts.get_sales_after_watermark(release, arrivals_df).next_mark == date(
        2024, 2, 24
    )
    assert (
        upserts.get_sales_after_watermark(
            release, arrivals_df, lookback_days=7
        ).next_mark
        is None
    )
