"""Tests that warehouse changes are published atomically and scratch data uses the cluster's shared directory."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.layout import (
    cluster_table,
    compute_file_stats,
    look_up,
    read_date_range,
)
from tallyhouse.plans.upserts import high_water_mark, materialize_batch, upsert_table
from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.files import Folder
from tallyhouse.sources.warehouse import PublishConflict, Warehouse
from tallyhouse.tables import BRANDS, FACT, RAW, STAGING
from tests.support import (
    assert_same_rows,
    collect_dicts,
    populate_warehouse,
    make_df,
    sale,
    make_staged_df,
    values,
)


def list_input_files(df) -> list[Path]:
    return sorted(Path(urlparse(uri).path) for uri in df.inputFiles())


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_draft_changes_are_isolated_until_published(spark, warehouse):
    first_release = populate_warehouse(warehouse, {RAW: make_df(spark, RAW, [sale(1)])})
    draft = warehouse.draft()
    draft.replace(RAW, make_df(spark, RAW, [sale(2, date="2024-03-01")]))
    draft.replace(FACT, make_staged_df(spark, [sale(2)]))
    assert values(draft.read(RAW), "saleid") == [2]
    assert values(warehouse.read(RAW), "saleid") == [1] and not warehouse.release().has(
        FACT
    )

    draft.publish()
    reopened = Warehouse(spark, warehouse.root)
    assert (
        values(reopened.read(RAW), "saleid")
        == values(reopened.read(FACT), "sale_id")
        == [2]
    )
    assert (
        values(first_release.read(RAW), "saleid")
        == values(reopened.release(1).read(RAW), "saleid")
        == [1]
    )
    assert warehouse.unused_folders() == [
        str(list_input_files(first_release.read(RAW))[0].parent)
    ]
    assert warehouse.unused_folders(keep_releases=2) == []


def test_latest_release_is_resolved_after_many_publishes(warehouse):
    for release_number in range(1, 20):
        draft = warehouse.draft()
        draft.progress["step"] = release_number
        assert (
            draft.publish().number
            == warehouse.release().progress["step"]
            == release_number
        )
    assert warehouse.draft().publish().number == 19


def test_stale_draft_raises_publish_conflict_and_cleans_up_files(spark, warehouse):
    with pytest.raises(PublishConflict), warehouse.draft() as stale_draft:
        stale_draft.append(FACT, make_staged_df(spark, [sale(2)]))
        populate_warehouse(warehouse, {RAW: make_df(spark, RAW, [sale(1)])})
        stale_draft.publish()
    assert values(warehouse.read(RAW), "saleid") == [1] and not warehouse.release().has(
        FACT
    )
    assert not any(Path(warehouse.root, FACT.name).iterdir())


def test_publish_failure_after_commit_preserves_files(spark, warehouse, monkeypatch):
    def create_then_fail(folder, name, text, original_create=Folder.create_text):
        original_create(folder, name, text)
        raise OSError("the answer of the file system is lost")

    monkeypatch.setattr(Folder, "create_text", create_then_fail)
    with pytest.raises(OSError), warehouse.draft() as draft:
        draft.append(RAW, make_df(spark, RAW, [sale(1)]))
        draft.publish()
    assert values(warehouse.read(RAW), "saleid") == [1]


def test_empty_append_does_not_create_release(spark, warehouse):
    populate_warehouse(
        warehouse,
        {RAW: make_df(spark, RAW, [sale(1)]), BRANDS: make_df(spark, BRANDS, [])},
    )
    draft = warehouse.draft()
    for table in (RAW, BRANDS):
        draft.append(table, make_df(spark, table, []))
    assert draft.publish().number == 1 and warehouse.release().has(BRANDS)


def test_revert_deletes_only_draft_files(spark, warehouse):
    published_files = list_input_files(
        populate_warehouse(warehouse, {RAW: make_df(spark, RAW, [sale(1)])}).read(RAW)
    )
    draft = warehouse.draft()
    draft.replace(RAW, make_df(spark, RAW, [sale(2)]))
    draft.revert(RAW)
    assert sorted(Path(warehouse.root).rglob("*.parquet")) == published_files
    assert draft.publish().number == 1


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
def test_upsert_rewrites_only_partitions_with_matching_keys(
    spark, warehouse, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    existing_sales = [
        sale(1, date="2024-01-05"),
        sale(2, date="2024-02-05"),
        sale(3, date="2024-03-05"),
    ]
    base_release = populate_warehouse(
        warehouse, {FACT: make_staged_df(spark, existing_sales)}
    )
    batch_df = make_staged_df(
        spark, [sale(2, date="2024-03-09", price=None), sale(4, date="2024-04-01")]
    )
    for _ in range(2):
        draft = warehouse.draft()
        upsert_table(draft, FACT, materialize_batch(FACT, batch_df))
        new_release = draft.publish()
        assert new_release.months(FACT) == [202401, 202403, 202404]
        assert values(
            new_release.read(FACT).filter("total IS NULL"), "sale_id", "sale_date"
        ) == [(2, date(2024, 3, 9))]
        assert values(new_release.read(FACT), "sale_id") == [1, 2, 3, 4]
    assert list_input_files(new_release.read(FACT, [202401])) == list_input_files(
        base_release.read(FACT, [202401])
    )
    assert set(list_input_files(base_release.read(FACT, [202403]))) < set(
        list_input_files(warehouse.release(2).read(FACT, [202403]))
    )


def test_single_row_update_reads_and_rewrites_one_id_block(spark, warehouse):
    ids = [
        block * FACT.ids_per_block + offset for block in range(4) for offset in range(5)
    ]
    base_release = populate_warehouse(
        warehouse, {FACT: make_staged_df(spark, map(sale, ids))}
    )
    update_batch = materialize_batch(
        FACT, make_staged_df(spark, [sale(ids[6], quantity=9)])
    )
    assert [
        file.parent.name
        for file in list_input_files(update_batch.possible_matches(base_release, FACT))
    ] == ["id_block=1"]

    draft = warehouse.draft()
    upsert_table(draft, FACT, update_batch)
    assert draft.rows_written[FACT] == 5 and draft.parts_changed_since(
        FACT, base_release
    ) == {(202402, 1)}
    assert values(draft.read(FACT), "sale_id", "quantity") == [
        (key, 9 if key == ids[6] else 2) for key in ids
    ]


def test_high_water_mark_is_latest_staged_sale_date(spark, warehouse):
    assert high_water_mark(warehouse.release()) is None
    sales = [
        sale(1, date="1969-12-31"),
        sale(2, date="2023-12-20"),
        sale(3, date="2023-12-02"),
        sale(4, date=None),
    ]
    assert high_water_mark(
        populate_warehouse(warehouse, {STAGING: make_staged_df(spark, sales)})
    ) == date(2023, 12, 20)


def test_read_date_range_prunes_month_partitions(spark, warehouse):
    days = [
        "2022-03-01",
        "2023-01-31",
        "2023-02-23",
        "2023-02-24",
        "2023-04-10",
        "2023-04-11",
        "2023-05-01",
    ]
    release = populate_warehouse(
        warehouse,
        {RAW: make_df(spark, RAW, [sale(i, date=day) for i, day in enumerate(days)])},
    )
    range_df = read_date_range(
        release, RAW, "date", date(2023, 2, 24), date(2023, 4, 10)
    )
    assert values(range_df, "saleid") == [3, 4]
    assert {file.parents[1].name for file in list_input_files(range_df)} == {
        "year_month=202302",
        "year_month=202304",
    }


def test_clustering_preserves_rows_and_enables_data_skipping_for_each_lookup(
    spark, warehouse
):
    rng = Random(8)
    sales = [
        sale(
            sale_id,
            productid=rng.choice([None, *[rng.randrange(1000) ** 5] * 50]),
            retailerid=rng.randrange(1000),
            date=date(2024, 1, rng.randint(1, 31)),
        )
        for sale_id in range(40_000)
    ]
    draft = warehouse.draft()
    for start in range(0, len(sales), 8_000):
        draft.append(RAW, make_df(spark, RAW, sales[start : start + 8_000]))
    cluster_table(draft, RAW, rows_per_file=25_000, rows_per_page=100)

    assert_same_rows(collect_dicts(draft.read(RAW)), sales)
    files = list_input_files(draft.read(RAW))
    assert len(files) == 2 and all(
        pq.read_metadata(file).row_group(0).column(1).has_column_index for file in files
    )
    for column, value in {
        "productid": 500**5,
        "retailerid": 500,
        "date": date(2024, 1, 15),
    }.items():
        assert count_scanned_rows(look_up(draft, RAW, column, value)) < 0.35 * len(
            sales
        )


def test_file_stats_cover_all_rows(spark, warehouse):
    sales = [
        sale(1, productid=9),
        sale(2, productid=10),
        sale(3, productid=None),
        sale(4, date="2024-03-01"),
    ]
    stats_df = compute_file_stats(
        populate_warehouse(warehouse, {RAW: make_df(spark, RAW, sales)}), RAW
    ).filter("lookup_column = 'productid'")
    actual = values(
        stats_df, "year_month", "row_count", "null_count", "lowest", "highest"
    )
    assert actual == [(202402, 3, 1, "9", "10"), (202403, 1, 0, "10", "10")]


def test_scratch_scope_uses_shared_folder_and_deletes_only_its_own_files(spark):
    shared_dir = urlparse(scratch.shared_folder(spark)).path
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file_lists = run_concurrently(
            spark, *[lambda: list_input_files(scratch.materialize(spark.range(3)))] * 2
        )
        assert all(
            file.exists() and file.is_relative_to(shared_dir)
            for files in scoped_file_lists
            for file in files
        )
    assert not any(file.exists() for files in scoped_file_lists for file in files)
    assert unscoped_df.count() == 3


def test_scratch_path_requires_shared_folder_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: None)
    monkeypatch.setattr(scratch, "runs_on_one_machine", lambda spark: False)
    with pytest.raises(ValueError, match="all executors"):
        scratch.new_scratch_path(spark, "rows")
