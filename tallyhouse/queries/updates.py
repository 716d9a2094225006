"""Incremental updates that apply arrivals to individual tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics.changes import diff_releases
from tallyhouse.models.facts import build_monthly_sales
from tallyhouse.models.staging import stage_latest
from tallyhouse.operators.incremental import (
    filter_latest_day,
    get_latest_per_key,
    filter_month_to_date,
    evaluate_not_in,
    upsert,
)
from tallyhouse.plans import members
from tallyhouse.plans.batches import audit_and_publish, run_batches
from tallyhouse.plans.monthly import recompute_newest_month, restate
from tallyhouse.plans.upserts import (
    StoredBatch,
    materialize_batch,
    get_sales_after_watermark,
    upsert_table,
    with_upsert_action,
)
from tallyhouse.plans.withdrawal import withdraw_batch
from tallyhouse.queries.inputs import (
    INCREMENTAL_LOAD_DATE,
    build_scratch_warehouse,
    union_by_dimension,
    create_scratch_warehouse,
    read_staged_arrivals,
    read_staged_sales,
    read_stored_dimensions,
    create_warehouse_with_raw,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.parquet_files import repartition_by_month
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Release, Warehouse
from tallyhouse.tables import (
    ARRIVALS,
    BRANDS,
    CATEGORIES,
    FACT,
    MONTHLY,
    PRODUCTS,
    RAW,
    RETAILERS,
    STAGING,
)


def incr_staging_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after upserting arrivals newer than its watermark (the latest sale date)."""
    draft = create_scratch_warehouse(
        spark, copies={STAGING: read_staged_sales(spark, data_dir)}
    ).draft()
    upsert_table(
        draft,
        STAGING,
        get_sales_after_watermark(draft, read_table(spark, data_dir, ARRIVALS)),
    )
    return draft.publish().read(STAGING)


def incr_staging_lookback(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Return the rows upserted into staging when the load includes a lookback window before the watermark."""
    draft = create_scratch_warehouse(
        spark, copies={STAGING: read_staged_sales(spark, data_dir)}
    ).draft()
    incoming = get_sales_after_watermark(
        draft, read_table(spark, data_dir, ARRIVALS), lookback_days
    )
    replaced = upsert_table(draft, STAGING, incoming)
    draft.publish()
    return with_upsert_action(incoming, replaced)


def latest_day_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales a daily run passes downstream, using the latest date in the data, not the system date."""
    return filter_latest_day(read_staged_sales(spark, data_dir), "sale_date").select(
        *FACT.columns
    )


def month_to_date_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's sales, the input to a month-to-date refresh."""
    return filter_month_to_date(read_staged_sales(spark, data_dir), "sale_date").select(
        *FACT.columns
    )


def month_to_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute, overwrite and return the latest month of a monthly table that already contains it."""
    sales = read_staged_sales(spark, data_dir)
    stored_dims = read_stored_dimensions(spark, data_dir, PRODUCTS, RETAILERS)
    monthly = build_monthly_sales(sales, stored_dims[PRODUCTS], stored_dims[RETAILERS])
    draft = create_scratch_warehouse(spark, {MONTHLY: monthly, **stored_dims}).draft()
    latest_month = recompute_newest_month(draft, sales)
    return draft.publish().read(MONTHLY, latest_month)


def monthly_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the monthly table with all arrivals, however late, and return the changed rows."""
    sales = read_staged_sales(spark, data_dir)
    stored_dims = read_stored_dimensions(spark, data_dir, PRODUCTS, RETAILERS)
    monthly = build_monthly_sales(sales, stored_dims[PRODUCTS], stored_dims[RETAILERS])
    warehouse, corrections = run_concurrently(
        spark,
        lambda: create_scratch_warehouse(spark, {MONTHLY: monthly, **stored_dims}),
        lambda: _materialize_latest_facts(spark, data_dir),
    )
    draft = warehouse.draft()
    changes = restate(
        draft,
        added=corrections.rows,
        withdrawn=sales.join(corrections.rows, "sale_id", "left_semi"),
    )
    draft.publish()
    return changes


def fact_upsert_by_sale_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after upserting the latest version of each incoming sale."""
    _, merged_release = _merge_arrivals(spark, data_dir)
    return merged_release.read(FACT)


def fact_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows added and removed between the releases before and after merging the arrivals."""
    return diff_releases(*_merge_arrivals(spark, data_dir), FACT)


def warehouse_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after all batches, stopping and restarting the last between its staging and fact loads."""
    sales = read_staged_sales(spark, data_dir)
    arrivals = read_table(spark, data_dir, ARRIVALS)
    warehouse = create_scratch_warehouse(spark, copies={STAGING: sales, FACT: sales})
    last_batch = arrivals.agg(F.max("batch_no")).first()[0]
    run_batches(warehouse, arrivals, stop_after_staging=last_batch)
    reopened = Warehouse(spark, warehouse.root)
    run_batches(reopened, arrivals)
    return reopened.read(FACT)


def warehouse_batch_withdrawal(
    spark: SparkSession, data_dir: str, batch_no: int = 7
) -> DataFrame:
    """Roll back one batch from a fully loaded warehouse and return the restored or deleted sales."""
    raw = read_table(spark, data_dir, RAW)
    arrivals = read_table(spark, data_dir, ARRIVALS)
    corrections = materialize(
        repartition_by_month(
            RAW, get_latest_per_key(arrivals, ["saleid"], ["arrival_id"])
        )
    )
    return withdraw_batch(
        build_scratch_warehouse(spark, data_dir, upsert(raw, corrections, "saleid")),
        batch_no,
        raw,
        arrivals,
    )


def batch_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches pass the source checks and are published to the raw table."""
    return audit_and_publish(
        create_warehouse_with_raw(spark, data_dir),
        read_table(spark, data_dir, ARRIVALS),
    )


def incr_dim_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored brand dimension after appending new brands from the arrivals."""
    draft = create_scratch_warehouse(
        spark, read_stored_dimensions(spark, data_dir, BRANDS)
    ).draft()
    members.add_brands(
        draft, read_staged_arrivals(spark, data_dir), INCREMENTAL_LOAD_DATE
    )
    return draft.publish().read(BRANDS)


def incr_dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored category dimension after appending new categories from the arrivals."""
    draft = create_scratch_warehouse(
        spark, read_stored_dimensions(spark, data_dir, CATEGORIES)
    ).draft()
    members.add_categories(
        draft, read_staged_arrivals(spark, data_dir), INCREMENTAL_LOAD_DATE
    )
    return draft.publish().read(CATEGORIES)


def incr_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored product dimension after appending new brands and categories, then new products."""
    draft = create_scratch_warehouse(
        spark, read_stored_dimensions(spark, data_dir, BRANDS, CATEGORIES, PRODUCTS)
    ).draft()
    sales = read_staged_arrivals(spark, data_dir)
    run_concurrently(
        spark,
        lambda: members.add_brands(draft, sales, INCREMENTAL_LOAD_DATE),
        lambda: members.add_categories(draft, sales, INCREMENTAL_LOAD_DATE),
    )
    members.add_products(draft, sales, INCREMENTAL_LOAD_DATE)
    return draft.publish().read(PRODUCTS)


def incr_dim_retailers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored retailer dimension after appending new retailers from the arrivals."""
    draft = create_scratch_warehouse(
        spark, read_stored_dimensions(spark, data_dir, RETAILERS)
    ).draft()
    members.add_retailers(draft, read_staged_arrivals(spark, data_dir))
    return draft.publish().read(RETAILERS)


def retailer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored retailer dimension after an SCD Type 2 merge expires outdated rows and inserts current ones."""
    draft = create_scratch_warehouse(
        spark, read_stored_dimensions(spark, data_dir, RETAILERS)
    ).draft()
    members.merge_retailer_changes(
        draft, read_staged_arrivals(spark, data_dir), INCREMENTAL_LOAD_DATE
    )
    return draft.publish().read(RETAILERS)


def new_members_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new product and retailer ids, flagging whether SQL's `NOT IN` would select them."""
    sales = read_staged_arrivals(spark, data_dir)
    stored_dims = read_stored_dimensions(spark, data_dir, PRODUCTS, RETAILERS)
    return union_by_dimension(
        product=evaluate_not_in(sales, stored_dims[PRODUCTS], "product_id"),
        retailer=evaluate_not_in(sales, stored_dims[RETAILERS], "retailer_id"),
    )


def _merge_arrivals(spark: SparkSession, data_dir: str) -> tuple[Release, Release]:
    """Merge the arrivals into a fact table seeded with the raw sales and return the releases before and after."""
    warehouse, corrections = run_concurrently(
        spark,
        lambda: create_scratch_warehouse(
            spark, copies={FACT: read_staged_sales(spark, data_dir)}
        ),
        lambda: _materialize_latest_facts(spark, data_dir),
    )
    draft = warehouse.draft()
    upsert_table(draft, FACT, corrections)
    return draft.base, draft.publish()


def _materialize_latest_facts(spark: SparkSession, data_dir: str) -> StoredBatch:
    return materialize_batch(
        FACT, stage_latest(read_table(spark, data_dir, ARRIVALS), table=FACT)
    )
