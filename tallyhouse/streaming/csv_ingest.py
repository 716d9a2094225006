"""Streaming ingestion of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.parsing import parse_integer
from tallyhouse.operators.cleaning import clean_records
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.plans.upserts import materialize_batch
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import REJECTS, parse_lines, records_of, rejects_of
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.sink import write_to_warehouse
from tallyhouse.tables import RAW, RECORDS, SALE_FIELDS, TEXT

LANDED_SALES = RAW.extended("landed_sales")
UNKEYED_RECORDS = RECORDS.extended("records_without_sale_id", file_path=TEXT)


def ingest_csv_stream(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Clean a `line_stream` and append it to `landed_sales`, dropping exact duplicates however late they arrive.

    Unlike the raw table, this one has no unique key: distinct records that share an id are all kept. Malformed
    lines go to `rejected_lines`, and records without a parsable id go unmodified to `records_without_sale_id`.
    """
    return write_to_warehouse(
        lines, warehouse, LANDED_SALES.name, _ingest_lines, interval
    )


def _ingest_lines(draft: Draft, lines: DataFrame) -> None:
    parsed_df = materialize(parse_lines(lines))
    records_df = records_of(parsed_df)
    has_sale_id = parse_integer(col("saleid")).isNotNull()
    run_concurrently(
        draft.spark,
        lambda: _append_new_sales(
            draft,
            clean_records(records_df.filter(has_sale_id))
            .select(*SALE_FIELDS)
            .distinct(),
        ),
        lambda: draft.append(
            UNKEYED_RECORDS, records_df.filter(~has_sale_id).hint("rebalance")
        ),
        lambda: draft.append(REJECTS, rejects_of(parsed_df).hint("rebalance")),
    )


def _append_new_sales(draft: Draft, sales_df: DataFrame) -> None:
    """Append unseen sales. Duplicates share a date and id, so only the batch's months and id range are scanned."""
    if draft.months(LANDED_SALES):
        batch = materialize_batch(LANDED_SALES, sales_df)
        existing_df = draft.read(LANDED_SALES, batch.months).filter(batch.in_key_range)
        duplicates_df = materialize(
            null_safe_join(existing_df, batch.rows, SALE_FIELDS, "left_semi")
        )
        sales_df = null_safe_join(batch.rows, duplicates_df, SALE_FIELDS, "left_anti")
    draft.append(LANDED_SALES, sales_df)
