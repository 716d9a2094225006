"""Monitoring for the arrivals stream: hourly data quality metrics and per-retailer upload sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import any_null
from tallyhouse.functions.sales import is_known_date, null_if_placeholder
from tallyhouse.functions.time import MICROS_PER_MINUTE, month_sql, utc_day_sql
from tallyhouse.models.suite import (
    KNOWN_CHANNEL,
    REQUIRED_SALE_FIELDS,
    STORE_HAS_LOCATION,
)
from tallyhouse.operators.keys import find_common_keys
from tallyhouse.plans.upserts import materialize_batch
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, materialize_with_metrics
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.streaming.sink import write_to_warehouse
from tallyhouse.tables import DATE, LONG, TIMESTAMP, Table

_QUALITY_COUNTS = (
    "arrivals",
    "null_rows",
    "bad_channel_rows",
    "unlocated_rows",
    "undated_rows",
)

HOURLY_QUALITY = Table(
    "hourly_load_quality",
    {"hour_start": TIMESTAMP, **dict.fromkeys(_QUALITY_COUNTS, LONG)},
    month=month_sql(utc_day_sql("hour_start")),
)
UPLOAD_SESSIONS = Table(
    "upload_sessions",
    {
        "retailer_id": LONG,
        "first_loaded_at": TIMESTAMP,
        "last_loaded_at": TIMESTAMP,
        "arrivals": LONG,
        "first_sale_date": DATE,
        "last_sale_date": DATE,
    },
    month=month_sql(utc_day_sql("last_loaded_at")),
)

# Deduplication state: the arrivals that each of the two jobs has already processed.
SEEN_BY_MONITOR = Table(
    "hourly_load_quality_seen",
    {"arrival_id": LONG, "loaded_at": TIMESTAMP},
    month=month_sql(utc_day_sql("loaded_at")),
    key="arrival_id",
)
SEEN_BY_SESSIONS = SEEN_BY_MONITOR.extended("upload_sessions_seen")


def monitor_loads(
    arrivals: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain row counts and per-check violation counts for each UTC hour in `hourly_load_quality`."""
    state_table = SEEN_BY_MONITOR
    violations = {
        "null_rows": any_null(REQUIRED_SALE_FIELDS),
        "bad_channel_rows": KNOWN_CHANNEL.offends(),
        "unlocated_rows": STORE_HAS_LOCATION.offends(),
        "undated_rows": ~is_known_date("date"),
    }

    def update_hourly_counts(
        draft: Draft, new_df: DataFrame, months: frozenset[int]
    ) -> None:
        hourly_df = new_df.groupBy(window("loaded_at", "1 hour")).agg(
            count("*").alias("arrivals"),
            *(count_if(name).alias(name) for name in violations),
        )
        totals_df = (
            hourly_df.select(col("window.start").alias("hour_start"), *_QUALITY_COUNTS)
            .unionByName(draft.read(HOURLY_QUALITY, months))
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in _QUALITY_COUNTS))
        )
        draft.replace_months(HOURLY_QUALITY, totals_df, months)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_df, months = _deduplicate_arrivals(draft, state_table, batch_df)
        run_concurrently(
            draft.spark,
            lambda: draft.append(state_table, new_df),
            lambda: update_hourly_counts(draft, new_df, months),
        )

    flagged_df = arrivals.withColumn(
        "location", null_if_placeholder("location")
    ).withColumns(violations)
    return write_to_warehouse(
        flagged_df.select(*state_table.columns, *violations),
        warehouse,
        HOURLY_QUALITY.name,
        process_batch,
        interval,
    )


def track_upload_sessions(
    arrivals: DataFrame,
    warehouse: Warehouse,
    pause_minutes: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each retailer's arrivals into `upload_sessions`, splitting on gaps longer than `pause_minutes`.

    A late-arriving row may extend an existing session or merge two, regardless of their age.
    """
    state_table = SEEN_BY_SESSIONS
    gap_micros = pause_minutes * MICROS_PER_MINUTE

    def update_sessions(draft: Draft, new_df: DataFrame) -> None:
        partial_sessions_df, bounds = materialize_with_metrics(
            _build_partial_sessions(new_df, gap_micros),
            start=unix_micros(F.min("first_loaded_at")) - gap_micros,
            end=unix_micros(F.max("last_loaded_at")) + gap_micros,
            first_month=expr(
                month_sql(
                    utc_day_sql(
                        f"min(first_loaded_at) - INTERVAL {pause_minutes} MINUTES"
                    )
                )
            ),
        )
        if bounds["start"] is None:
            return
        # Sessions are partitioned by end month, so none in earlier months can merge with a new partial session.
        months = [
            month
            for month in draft.months(UPLOAD_SESSIONS)
            if month >= bounds["first_month"]
        ]
        existing_df = draft.read(UPLOAD_SESSIONS, months)
        session_start = unix_micros("first_loaded_at")
        session_end = unix_micros("last_loaded_at")
        overlaps_batch = (session_end >= bounds["start"]) & (
            session_start <= bounds["end"]
        )
        merged_df = _merge_sessions(
            partial_sessions_df.unionByName(existing_df.filter(overlaps_batch)),
            gap_micros,
        )
        draft.replace_months(
            UPLOAD_SESSIONS,
            existing_df.filter(~overlaps_batch).unionByName(merged_df),
            months,
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_df, _ = _deduplicate_arrivals(draft, state_table, batch_df)
        run_concurrently(
            draft.spark,
            lambda: draft.append(state_table, new_df),
            lambda: update_sessions(draft, new_df),
        )

    retailer_arrivals_df = arrivals.filter(col("retailerid").isNotNull()).select(
        *state_table.columns, "retailerid", "date"
    )
    return write_to_warehouse(
        retailer_arrivals_df, warehouse, UPLOAD_SESSIONS.name, process_batch, interval
    )


def _deduplicate_arrivals(
    draft: Draft, state_table: Table, df: DataFrame
) -> tuple[DataFrame, frozenset[int]]:
    """Return the distinct arrivals not seen in earlier batches, along with the batch's load months.

    Duplicates share a load time and id, so only the batch's months and id range are scanned.
    """
    batch = materialize_batch(state_table, df.distinct())
    if batch.months.isdisjoint(draft.months(state_table)):
        return batch.rows, batch.months
    duplicate_keys_df = find_common_keys(
        draft.read(state_table, batch.months).filter(batch.in_key_range),
        batch.rows,
        state_table.key,
    )
    return (
        batch.rows.join(materialize(duplicate_keys_df), state_table.key, "left_anti"),
        batch.months,
    )


def _build_partial_sessions(arrivals: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate arrivals by retailer and tumbling window. A gap-sized window cannot contain two sessions.

    The number of partial sessions per retailer is then bounded by the time range, regardless of data skew.
    """
    time_window = window("loaded_at", f"{max(gap_micros, 1)} microseconds")
    return (
        arrivals.groupBy(col("retailerid").alias("retailer_id"), time_window)
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            count("*").alias("arrivals"),
            F.min("date").alias("first_sale_date"),
            F.max("date").alias("last_sale_date"),
        )
        .drop("window")
    )


def _merge_sessions(sessions_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each retailer's sessions that overlap or are at most `gap_micros` apart."""
    retailer_window = Window.partitionBy("retailer_id").orderBy("first_loaded_at")
    max_previous_end = F.max(unix_micros("last_loaded_at")).over(
        retailer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_pause",
            unix_micros("first_loaded_at") - max_previous_end > gap_micros,
        )
        .withColumn("session", count_if("after_pause").over(retailer_window))
        .groupBy("retailer_id", "session")
        .agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.sum("arrivals").alias("arrivals"),
            F.min("first_sale_date").alias("first_sale_date"),
            F.max("last_sale_date").alias("last_sale_date"),
        )
        .drop("session")
    )
