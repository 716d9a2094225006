"""Catalog of all warehouse tables written by this library's jobs."""

from __future__ import annotations

from tallyhouse.analytics.estimates import REACH_SKETCHES
from tallyhouse.models.suite import CHECK_EVIDENCE
from tallyhouse.plans.backlog import DELIVERY_LOG
from tallyhouse.plans.batches import BATCH_AUDIT, QUARANTINED_BATCHES
from tallyhouse.plans.build import BUILD_LOG
from tallyhouse.plans.ingest import FLAGGED_RECORDS, QUARANTINE
from tallyhouse.plans.steps import MODELS
from tallyhouse.plans.withdrawal import WITHDRAWN_SALES
from tallyhouse.sources.csv_files import REJECTS
from tallyhouse.streaming.csv_ingest import LANDED_SALES, UNKEYED_RECORDS
from tallyhouse.streaming.monitoring import (
    HOURLY_QUALITY,
    SEEN_BY_MONITOR,
    SEEN_BY_SESSIONS,
    UPLOAD_SESSIONS,
)
from tallyhouse.streaming.sales import (
    BRAND_SIGHTINGS,
    LIVE_FACT,
    SALE_VERSIONS,
    STREAMED_MEMBERS,
)
from tallyhouse.tables import PRODUCT_VERSIONS, RAW

LOAD_TABLES = (
    RAW,
    REJECTS,
    FLAGGED_RECORDS,
    QUARANTINE,
    DELIVERY_LOG,
    BATCH_AUDIT,
    QUARANTINED_BATCHES,
    WITHDRAWN_SALES,
)
MODEL_TABLES = (*MODELS, BUILD_LOG, CHECK_EVIDENCE, PRODUCT_VERSIONS, REACH_SKETCHES)
STREAM_TABLES = (
    LANDED_SALES,
    UNKEYED_RECORDS,
    LIVE_FACT,
    HOURLY_QUALITY,
    UPLOAD_SESSIONS,
)
STREAM_STATE_TABLES = (
    SALE_VERSIONS,
    STREAMED_MEMBERS,
    BRAND_SIGHTINGS,
    SEEN_BY_MONITOR,
    SEEN_BY_SESSIONS,
)

ALL_TABLES = (*LOAD_TABLES, *MODEL_TABLES, *STREAM_TABLES, *STREAM_STATE_TABLES)
