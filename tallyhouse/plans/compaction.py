"""Compact the small files left by appends without causing builds to reprocess the compacted rows as new."""

from __future__ import annotations

from collections.abc import Iterable

from tallyhouse.plans.build import STAGED_RAW_FOLDERS
from tallyhouse.plans.layout import LOOKUP_COLUMNS, cluster_table, merge_writes
from tallyhouse.sources.warehouse import Draft, Warehouse
from tallyhouse.tables import RAW, Table


def compact(
    warehouse: Warehouse, table: Table, months: Iterable[int] | None = None
) -> None:
    """Compact a table, or the given months of it, clustering the rows if the table has lookup columns."""
    with warehouse.draft() as draft:
        if table == RAW and draft.progress.get(STAGED_RAW_FOLDERS) is not None:
            _compact_staged_months(
                draft, draft.months(RAW) if months is None else months
            )
        else:
            (cluster_table if table in LOOKUP_COLUMNS else merge_writes)(
                draft, table, months
            )
        draft.publish()


def _compact_staged_months(draft: Draft, months: Iterable[int]) -> None:
    """Compact only fully staged raw folders. The rest stay separate so that a later build can still find them."""
    staged_folders = set(draft.progress[STAGED_RAW_FOLDERS])
    source_folders = staged_folders & draft.paths(RAW, months).keys()
    cluster_table(draft, RAW, months=[], source=draft.read_folders(RAW, source_folders))
    compacted_folders = draft.paths(RAW).keys() - draft.base.paths(RAW).keys()
    draft.drop_folders(RAW, source_folders)
    draft.progress[STAGED_RAW_FOLDERS] = sorted(
        staged_folders - source_folders | compacted_folders
    )
