"""A directory of Parquet tables with atomic multi-table commits.

Parquet directories cannot be replaced atomically, so data is never overwritten. Each write goes to a new directory,
and a small numbered release manifest lists the directories that make up each table:

    <root>/fact_sales/write-<id>/year_month=202401/id_block=3/*.parquet
    <root>/releases/0000000007.json

Creating the next manifest is the only step visible to readers. A job can therefore write several tables,
validate the output, and then publish all of it or none. Directories from earlier releases are left in place.
A warehouse supports a single writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder, TempFolder
from tallyhouse.sources.parquet_files import (
    NO_SHUFFLE,
    SHUFFLE_BY_MONTH,
    ID_BLOCK,
    NO_MONTH,
    WriteLayout,
    Partition,
    write_parquet,
)
from tallyhouse.tables import Table

MonthFolders = dict[int, list[str]]


class PublishConflict(RuntimeError):
    """Raised when another job has published a release since the draft was created."""


class Warehouse:
    """The tables stored under `root`, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._releases = Folder(spark, f"{self.root}/releases")
        self._origins: WeakKeyDictionary[
            DataFrame, tuple[Table, dict[str, Partition]]
        ] = WeakKeyDictionary()

    def release_numbers(self) -> range:
        """Return the published release numbers. They are contiguous from 1, so a binary search avoids a listing."""

        def is_unpublished(number: int) -> bool:
            return not self._releases.has(_release_file_name(number))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return range(
            1,
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            ),
        )

    def release(self, number: int | None = None) -> Release:
        """Load a published release, by default the latest. Release 0 is the empty warehouse."""
        if number is None:
            number = len(self.release_numbers())
        if number == 0:
            return Release(self, 0, {}, {})
        manifest = json.loads(self._releases.read_text(_release_file_name(number)))
        folders = {
            name: {int(month): paths for month, paths in months.items()}
            for name, months in manifest["tables"].items()
        }
        return Release(self, number, folders, manifest["progress"])

    def draft(self) -> Draft:
        """Create a draft based on the latest release."""
        return Draft(self.release())

    def read(self, table: Table, months: Iterable[int] | None = None) -> DataFrame:
        """Read a table from the latest release. For consistent reads across tables, reuse a single `release()`."""
        release = self.release()
        paths = release.paths(table, months)
        df = release.read_folders(table, paths)
        self._origins[df] = table, paths
        return df

    def unused_folders(self, keep_releases: int = 1) -> list[str]:
        """List directories referenced only by releases older than the last `keep_releases`, for retention cleanup."""
        if keep_releases < 1:
            raise ValueError("keep at least the latest release")

        def get_referenced_paths(numbers: range) -> set[str]:
            tables = (
                months
                for number in numbers
                for months in self.release(number).folders.values()
            )
            return {
                f"{self.root}/{path}"
                for months in tables
                for paths in months.values()
                for path in paths
            }

        numbers = self.release_numbers()
        return sorted(
            get_referenced_paths(numbers[:-keep_releases])
            - get_referenced_paths(numbers[-keep_releases:])
        )

    def _record(self, release: Release) -> None:
        manifest_json = json.dumps(
            {"tables": release.folders, "progress": release.progress},
            indent=1,
            sort_keys=True,
        )
        self._releases.create_text(_release_file_name(release.number), manifest_json)


class Release:
    """A point-in-time snapshot of all tables, including the job progress markers committed with them."""

    def __init__(
        self,
        warehouse: Warehouse,
        number: int,
        folders: dict[str, MonthFolders],
        progress: dict,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.folders = folders
        self.progress = progress
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def months(self, table: Table) -> list[int]:
        """Return the table's non-empty months in ascending order, using metadata only."""
        return sorted(self.folders.get(table.name, {}))

    def paths(
        self, table: Table, months: Iterable[int] | None = None
    ) -> dict[str, Partition]:
        """Map the table's root-relative paths to their (month, block) partitions, optionally filtered by month."""
        folders = self.folders.get(table.name, {})
        selected_months = (
            folders.keys() if months is None else folders.keys() & set(months)
        )
        return {
            path: (month, _parse_id_block(path))
            for month in sorted(selected_months)
            for path in folders[month]
        }

    def write_count(self, table: Table, month: int = NO_MONTH) -> int:
        """Return the maximum number of separate writes that make up any one id block of the month."""
        return max(Counter(self.paths(table, [month]).values()).values(), default=0)

    def read(self, table: Table, months: Iterable[int] | None = None) -> DataFrame:
        """Read the table, optionally pruned to `months` before listing files. A missing table reads as empty."""
        return self.read_folders(table, self.paths(table, months))

    def read_parts(self, table: Table, partitions: Collection[Partition]) -> DataFrame:
        """Read the given (month, block) partitions."""
        return self.read_folders(
            table,
            (
                path
                for path, partition in self.paths(table).items()
                if partition in partitions
            ),
        )

    def read_blocks(self, table: Table, blocks: Collection[int]) -> DataFrame:
        """Read the given id blocks across all months, for lookups by id."""
        # Directories not partitioned by id block, such as those written by version 0.1, may contain any id.
        paths = self.paths(table).items()
        return self.read_folders(
            table,
            (
                path
                for path, (_, block) in paths
                if block in blocks or ID_BLOCK not in path
            ),
        )

    def read_unshared(self, table: Table, other: Release) -> DataFrame:
        """Read the table's directories that the `other` release does not reference."""
        return self.read_folders(
            table, self.paths(table).keys() - other.paths(table).keys()
        )

    def read_folders(self, table: Table, paths: Iterable[str]) -> DataFrame:
        """Read the given `paths`. Directories are immutable, so scans are reused to avoid listing files again."""
        paths = sorted(paths)
        cache_key = (table.name, *paths)
        if cache_key not in self._scans:
            full_paths = (f"{self.warehouse.root}/{path}" for path in paths)
            self._scans[cache_key] = self.spark.read.schema(table.schema).parquet(
                *full_paths
            )
        return self._scans[cache_key]

    def parts_changed_since(self, table: Table, baseline: Release) -> set[Partition]:
        """Return the table's partitions that were written to or emptied since the `baseline` release."""
        return {
            partition
            for _, partition in self.paths(table).items()
            ^ baseline.paths(table).items()
        }

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register each table as a temp view of the same name, skipping tables that do not exist."""
        for table in filter(self.has, tables):
            self.read(table).createOrReplaceTempView(table.name)


class Draft(Release):
    """An uncommitted release. It reads its own writes, which stay invisible to other readers until `publish`.

    Different tables in a draft may be written from different threads. As a context manager, it deletes any
    unpublished output on exit, so a failed job leaves no orphan files.
    """

    def __init__(self, base: Release):
        super().__init__(
            base.warehouse, base.number + 1, dict(base.folders), dict(base.progress)
        )
        self.base = base
        self.rows_written: Counter[Table] = Counter()
        self._written: dict[Table, list[TempFolder]] = defaultdict(list)

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in list(self._written):
            self.revert(table)

    def replace(
        self, table: Table, df: DataFrame, layout: WriteLayout = SHUFFLE_BY_MONTH
    ) -> None:
        """Overwrite the whole table with `df`.

        If `df` came directly from `Warehouse.read` for this table and the layout is `NO_SHUFFLE`, no files are
        rewritten. The table instead shares the existing directories with the release that `df` was read from.
        """
        source_table, paths = self.warehouse._origins.get(df, (None, {}))
        if source_table is table and layout == NO_SHUFFLE:
            self.rows_written[table] += df.count()
            self._set_paths(table, paths)
        else:
            self.replace_months(table, df, self.months(table), layout)

    def append(
        self, table: Table, df: DataFrame, layout: WriteLayout = SHUFFLE_BY_MONTH
    ) -> None:
        """Append `df` without modifying existing files."""
        self.replace_months(table, df, (), layout)

    def replace_months(
        self,
        table: Table,
        df: DataFrame,
        months: Iterable[int],
        layout: WriteLayout = SHUFFLE_BY_MONTH,
    ) -> None:
        """Drop the existing rows in `months`, then append `df`, whose rows may belong to any month."""
        self.replace_parts(table, df, set(self.paths(table, months).values()), layout)

    def replace_parts(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition],
        layout: WriteLayout = SHUFFLE_BY_MONTH,
    ) -> None:
        """Drop the given (month, block) partitions, then append `df`, whose rows may belong to any partition."""
        retained_paths = {
            path: partition
            for path, partition in self.paths(table).items()
            if partition not in partitions
        }
        self._set_paths(table, retained_paths | self._write(table, df, layout))

    def drop_folders(self, table: Table, paths: Collection[str]) -> None:
        """Remove `paths` from the table's metadata. The files are kept for releases that still reference them."""
        self._set_paths(
            table,
            {
                path: partition
                for path, partition in self.paths(table).items()
                if path not in paths
            },
        )

    @contextmanager
    def sparing(self, table: Table, paths: Collection[str]) -> Iterator[None]:
        """Temporarily exclude `paths` from the table so that they are neither read nor replaced."""
        excluded_paths = {
            path: partition
            for path, partition in self.paths(table).items()
            if path in paths
        }
        self.drop_folders(table, excluded_paths)
        try:
            yield
        finally:
            self._set_paths(table, excluded_paths | self.paths(table))

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._set_paths(table, {})

    def added(self, table: Table) -> DataFrame:
        """Return the rows that this draft wrote to the table."""
        return self.read_unshared(table, self.base)

    def changed_months(self, table: Table) -> set[int]:
        """Return the table's months that this draft wrote to or emptied."""
        return {month for month, _ in self.parts_changed_since(table, self.base)}

    def revert(self, table: Table) -> None:
        """Roll back this draft's changes to the table and delete the files written for them."""
        if self.base.has(table):
            self.folders[table.name] = self.base.folders[table.name]
        else:
            self.folders.pop(table.name, None)
        del self.rows_written[table]
        for folder in self._written.pop(table, []):
            folder.remove()

    def publish(self) -> Release:
        """Commit all changes atomically. This is a no-op if the draft has no changes."""
        if (self.folders, self.progress) == (self.base.folders, self.base.progress):
            return self.base
        release = Release(self.warehouse, self.number, self.folders, self.progress)
        release._scans = self._scans
        # The commit may succeed despite a file system error, so its directories must not be deleted in that case.
        written_folders, self._written = self._written, defaultdict(list)
        try:
            self.warehouse._record(release)
        except FileExistsError as error:
            self._written = written_folders
            raise PublishConflict(
                f"another job has published release {self.number}"
            ) from error
        return release

    def _set_paths(self, table: Table, paths: dict[str, Partition]) -> None:
        folders: MonthFolders = {}
        for path, (month, _) in paths.items():
            folders.setdefault(month, []).append(path)
        self.folders[table.name] = folders

    def _write(
        self, table: Table, df: DataFrame, layout: WriteLayout
    ) -> dict[str, Partition]:
        """Write `df` to a new directory and return the resulting partition paths."""
        folder = TempFolder(self.spark, f"{self.warehouse.root}/{table.name}", "write")
        self._written[table].append(folder)
        row_count, partitions = write_parquet(table, df, layout, folder.path)
        self.rows_written[table] += row_count
        if not row_count:
            folder.remove()
        return {
            f"{table.name}/{folder.name}{subpath}": partition
            for partition, subpath in partitions.items()
        }


def _release_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _parse_id_block(path: str) -> int:
    return int(path.partition(f"/{ID_BLOCK}=")[2] or 0)
