"""Spark session creation, task sizing and concurrent job submission."""

from __future__ import annotations

import re
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution (AQE) splits partitions skewed by a hot join key or month.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build generates several hundred classes. With a 100-entry codegen cache, every run would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Opening files and listing directories are cheap on a local disk.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}

# During a sort, sales rows take up to 30 times their file or shuffle size in memory.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
    # Scale down the open cost to keep the default number of small files per task.
    "spark.sql.files.openCostInBytes": 2**19,
}
_ROWS_PER_LONG_TASK = 25_000_000

_lock = threading.Lock()
_active_scope_counts: Counter[SparkSession] = Counter()
_saved_size_settings: dict[SparkSession, dict[str, str | None]] = {}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    defaults = RECOMMENDED_SETTINGS | (
        LOCAL_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting_in_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as `10MB`, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so that larger inputs add tasks instead of spilling sorts to disk.

    These settings are session-wide, so they also affect other threads until the last active scope exits.
    """
    with _lock:
        if not _active_scope_counts[spark]:
            keys_to_override = [
                key
                for key, size in _SMALL_TASK_BYTES.items()
                if get_setting_in_bytes(spark, key) > size
            ]
            _saved_size_settings[spark] = {
                key: spark.conf.get(key, None) for key in keys_to_override
            }
            for key in keys_to_override:
                spark.conf.set(key, _SMALL_TASK_BYTES[key])
        _active_scope_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_scope_counts[spark] -= 1
            if not _active_scope_counts[spark]:
                del _active_scope_counts[spark]
                for key, value in _saved_size_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


@contextmanager
def in_long_tasks(rows: DataFrame, row_count: int | None = None) -> Iterator[DataFrame]:
    """Yield stored `rows` coalesced to one partition per core, or more for very large inputs.

    Intended for aggregations that greatly reduce the row count. Each task shuffles every group it sees, so with
    fixed-size tasks the shuffle would grow with rows times groups. Coalescing small input splits balances large and
    tiny files. Triggers a count unless `row_count` is given.
    """
    spark = rows.sparkSession
    row_count = rows.count() if row_count is None else row_count
    num_partitions = max(
        spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_LONG_TASK + 1
    )
    with small_tasks(spark):
        yield rows.coalesce(num_partitions)


@contextmanager
def background(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield `submit(func, *args)`, which runs a function in a thread pool. Wait for all submitted calls on exit.

    The calls inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(threads) as pool:

        def submit(func: Callable, *args: Any) -> Future:
            return pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), *args
            )

        yield submit


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    If a step fails, its exception is raised after all steps have finished.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with background(spark, len(steps)) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
