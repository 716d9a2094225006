"""Scratch storage for intermediate results, in the shared directory set by `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources.files import TempFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_application_folders: dict[str | None, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode (`local` or `local[n]`), where all tasks run in one process."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str | None:
    """Return the session's checkpoint directory, if configured."""
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = shared_folder(spark)
    if not checkpoint_dir and not runs_on_one_machine(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    with _lock:
        if checkpoint_dir not in _application_folders:
            folder = TempFolder(
                spark, checkpoint_dir or tempfile.gettempdir(), "tallyhouse"
            )
            folder.remove_on_exit()
            _application_folders[checkpoint_dir] = folder.path
        return _application_folders[checkpoint_dir]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique shared storage path, deleted when the enclosing `scratch_scope`, or else the application, exits."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch data on exit. DataFrames created in the scope must not outlive it."""
    folder = TempFolder(spark, _get_application_folder(spark), "scope")
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in scratch storage and read them back, so they are computed only once.

    This truncates the lineage, and the result survives executor loss. Spark also knows its actual size, so it
    broadcasts the table only if it is small; otherwise it reshuffles it, which enables skew join optimization.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch data."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _write_and_read(compute(), path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
