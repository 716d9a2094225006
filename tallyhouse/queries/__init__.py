"""Entry points for running each of the library's jobs on a folder of Parquet tables.

A query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a new warehouse in scratch
space and never modify `data_dir`. Where a result can be expressed in SQL, the equivalent statement is in `sql/` and
the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.queries import audits, estimates, records, reports, star, updates

QUERY_MODULES = (
    records,
    star,
    updates,
    audits,
    reports,
    estimates,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
