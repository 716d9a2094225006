"""General helpers for building column expressions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Hash the columns to 128 bits, as two bigints. Unlike Spark's built-in hashes, this encodes null positions."""
    hash_inputs = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return [
        expr(f"xxhash64({salt}, {hash_inputs}) AS fingerprint_{salt}")
        for salt in (0, 1)
    ]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Convert a short Python sequence to a single array literal, avoiding one expression per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from dicts matching a `struct<...>` schema, without using a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(array_literal(rows, schema)))
