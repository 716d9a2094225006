"""Z-order clustering, which keeps the value ranges of several columns narrow within each section of a file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, rand, shiftleft, when

from tallyhouse.functions.columns import array_literal


def sample_values(
    df: DataFrame, columns: Sequence[Column | str], sample_size: int, row_count: int
) -> list[list]:
    """Sample about `sample_size` rows, at most twice that, and return each column's sorted non-null values."""
    fraction = min(1.0, sample_size / max(row_count, 1))
    sample = (
        df.select(*columns)
        .sample(fraction, seed=1)
        .orderBy(rand(2))
        .take(2 * sample_size)
    )
    return [
        sorted(row[i] for row in sample if row[i] is not None)
        for i in range(len(columns))
    ]


def with_z_order(
    df: DataFrame, columns: Sequence[Column], name: str, row_count: int, bits: int
) -> DataFrame:
    """Add a Z-order value computed from the ranks of integer, date or string `columns`.

    Ranks rather than values are interleaved, so sparse ids and skewed columns split as evenly as dense ones. The
    rank of a value comes from a binary search among `2 ** bits` quantiles of its column, and each step yields the
    next bit of the rank.
    """
    values = {f"_value_{i}": column for i, column in enumerate(columns)}
    ranks = [f"_rank_{i}" for i in range(len(columns))]
    df = df.withColumns(values | dict.fromkeys(ranks, lit(0)))
    quantiles = [
        array_literal(
            _select_evenly_spaced(sample, 1 << bits),
            df.schema[value].dataType.simpleString(),
        )
        for value, sample in zip(
            values, sample_values(df, list(values), 16 << bits, row_count)
        )
    ]
    for bit in reversed(range(bits)):
        updated_ranks = {}
        for value, rank, bounds in zip(values, ranks, quantiles):
            midpoint = col(rank).bitwiseOR(1 << bit)
            updated_ranks[rank] = when(
                col(value) >= get(bounds, midpoint), midpoint
            ).otherwise(col(rank))
        df = df.withColumns(updated_ranks)
    interleave_lookup = array_literal(
        [_spread_bits(rank, len(columns)) for rank in range(1 << bits)], "bigint"
    )
    z_value = sum(
        shiftleft(get(interleave_lookup, rank), i)
        for i, rank in enumerate(reversed(ranks))
    )
    return df.withColumn(name, z_value).drop(*values, *ranks)


def _select_evenly_spaced(values: list, count: int) -> list:
    return [values[len(values) * i // count] for i in range(count)] if values else []


def _spread_bits(number: int, stride: int) -> int:
    return sum(
        (number >> bit & 1) << bit * stride for bit in range(number.bit_length())
    )
