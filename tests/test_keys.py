"""Tests for key bitmaps, using Python sets as the reference, and the data quality checks built on them."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tallyhouse.operators.checks import AllowedValues, NotNull, Unique, count_failures
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.operators.keys import (
    find_common_keys,
    split_duplicate_candidates,
    summarize_keys,
)
from tallyhouse.tables import RETAILERS
from tests.support import columns, make_df, values

pytestmark = pytest.mark.usefixtures("many_partitions")

# Boundary values of the bigint range and of the 64-bit bitmap words around zero.
BOUNDARY_KEYS = [
    None,
    -(2**63),
    1 - 2**63,
    -65,
    -64,
    -1,
    0,
    31,
    32,
    63,
    64,
    2**63 - 64,
    2**63 - 1,
]


def make_random_keys(seed: int, count: int) -> list[int | None]:
    rng = Random(seed)
    return [
        rng.choice([rng.choice(BOUNDARY_KEYS), rng.randrange(-500, 500)])
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "keys",
    [BOUNDARY_KEYS, make_random_keys(1, 2000), list(range(-128, 128))],
    ids=["edges", "mixed", "full"],
)
def test_summarize_keys_counts_nulls_and_duplicates_exactly(spark, keys):
    non_null_keys = [key for key in keys if key is not None]
    summary = summarize_keys(columns(spark, id=keys), "id").first()
    assert summary[:3] == (
        len(keys),
        keys.count(None),
        len(non_null_keys) - len(set(non_null_keys)),
    )
    assert (
        0 <= min(non_null_keys) - summary.lowest < 64
        and 0 <= summary.highest - max(non_null_keys) < 64
    )


def test_summarize_keys_handles_empty_input(spark):
    assert values(summarize_keys(spark.range(0), "id")) == [(0, 0, 0, None, None)]


def test_find_common_keys_returns_intersection_per_group(spark):
    stored_keys = make_random_keys(2, 1500)
    batch_keys = make_random_keys(3, 300)
    groups = [i % 3 for i in range(len(stored_keys))]
    common_df = find_common_keys(
        columns(spark, id=stored_keys, group=groups),
        columns(spark, id=batch_keys),
        "id",
        "group",
    )
    expected = {
        (key, group)
        for key, group in zip(stored_keys, groups)
        if key is not None and key in batch_keys
    }
    assert values(common_df, "id", "group") == sorted(expected)


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
@pytest.mark.parametrize(
    "keys",
    [BOUNDARY_KEYS, BOUNDARY_KEYS * 2, make_random_keys(4, 400)],
    ids=["single", "double", "mixed"],
)
def test_duplicate_and_null_keys_are_never_classified_as_unique(
    spark, configure, keys, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    unique_keys, candidate_keys = (
        values(df, "id")
        for df in split_duplicate_candidates(columns(spark, id=keys), "id")
    )
    assert Counter(unique_keys + candidate_keys) == Counter(keys)
    assert all(key is not None and keys.count(key) == 1 for key in unique_keys)


def test_key_occurring_twice_does_not_mark_adjacent_keys_as_candidates(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10MB"})
    _, candidates_df = split_duplicate_candidates(
        columns(spark, id=[*range(-200, 200), -1, 63, 70, 70]), "id"
    )
    assert values(candidates_df, "id") == sorted(
        [-1, -1, 63, 63, 70, 70, *range(64, 128)]
    )


def test_violations_are_counted_per_check(spark):
    rows = [
        (1, "Shop", "Offline", None),
        (1, "Shop", "Offline", ""),
        (1, "Web", "Online", None),
        (2, "Web", "online", None),
        (2, None, "online", "Lyon"),
        (None, None, None, "Lyon"),
        (None, "Stall", "Offline", None),
    ]
    retailers_df = make_df(
        spark, RETAILERS, [dict(zip(RETAILERS.columns, row)) for row in rows]
    )
    expected = {
        Unique("retailer_id"): 2,
        Unique("location"): 1,
        NotNull("retailer_id"): 2,
        NotNull("location"): 4,
        NotNull("location", where="channel = 'Offline'"): 2,
        AllowedValues("channel", ("Online", "Offline")): 2,
    }
    assert count_failures(retailers_df, list(expected)) == expected
    assert {
        check: check.violations(retailers_df).count() for check in expected
    } == expected
    assert count_failures(retailers_df.limit(0), list(expected)) == dict.fromkeys(
        expected, 0
    )


@pytest.mark.parametrize(
    ("limit", "largest"),
    [("10MB", 10 * 2**20), ("2k", 2048), ("512", 512), ("7b", 7), (-1, -1)],
)
def test_fits_broadcast_uses_session_threshold(spark, configure, limit, largest):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    assert fits_broadcast(spark, largest) and not fits_broadcast(spark, largest + 1)
