"""Tests that compare the generic operators with plain Python results on multi-partition input."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, lit
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.incremental import evaluate_not_in
from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.ordering import (
    nulls_last,
    with_row_number,
    with_grouped_running_total,
    with_running_totals,
    with_lag,
)
from tallyhouse.tables import PRODUCTS
from tests.support import columns, make_df, values

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_keys(count: int) -> list[int | None]:
    rng = Random(1)
    return [rng.choice([7, 7, None, rng.randrange(100)]) for _ in range(count)]


def test_row_number_orders_by_utf8_bytes_with_nulls_last(spark):
    names = [
        f"{prefix}{i}"
        for i in range(300)
        for prefix in ("a", "B", "é", "～", "\U0001f600")
    ] + [""]
    numbered_df = with_row_number(
        columns(spark, name=[None, *names]), nulls_last("name"), "id", first=10
    )
    assert values(numbered_df, "id", "name") == list(
        enumerate([*sorted(names, key=str.encode), None], 10)
    )


def test_running_totals_are_exact_across_blocks(spark):
    unscaled_amounts = [10**33 + i for i in range(500)]
    df = columns(
        spark,
        at=range(500),
        amount=(Decimal(f"{amount}e-4") for amount in unscaled_amounts),
    )
    result_df = with_running_totals(df, ["at"], position=lit(1), total=col("amount"))
    expected_totals = (Decimal(f"{total}e-4") for total in accumulate(unscaled_amounts))
    assert values(result_df, "position", "total") == list(enumerate(expected_totals, 1))


def test_grouped_running_total_handles_hot_key_across_blocks(spark):
    keys = make_skewed_keys(1000)
    totals_by_key = Counter()
    expected = []
    for i, key in enumerate(keys):
        totals_by_key[key] += i
        expected.append((i, totals_by_key[key]))
    result_df = with_grouped_running_total(
        columns(spark, at=range(1000), key=keys),
        ["key"],
        ["at"],
        col("at"),
        "sum",
        "end",
    )
    assert values(result_df, "at", "sum", "end") == [
        (i, total, totals_by_key[keys[i]]) for i, total in expected
    ]


@pytest.mark.parametrize("chunk_rows", [1, 7, 10_000])
def test_lag_finds_previous_row_across_chunks(spark, chunk_rows):
    keys = make_skewed_keys(500)
    previous_by_key = {}
    expected = []
    for i, key in enumerate(keys):
        expected.append((i, previous_by_key.get(key)))
        previous_by_key[key] = i
    result_df = with_lag(
        columns(spark, at=range(500), key=keys),
        "key",
        ["at"],
        col("at"),
        "before",
        chunk_rows,
    )
    assert values(result_df, "at", "before") == expected


def test_as_of_join_matches_latest_entry_on_or_before_date(spark):
    rng = Random(2)
    keys = make_skewed_keys(400)
    days = [date(2024, 1, 1) + timedelta(rng.randrange(30)) for _ in keys]
    entries = sorted(
        {(key, day) for key, day in zip(keys, reversed(days)) if key is not None}
    )[::3]
    timeline_df = columns(
        spark,
        key=(k for k, _ in entries),
        since=(d for _, d in entries),
        entry=range(len(entries)),
    )
    joined_df = as_of_join(
        columns(spark, at=range(400), key=keys, day=days),
        timeline_df,
        "key",
        on="day",
        since="since",
    )
    assert values(joined_df, "at", "entry") == [
        (
            i,
            max(
                (
                    entry
                    for entry, (k, valid_from) in enumerate(entries)
                    if k == key and valid_from <= day
                ),
                default=None,
            ),
        )
        for i, (key, day) in enumerate(zip(keys, days))
    ]


def test_connected_components_handles_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(4000, 4300)),
        (-1, -1),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    labels_df = connected_components(
        columns(spark, a=(a for a, _ in edges), b=(b for _, b in edges))
    )
    assert values(labels_df) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ([], [(1, True), (2, True), (None, True)]),
        ([1], [(2, True), (None, False)]),
        ([1, None], [(2, False), (None, False)]),
    ],
)
def test_not_in_follows_three_valued_logic(spark, stored, expected):
    def make_products_df(ids):
        return make_df(spark, PRODUCTS, [{"product_id": key} for key in ids])

    assert (
        values(
            evaluate_not_in(
                make_products_df([1, 2, 2, None]),
                make_products_df(stored),
                "product_id",
            )
        )
        == expected
    )
