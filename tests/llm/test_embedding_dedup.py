"""Tests that the grid order join finds exactly the same links as a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from tallyhouse.llm import embedding_dedup
from tallyhouse.llm.classes import build_tile_result
from tallyhouse.llm.embedding_dedup import GridOptions, link_embeddings
from tests.llm.corpus import (
    collect_multiset,
    brute_force_components,
    with_conflicting_columns,
)

COLUMNS = ("vec_id", "n_links", "component_id")


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    )


def brute_force_dedup(rows, threshold: float) -> Counter:
    def normalize(vector, label):
        is_valid = (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
        )
        return (
            np.array(vector) / math.hypot(*vector) if is_valid and any(vector) else None
        )

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(*row[1:]) for row in rows]

    def is_linked(i: int, j: int) -> bool:
        if (
            unit_vectors[i] is None
            or unit_vectors[j] is None
            or len(unit_vectors[i]) != len(unit_vectors[j])
        ):
            return False
        return (
            rows[i][2] == rows[j][2] and unit_vectors[i] @ unit_vectors[j] >= threshold
        )

    return Counter(
        (vec_id, *result)
        for vec_id, result in zip(ids, brute_force_components(ids, is_linked))
    )


def test_links_match_brute_force_with_most_block_pairs_pruned(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 3)) @ rng.normal(size=(3, 12)) + 0.05 * rng.normal(
        size=(600, 12)
    )
    vectors[:200] = vectors[0] + 0.2 * rng.normal(size=(200, 12))
    rows = [
        (vec_id, vector.tolist(), 0 if vec_id % 10 else vec_id // 100)
        for vec_id, vector in enumerate(vectors)
    ]

    pair_counts = []
    original_search = embedding_dedup._search

    def search_spy(sorted_df, pairs_df, options):
        pair_counts.append(pairs_df.count())
        return original_search(sorted_df, pairs_df, options)

    monkeypatch.setattr(embedding_dedup, "_search", search_spy)
    result_df = link_embeddings(
        make_embeddings_df(spark, rows),
        GridOptions(threshold=0.99, block_rows=15, leaf_rows=4),
    )
    assert collect_multiset(result_df, *COLUMNS) == brute_force_dedup(rows, 0.99)
    assert pair_counts[0] < 0.5 * 40 * 41 / 2


def test_invalid_vectors_are_isolated_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *[
            (20, [3.0, 4.0], None),
            (21, [3.0, 4.0], None),
            (22, [3.0, 4.0], 2),
            (23, [3.0, 4.0, 0.0], 1),
        ],
        *[
            (30, [3.0, 4.0], 1),
            (30, [3.0, 4.0], 1),
            (31, [3e300, 4e300], 1),
            (None, [3e-300, 4e-300], 1),
        ],
        *[(32, [4.0, 3.0], 1), (33, [5.0, 2.0], 1), (34, [-3.0, -4.0], 1)],
    ]
    result_df = link_embeddings(make_embeddings_df(spark, rows))
    assert collect_multiset(result_df, *COLUMNS) == brute_force_dedup(rows, 0.93)
    assert collect_multiset(
        result_df.filter("component_id = 30 AND kept"), "vec_id"
    ) == Counter([(30,)])


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(make_embeddings_df(spark, [])).collect() == []


def test_tile_result_has_one_row_per_linked_node():
    nodes = np.array([50, 40, 30, 20, 10])
    duplicate_counts = np.array([1, 2, 3, 4, 5])
    result = build_tile_result(
        nodes, duplicate_counts, np.array([0, 2, 1]), np.array([2, 3, 3])
    ).to_pydict()
    assert result == {"node": [50, 40, 30, 20], "root": [20] * 4, "links": [3, 4, 5, 5]}
