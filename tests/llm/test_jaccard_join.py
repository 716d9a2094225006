"""Tests that the Jaccard join finds exactly the same links as a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.jaccard_join import (
    JoinOptions,
    drop_near_duplicates,
    link_documents,
)
from tallyhouse.llm.queries import read, shingle_duplicates
from tallyhouse.llm.signature_tree import (
    build_bitmap,
    build_exact_leaves,
    build_hashed_leaves,
    find_similar_pairs,
)
from tests.llm.corpus import (
    collect_multiset,
    brute_force_components,
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    shingles,
)

COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def brute_force_jaccard_join(
    rows, shingle_size: int, threshold_percent: int
) -> Counter:
    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]

    def is_similar(left: int, right: int) -> bool:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    components = brute_force_components(doc_ids, is_similar)
    return Counter(
        (doc_id, len(shingle_set), *component)
        for doc_id, shingle_set, component in zip(doc_ids, shingle_sets, components)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"typo{seed}"
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple[int | None, str | None]]:
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [
        *[make_prose(1)] * 60,
        *(
            apply_random_edits(make_prose(2, 130), seed, 1 + seed % 3)
            for seed in range(70)
        ),
        *(" ".join(vocabulary[start : start + 100]) for start in range(0, 300, 6)),
        *(
            " ".join(vocabulary[:length])
            for length in (19, 20, 23, 120, 125, 131, 140, 250, 262)
        ),
        *(
            f"{make_prose(3, 40)} {make_prose(seed, seed % 12)}"
            for seed in range(100, 160)
        ),
        *("Two words", "two\tWORDS\n", "two", "É", "é"),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, make_prose(1))]


@pytest.mark.parametrize("split", [False, True], ids=["one tree", "two trees"])
def test_traversal_finds_all_pairs_and_exact_leaves_have_no_false_positives(split):
    rng = np.random.default_rng(3)
    base_sets = [rng.choice(5000, size, replace=False) for size in (3, 20, 22, 60, 200)]
    shingle_sets = [
        np.unique([base[0], *base[rng.random(len(base)) < 0.9]])
        for base in base_sets
        for _ in range(15)
    ]
    right_mask = rng.random(len(shingle_sets)) < 0.2 if split else None
    pairs = [
        pair
        for pair in combinations(range(len(shingle_sets)), 2)
        if not split or right_mask[list(pair)].sum() == 1
    ]
    expected = {
        (left, right)
        for left, right in pairs
        if 5 * len(np.intersect1d(shingle_sets[left], shingle_sets[right]))
        >= 4 * len(np.union1d(shingle_sets[left], shingle_sets[right]))
    }

    def traverse(leaves) -> list[tuple[int, int]]:
        return sorted(
            tuple(sorted(pair))
            for pair in zip(*find_similar_pairs(leaves, right_mask, Fraction(4, 5)))
        )

    hashed_leaves = build_hashed_leaves(
        np.stack(
            [build_bitmap(shingle_set % 256, 256) for shingle_set in shingle_sets]
        ),
        np.array(list(map(len, shingle_sets))),
    )
    assert traverse(build_exact_leaves(shingle_sets)) == sorted(expected)
    assert (
        expected <= set(traverse(hashed_leaves))
        and len(traverse(hashed_leaves)) < len(pairs) / 4
    )


def test_links_match_brute_force_when_groups_span_many_blocks(spark, many_partitions):
    rows = make_edge_case_corpus()
    options = JoinOptions(
        words=4, threshold=0.85, frequency_bits=8, block_rows=16, block_shingles=1000
    )
    assert collect_multiset(
        link_documents(make_documents_df(spark, rows), options), *COLUMNS
    ) == brute_force_jaccard_join(rows, 4, 85)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    base_text = make_prose(1, 200)
    rows = [
        (5, base_text),
        (3, apply_random_edits(base_text, 1, 1)),
        (None, base_text),
        (4, base_text.upper()),
        (6, make_prose(2)),
        *make_edge_case_rows(),
        (9002, ""),
    ]
    input_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[1], rows[4], *set(make_edge_case_rows()), (9002, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert link_documents(make_documents_df(spark, [])).collect() == []
