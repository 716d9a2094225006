"""Tests that sketches estimate containment and Jaccard similarity, and that merging them matches set union."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws

from tallyhouse.llm.fingerprints import (
    Sketcher,
    containment,
    fingerprint_documents,
    jaccard_similarity,
)
from tallyhouse.llm.words import build_shingle_sets
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    shingles,
)

ONE, OTHER = "one", "other"


def compute_sketches(spark, pairs, sketcher: Sketcher = Sketcher()):
    texts_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    combined_sketch = sketcher.sketch(concat_ws(" ", "one", "other")).alias("both")
    return texts_df.select(
        sketcher.sketch("one").alias("one"),
        sketcher.sketch("other").alias("other"),
        combined_sketch,
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*make_edge_case_rows(), (1, "one"), (2, "two words")]],
    ids=["empty", "odd"],
)
def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark, rows):
    expected = Counter()
    for doc_id, text in rows:
        hashes = (build_shingle_sets(pa.array([text or ""]), 5)[0] // 2).tolist()
        expected[
            doc_id, *([value for value in hashes if value < 2**60] or hashes[:1])
        ] += 1
    actual = fingerprint_documents(make_documents_df(spark, rows)).collect()
    assert Counter((row.doc_id, *row.sketch) for row in actual) == expected


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage = make_prose(1, 300)
    pairs = [
        (passage, f"{make_prose(2, 30_000)} {passage}"),
        (passage, make_prose(2, 30_000)),
    ]
    contained, unrelated = (
        compute_sketches(spark, pairs)
        .select(containment(ONE, OTHER), jaccard_similarity(ONE, OTHER))
        .collect()
    )
    assert contained[0] == 1 and contained[1] < 0.02 and unrelated[0] < 0.05


def test_estimates_are_close_to_exact_values(spark):
    left_text = f"{make_prose(1, 6000)} {make_prose(2, 2000)}"
    right_text = f"{make_prose(1, 6000)} {make_prose(3, 9000)}"
    left_set = shingles(left_text, 5)
    right_set = shingles(right_text, 5)
    estimates = (
        containment(ONE, OTHER),
        jaccard_similarity(ONE, OTHER),
        Sketcher().estimated_shingles(ONE),
    )
    expected = (
        len(left_set & right_set) / len(left_set),
        len(left_set & right_set) / len(left_set | right_set),
        len(left_set),
    )
    assert tuple(
        compute_sketches(spark, [(left_text, right_text)]).select(*estimates).first()
    ) == pytest.approx(expected, rel=0.1)


def test_merged_sketches_equal_sketch_of_union(spark):
    sketcher = Sketcher(words=1)
    pairs = [
        (make_prose(seed, seed % 7), make_prose(-seed - 99, seed)) for seed in range(60)
    ]
    assert (
        compute_sketches(spark, pairs, sketcher)
        .filter(sketcher.merge(ONE, OTHER) != col("both"))
        .collect()
        == []
    )


def test_empty_and_short_texts_match_only_if_equal_after_normalization(spark):
    pairs = [(None, ""), ("", "word"), ("word", ""), ("A b", "a  B"), ("one", "two")]
    actual = (
        compute_sketches(spark, pairs)
        .select(containment(ONE, OTHER), jaccard_similarity(ONE, OTHER))
        .collect()
    )
    assert list(map(tuple, actual)) == [(1, 1), (0, 0), (0, 0), (1, 1), (0, 0)]
