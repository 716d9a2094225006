"""Tests that hashed words and shingles behave like their unhashed equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import iter_chunk_slices, group_batches_by_key
from tallyhouse.llm.counters import count_slots
from tallyhouse.llm.training import sample_texts
from tallyhouse.llm.words import Words, build_shingle_sets
from tests.llm.corpus import collect_multiset, make_documents_df, make_prose, shingles

TEXTS = st.lists(
    st.sampled_from([*"aAb \n\v\0\xa0É", "abcdefgh", "abcdefgi"]), max_size=25
).map("".join)


@settings(deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_size_and_overlap(
    left_text, right_text, shingle_size
):
    hashed_sets = build_shingle_sets(
        pa.array(["left out", left_text, right_text])[1:], shingle_size
    )
    expected_sets = [
        shingles(left_text, shingle_size),
        shingles(right_text, shingle_size),
    ]
    assert list(map(len, hashed_sets)) == list(map(len, expected_sets))
    assert len(np.intersect1d(*hashed_sets)) == len(expected_sets[0] & expected_sets[1])


def test_long_word_hash_depends_on_block_order():
    original_hash, reordered_hash = Words.of(
        pa.array(["x" * 8 + "a" * 8 + "b" * 8, "x" * 8 + "b" * 8 + "a" * 8])
    ).hashes()
    assert original_hash != reordered_hash


def test_chunks_cover_all_rows_and_split_after_oversized_row():
    texts = pa.array(["ab", "", "c" * 50, "d", "e"])
    assert list(iter_chunk_slices(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert list(iter_chunk_slices(texts[:0])) == []


def test_key_group_can_span_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [
        group["key"].to_pylist()
        for group in group_batches_by_key(iter(batches), ["key"])
    ] == [[1], [2, 2, 2], [3]]


def test_counts_are_summed_across_partitions(spark):
    rows = [(doc_id, "a bb bb") for doc_id in range(10)] + [(10, None)]
    assert count_slots(
        make_documents_df(spark, rows), lambda texts: Words.of(texts).lengths, 2
    ).tolist() == [0, 10, 20, 0]


def test_sample_has_requested_size_regardless_of_duplicates_and_ids(spark):
    rows = [(doc_id, make_prose(doc_id, 5)) for doc_id in range(900)]
    sample = collect_multiset(sample_texts(make_documents_df(spark, rows), 20), "text")
    assert len(sample) == sample.total() == 20
    assert (
        collect_multiset(
            sample_texts(
                make_documents_df(spark, [(None, text) for _, text in rows * 2]), 20
            ),
            "text",
        )
        == sample
    )
