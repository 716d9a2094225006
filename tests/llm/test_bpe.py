"""Tests that BPE encoding and decoding exactly match the `tokenizers` library."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.bpe import Codec, decode_documents, encode_documents
from tallyhouse.llm.merges import MergeTable
from tallyhouse.llm.pre_tokens import MemoCache, pre_tokenize, resolve_tokenizer_path
from tallyhouse.llm.queries import bpe_round_trip, read
from tests.llm.corpus import (
    make_edge_case_texts,
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def encode_with_reference(name: str, rows) -> list[tuple[int | None, bytes, str]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    return [
        (doc_id, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False))
        for doc_id, ids in encoded
    ]


def make_random_merges(seed: int) -> tuple[dict[str, int], list[tuple[str, str]]]:
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) <= 5:
            tokens.append("".join(pair))
            merges.append(pair)
    return {token: token_id for token_id, token in enumerate(tokens)}, merges


@pytest.mark.parametrize("seed", range(10))
def test_validation_flags_exactly_the_incorrect_speculative_encodings(seed):
    vocabulary, merges = make_random_merges(seed)
    merge_table = MergeTable(vocabulary, merges)
    reference_model = models.BPE(vocabulary, merges)
    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    ]
    expected = [
        [token.id for token in reference_model.tokenize(word)] for word in words
    ]

    tokens, offsets = merge_table.speculate(*merge_table.spell(words))
    mismatches = [
        i
        for i, candidate in enumerate(np.split(tokens, offsets[1:-1]))
        if candidate.tolist() != expected[i]
    ]
    assert merge_table.failing_words(
        tokens, offsets
    ).tolist() == mismatches and 0 < len(mismatches) < len(words)
    assert merge_table.encode(pa.array(words)).to_pylist() == expected


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_edge_case_texts_match_reference_tokenizer(spark, name):
    rows = [
        *make_edge_case_rows(),
        *enumerate(make_edge_case_texts(3000)),
        (-1, "ab" * 100_000),
    ]
    encoded_df = encode_documents(
        make_documents_df(spark, rows), resolve_tokenizer_path(name), with_decoded=True
    )
    assert collect_multiset(encoded_df) == Counter(encode_with_reference(name, rows))


def test_byte_level_bpe_round_trip_is_lossless(spark):
    rows = [*make_edge_case_rows(), *enumerate(make_edge_case_texts(300))]
    path = resolve_tokenizer_path(BYTE_BPE)
    decoded_df = decode_documents(
        encode_documents(make_documents_df(spark, rows), path), path
    )
    assert collect_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference():
    path = resolve_tokenizer_path(BYTE_BPE)
    ids = [64, 999_999, 127, 50256]
    decoded = Codec(path).decode(pa.array([np.array(ids, "<u4").tobytes(), b""]))
    assert decoded.to_pylist() == [
        Tokenizer.from_file(str(path)).decode(ids, False),
        "",
    ]


def test_rejects_tokenizer_with_tokens_spanning_words(tmp_path):
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "fĠ"]
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)}, [("f", "Ġ")]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="beyond a space"):
        Codec(tmp_path / "spanning.json")


def test_pre_tokens_concatenate_to_original_text():
    assert pre_tokenize(pa.array(["a  b\nc\xa0 d", "", " e"])).to_pylist() == [
        ["a", "  b", "\nc\xa0 d"],
        [],
        [" e"],
    ]


def test_full_cache_returns_correct_results_and_computes_only_misses():
    cache_misses = []

    def compute_lengths(strings: pa.Array) -> pa.Array:
        cache_misses.extend(strings.to_pylist())
        return pa.array(
            [[len(string)] for string in strings.to_pylist()], pa.list_(pa.uint32())
        )

    cache = MemoCache(compute_lengths, {}, max_bytes=3)
    assert cache(pa.array(["a", "bb", "a", "ccc"])).to_pylist() == [[1], [2], [1], [3]]
    assert cache(pa.array(["ccc", "bb"])).to_pylist() == [[3], [2]]
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_BPE)
        ).collect()
        == []
    )
