"""Tests that token counts aggregated from pre-tokens match those from tokenizing the full text."""

from __future__ import annotations

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.pre_tokens import resolve_tokenizer_path
from tallyhouse.llm.queries import read, token_counts
from tallyhouse.llm.token_counts import count_tokens
from tests.llm.corpus import (
    make_edge_case_texts,
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def count_with_reference(
    tokenizer_name: str, rows
) -> list[tuple[int | None, int, int]]:
    path = str(resolve_tokenizer_path(tokenizer_name))
    tokenizer = (
        SentencePieceProcessor(model_file=path)
        if tokenizer_name == SENTENCEPIECE_MODEL
        else Tokenizer.from_file(path)
    )
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    ("name", "max_common"),
    [
        (SENTENCEPIECE_MODEL, 0),
        (SENTENCEPIECE_MODEL, 5000),
        ("byte_bpe_50k.json", 300),
        ("word_bpe_49k.json", 300),
    ],
)
def test_counts_match_reference_tokenizer_for_any_broadcast_size(
    spark, name, max_common
):
    rows = [
        *make_edge_case_rows(),
        *enumerate(make_edge_case_texts(3000)),
        *[(-1, "see " + "x" * 500)] * 300,
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), resolve_tokenizer_path(name), max_common
    )
    assert collect_multiset(counts_df) == Counter(count_with_reference(name, rows))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["empty", "blank"])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert collect_multiset(
        count_tokens(
            make_documents_df(spark, rows), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
        )
    ) == Counter(count_with_reference(SENTENCEPIECE_MODEL, rows))
