"""Tokenize full texts with a `tokenizer.json` file, using the fastest library that produces identical ids."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from tallyhouse.llm.batches import offsets_to_parent_indices, to_python_strings
from tallyhouse.llm.bpe import token_bytes
from tallyhouse.llm.pre_tokens import pre_tokenize

# The regex that the byte-level pre-tokenizer uses to split text into words.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine fails on very long runs of a single character class.
_LONG_RUN_BYTES = 10_000


class BulkEncoder:
    """Produces the same ids as `tokenizers` with added special tokens, truncation and padding disabled.

    Plain byte-level BPE vocabularies use tiktoken, which is several times faster.
    """

    def __init__(self, path: str | Path):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(tokenizer.get_vocab().values())
        self._spec = tokenizer.to_str()
        self._ranked = _to_tiktoken_encoding(tokenizer)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._ranked is None:
            return [self._by_merges(text) for text in to_python_strings(texts)]
        pre_tokens = pre_tokenize(texts)
        is_long = pc.binary_length(pre_tokens.values).to_numpy() > _LONG_RUN_BYTES
        long_run_rows = set(
            offsets_to_parent_indices(pre_tokens.offsets.to_numpy())[is_long].tolist()
        )
        return [
            (
                self._in_parts(pre_tokens[row].values)
                if row in long_run_rows
                else self._by_ranks(text)
            )
            for row, text in enumerate(to_python_strings(texts))
        ]

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._spec)

    def _by_merges(self, text: str) -> np.ndarray:
        return np.array(
            self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _by_ranks(self, text: str) -> np.ndarray:
        return self._ranked.encode_to_numpy(text, allowed_special="all")

    def _in_parts(self, pre_tokens: pa.Array) -> np.ndarray:
        parts = to_python_strings(pre_tokens)
        return np.concatenate(
            [
                (self._by_merges if len(p) > _LONG_RUN_BYTES else self._by_ranks)(p)
                for p in parts
            ]
        )


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """Convert the tokenizer to an equivalent tiktoken encoding, or return None if there is none.

    tiktoken merges any two tokens whose concatenation is in the vocabulary, lowest id first. This matches applying
    the merge list as long as ids increase along the list and every token's text encodes to that token.
    """
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and spec["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and len(added_tokens) <= 1
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    regular_tokens = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    is_equivalent = (
        merged_ids == sorted(set(merged_ids))
        and sum(len(token) == 1 for token in regular_tokens) == 256
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in regular_tokens)
    )
    if not is_equivalent:
        return None
    ranks = {token_bytes(token): token_id for token, token_id in regular_tokens.items()}
    return tiktoken.Encoding(
        "bulk",
        pat_str=_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
