"""Encode and decode documents with a byte-level BPE vocabulary in the `tokenizer.json` format.

Output matches the `tokenizers` library with added special tokens, truncation and padding disabled. Only its
normaliser and pre-tokenizer are used here, since they carry its Unicode tables; `merges.py` applies the BPE merges.
No shuffle is required, and the vocabulary file only needs to exist on the driver.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    TOKEN_ID,
    Batches,
    to_binary_array,
    to_list_array,
    bytes_and_offsets,
    select_id_and_text,
    lengths_to_offsets,
    chunk_batches,
    to_python_strings,
)
from tallyhouse.llm.merges import MergeTable
from tallyhouse.llm.pre_tokens import (
    MemoCache,
    pre_tokenize,
    concat_lists_by_group,
    validate_pre_tokenization,
)

# In a byte-level vocabulary, printable bytes map to themselves and the rest are remapped to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

_CHUNK_BYTES = 4 << 20
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
    "unk_token",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def token_bytes(token: str) -> bytes:
    """Convert a byte-level vocabulary token to its raw bytes."""
    return token.translate(_REMAPPED_BYTES).encode("latin-1")


class Codec:
    """Encodes and decodes Arrow text arrays using a `tokenizer.json` file."""

    def __init__(self, path: str | Path):
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spec = json.loads(tokenizer.to_str())
        _validate_tokenizer_spec(spec)

        model = spec["model"]
        self._merges = MergeTable(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        to_bytes, self._separator = (
            (token_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        bytes_by_id = {
            token_id: to_bytes(token) for token, token_id in model["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

        validate_pre_tokenization(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
            lambda texts: self.encoder()(texts).to_pylist(),
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as lists of token ids, caching frequent pre-tokens and words."""
        encode_words = MemoCache(
            self._merges.encode,
            {f" {token}": [token_id] for token, token_id in self._special.items()},
        )

        def encode_uncached(pre_tokens: pa.Array) -> pa.ListArray:
            words = pa.array(
                map(self._words, to_python_strings(pre_tokens)), pa.list_(pa.string())
            )
            return concat_lists_by_group(encode_words(words.values), words)

        encode_pre_tokens = MemoCache(encode_uncached, {})

        def encode(texts: pa.Array) -> pa.ListArray:
            pre_tokens = pre_tokenize(texts)
            return concat_lists_by_group(
                encode_pre_tokens(pre_tokens.values), pre_tokens
            )

        return encode

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode binary-packed token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        data, byte_offsets = bytes_and_offsets(ids)
        if (byte_offsets % TOKEN_ID.itemsize).any():
            raise ValueError("ids must consist of whole 32-bit integers")
        tokens = self._spellings.take(
            np.minimum(data.view(TOKEN_ID), len(self._spellings) - 1)
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            byte_offsets // TOKEN_ID.itemsize
        ]
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), offsets), self._separator
        )
        return pa.array(
            (
                text.decode(errors="replace")
                for text in joined.to_numpy(zero_copy_only=False)
            ),
            pa.string(),
        )

    def _words(self, text: str) -> list[str]:
        """Split text into byte-level words (which never contain a space) and space-prefixed special tokens."""
        words = []
        for index, part in enumerate(self._special_pattern.split(text)):
            if index % 2:
                words.append(f" {part}")
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


def encode_documents(
    documents: DataFrame, tokenizer_path: str | Path, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full text; `with_decoded` adds `decoded` text in the same pass.

    Special tokens that appear literally in a text are encoded as their ids. Each input row yields one output row,
    including duplicates and null ids; other columns are ignored. Null and empty texts produce no tokens. Empty input
    returns an empty DataFrame.
    """
    codec = Codec(tokenizer_path)

    def encode_partition(batches: Batches) -> Batches:
        encode = codec.encoder()
        for batch in chunk_batches(batches, size=_CHUNK_BYTES):
            id_lists = encode(batch["text"])
            ids = to_binary_array(
                id_lists.values.to_numpy().astype(TOKEN_ID, copy=False),
                id_lists.offsets.to_numpy(),
            )
            decoded = {"decoded": codec.decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids} | decoded)

    schema = "doc_id bigint, ids binary" + (", decoded string" if with_decoded else "")
    return select_id_and_text(documents).mapInArrow(encode_partition, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids`, including special tokens. Null `ids` decode to empty text."""
    codec = Codec(tokenizer_path)

    def decode_partition(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    df = encoded.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("ids", lit(b"")).alias("ids"),
    )
    return df.mapInArrow(decode_partition, "doc_id bigint, text string")


def _validate_tokenizer_spec(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    steps = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    if spec["model"]["type"] != "BPE" or "ByteLevel" not in steps:
        raise ValueError("only byte-level BPE vocabularies are supported")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"the decoder {spec['decoder']['type']} is not supported")
    unsupported = [
        name for name in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(name)
    ]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in spec["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"these options of the tokenizer are not supported: {', '.join(unsupported)}"
        )
    if any(re.search(r"\s", token["content"]) for token in spec["added_tokens"]):
        raise ValueError("added tokens must not hold white space")
