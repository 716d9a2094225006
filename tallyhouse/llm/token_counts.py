"""Count tokens per document without materializing the document's token ids.

A document's token count is the sum of frequency times piece count over its distinct pre-tokens. The join to piece
counts is split by frequency to avoid skew. Piece counts for common pre-tokens (the hot keys) are broadcast in a
size-limited lookup table. Rare pre-tokens are shuffled to colocate equal values, then counted in each partition.
"""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    Batches,
    to_list_array,
    select_id_and_text,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    chunk_batches,
    to_python_strings,
)
from tallyhouse.llm.pre_tokens import pre_tokenize, validate_pre_tokenization
from tallyhouse.sources.scratch import materialize

_CHUNK_BYTES = 4 << 20
_MAX_COMMON_BYTES = 48
_PARTIAL_COUNT_SCHEMA = "doc_id bigint, n_bytes bigint, counted bigint, rare array<struct<pre_token: string, frequency: int>>"


class PieceCounter:
    """Counts subword pieces per pre-token using a SentencePiece `.model` file or a `tokenizer.json` file."""

    # Prepended to a pre-token to absorb the leading space that SentencePiece adds to its input.
    _ANCHOR = "a"

    def __init__(self, path: str | Path):
        self._is_sentencepiece = Path(path).suffix == ".model"
        if self._is_sentencepiece:
            self._library = SentencePieceProcessor(model_file=str(path))
            pieces = self._library.id_to_piece(list(range(len(self._library))))
            if any(re.search("[^\\s▁][\n▁]", piece) for piece in pieces):
                raise ValueError("this model has pieces that span words")
        else:
            self._library = Tokenizer.from_file(str(path))
            self._library.no_truncation()
            self._library.no_padding()
        validate_pre_tokenization(
            lambda text: self._lengths([text])[0],
            lambda texts: [
                self.count(parts.values).sum().as_py()
                for parts in self.pre_tokens(texts)
            ],
        )

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        if self._is_sentencepiece:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pre_tokenize(texts)

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the piece count of each pre-token, tokenizing each distinct value only once."""
        dict_encoded = pre_tokens.dictionary_encode()
        anchor = self._ANCHOR if self._is_sentencepiece else ""
        lengths = self._lengths(
            [
                anchor + pre_token
                for pre_token in to_python_strings(dict_encoded.dictionary)
            ]
        )
        return pa.array(lengths - self._lengths([anchor])).take(dict_encoded.indices)

    def _lengths(self, texts: list[str]) -> np.ndarray:
        if self._is_sentencepiece:
            encoded = self._library.encode(texts, num_threads=1)
        else:
            encoded = (
                self._library.encode(text, add_special_tokens=False) for text in texts
            )
        return np.fromiter(map(len, encoded), np.int64)


def count_tokens(
    documents: DataFrame, tokenizer_path: str | Path, max_common: int = 400_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each full text, matching the tokenizer library's count.

    BOS and EOS tokens are not added. At most `max_common` pre-tokens are broadcast; this limit does not affect the
    result. Each input row produces one output row, including duplicates and null ids; other columns are ignored.
    Null and empty texts have counts of 0. Empty input returns an empty result.
    """
    counter = PieceCounter(tokenizer_path)
    documents = select_id_and_text(documents)
    piece_count = map_texts("pre_token", counter.count, "bigint")
    common_lookup = _find_common_pre_tokens(documents, counter, max_common).select(
        "pre_token", piece_count.alias("pieces")
    )
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        common_lookup.toArrow().combine_chunks()
    )

    def count_common(batches: Batches) -> Batches:
        return (
            _join_common(batch, counter, broadcast_lookup.value)
            for batch in chunk_batches(batches, size=_CHUNK_BYTES)
        )

    partial_counts = documents.mapInArrow(
        count_common, _PARTIAL_COUNT_SCHEMA
    ).withColumn("row", monotonically_increasing_id())
    partial_counts = materialize(partial_counts)
    broadcast_lookup.unpersist()

    # Rebalance to split any remaining hot keys, such as a frequent pre-token too long for the broadcast table.
    rare = (
        partial_counts.select("row", inline("rare"))
        .hint("rebalance", "pre_token")
        .sortWithinPartitions("pre_token")
    )
    rare_counts = (
        rare.select("row", (piece_count * col("frequency")).alias("n"))
        .groupBy("row")
        .agg(F.sum("n").alias("rest"))
    )
    n_tokens = col("counted") + coalesce("rest", lit(0))
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _find_common_pre_tokens(
    documents: DataFrame, counter: PieceCounter, limit: int
) -> DataFrame:
    """Return up to `limit` short pre-tokens, choosing those that occur more than once in the most chunks."""

    def find_repeated(batches: Batches) -> Batches:
        for batch in chunk_batches(batches, size=_CHUNK_BYTES):
            values, counts = (
                counter.pre_tokens(batch["text"]).values.value_counts().flatten()
            )
            is_candidate = (counts.to_numpy() > 1) & (
                pc.binary_length(values).to_numpy() <= _MAX_COMMON_BYTES
            )
            yield pa.record_batch({"pre_token": values.filter(is_candidate)})

    candidates = (
        documents.select("text")
        .mapInArrow(find_repeated, "pre_token string")
        .groupBy("pre_token")
        .count()
    )
    candidates = materialize(
        candidates.select("pre_token", floor(4 * log2("count")).alias("level"))
    )
    histogram = sorted(candidates.groupBy("level").count().collect(), reverse=True)
    running_totals = np.cumsum([row["count"] for row in histogram])
    return candidates.filter(
        col("level").isin(
            [
                row["level"]
                for row, total in zip(histogram, running_totals)
                if total <= limit
            ]
        )
    )


def _join_common(
    batch: pa.RecordBatch, counter: PieceCounter, common_lookup: pa.Table
) -> pa.RecordBatch:
    """Return each document's token count from common pre-tokens, and the frequencies of its rare pre-tokens."""
    pre_tokens = counter.pre_tokens(batch["text"])
    dict_encoded = pre_tokens.values.dictionary_encode()
    packed_keys = (
        offsets_to_parent_indices(pre_tokens.offsets.to_numpy()) << 32
        | dict_encoded.indices.to_numpy()
    )
    unique_keys, frequency = np.unique(packed_keys, return_counts=True)
    doc_idx, dict_idx = np.divmod(unique_keys, 1 << 32)

    lookup_idx = pc.index_in(
        dict_encoded.dictionary, common_lookup["pre_token"].cast(pa.string())
    )
    piece_counts = (
        common_lookup["pieces"].take(lookup_idx).fill_null(-1).to_numpy()[dict_idx]
    )
    is_rare = piece_counts < 0
    doc_offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))
    fields = [
        dict_encoded.dictionary.take(dict_idx[is_rare]),
        pa.array(frequency[is_rare], pa.int32()),
    ]
    rare = pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "counted": np.diff(
                lengths_to_offsets(np.where(is_rare, 0, piece_counts * frequency))[
                    doc_offsets
                ]
            ),
            "rare": to_list_array(rare, lengths_to_offsets(is_rare)[doc_offsets]),
        }
    )
