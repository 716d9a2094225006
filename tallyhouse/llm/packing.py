"""Sequence packing: concatenate the token ids of documents and split them into fixed-length training sequences.

The first pass tokenizes each partition and materializes the ids with their partition-local offsets. Prefix sums over
the partition totals convert these to global offsets. The second pass splits each document at sequence boundaries.
No ids are shuffled until the sequences are assembled, and only the final sequence needs padding. Because the first
pass is materialized, losing an executor cannot change any offset.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tallyhouse.llm.batches import (
    TOKEN_ID,
    Batches,
    to_binary_array,
    bytes_and_offsets,
    select_id_and_text,
    lengths_to_offsets,
    offsets_to_parent_indices,
    chunk_batches,
)
from tallyhouse.llm.bulk_encoder import BulkEncoder
from tallyhouse.sources.scratch import materialize

DEFAULT_SEQUENCE_LENGTH = 2048

_TOKENISED_SCHEMA = (
    "doc_id bigint, ids binary, doc_tokens bigint, part bigint, place bigint"
)
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer: str | Path,
    eos_id: int,
    sequence_length: int = DEFAULT_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents in input order, and return one row per piece of a document that falls within one sequence.

    A piece holds `length` token `ids`, beginning at index `start` of its document. The document has `doc_tokens`
    tokens, including a trailing `eos_id`. The piece is placed at `offset` in sequence `sequence_id`; both are
    zero-based and leave no gaps.

    Every row is packed, including duplicates and rows with a null id; other columns are ignored. A null or empty
    text yields only `eos_id`, and a long text spans as many sequences as needed. Empty input produces no pieces.
    """
    if sequence_length < 1:
        raise ValueError("the window must hold at least one token")
    encoder = BulkEncoder(tokenizer)
    storage_dtype = np.min_scalar_type(max(encoder.largest_id, eos_id)).newbyteorder(
        "<"
    )

    def tokenize_partition(batches: Batches) -> Batches:
        eos = np.array([eos_id], np.uint32)
        batch_offset = 0
        for batch in chunk_batches(batches):
            encoded = encoder.encode(batch["text"])
            offsets = lengths_to_offsets([len(ids) + 1 for ids in encoded])
            token_ids = np.concatenate(
                [part for ids in encoded for part in (ids, eos)]
            ).astype(storage_dtype)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_array(token_ids, offsets),
                    "doc_tokens": np.diff(offsets),
                    "part": np.full(len(batch), TaskContext.get().partitionId()),
                    "place": batch_offset + offsets[:-1],
                }
            )
            batch_offset += offsets[-1]

    tokenized = materialize(
        select_id_and_text(documents).mapInArrow(tokenize_partition, _TOKENISED_SCHEMA)
    )
    partition_offsets = documents.sparkSession.sparkContext.broadcast(
        _compute_partition_offsets(tokenized)
    )

    def split_batches(batches: Batches) -> Batches:
        return (
            _split_at_sequence_boundaries(
                batch, partition_offsets.value, storage_dtype, sequence_length
            )
            for batch in chunk_batches(batches, "ids")
        )

    return tokenized.mapInArrow(split_batches, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assemble pieces into one row per sequence, with `sequence_id`, `n_tokens`, `ids` and ordered `boundaries`.

    A sequence is padded to `sequence_length` unless its token count is a power of two. It has at most
    `sequence_length` pieces.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID).tobytes().hex()), pad_length.cast("int"))
    )
    content = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    boundaries = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(content, padding).alias("ids"),
        boundaries.alias("boundaries"),
    )


def _compute_partition_offsets(tokenized: DataFrame) -> np.ndarray:
    """Return the global token offset of each partition. Collects one total per partition to the driver."""
    totals = (
        tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).toArrow()
    )
    partition_ids = totals["part"].to_numpy()
    token_counts = np.zeros(partition_ids.max(initial=0) + 1, np.int64)
    token_counts[partition_ids] = totals["tokens"].to_numpy()
    return lengths_to_offsets(token_counts)


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch,
    partition_offsets: np.ndarray,
    storage_dtype: np.dtype,
    sequence_length: int,
) -> pa.RecordBatch:
    doc_tokens = batch["doc_tokens"].to_numpy()
    doc_starts = partition_offsets[batch["part"].to_numpy()] + batch["place"].to_numpy()
    doc_ends = doc_starts + doc_tokens
    piece_offsets = lengths_to_offsets(
        (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    )
    doc_indices = offsets_to_parent_indices(piece_offsets)

    sequence_ids = (
        doc_starts[doc_indices] // sequence_length
        + np.arange(len(doc_indices))
        - piece_offsets[doc_indices]
    )
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    piece_lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    token_ids = bytes_and_offsets(batch["ids"])[0].view(storage_dtype).astype(TOKEN_ID)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": to_binary_array(token_ids, lengths_to_offsets(piece_lengths)),
        }
    )
