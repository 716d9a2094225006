"""Count hashed features across a corpus in a fixed-size table."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.batches import Batches, clean_text, chunk_batches

_NUM_STRIPES = 64
_STRIPE_SCHEMA = "stripe int, counts binary"


def count_slots(
    documents: DataFrame, hash_to_slots: Callable[[pa.Array], np.ndarray], bits: int
) -> np.ndarray:
    """Count how often `hash_to_slots` returns each of the `2 ** bits` slots across all texts.

    Each task builds a local count table and emits it as compressed stripes, which downstream tasks sum. The data
    shuffled per task and collected to the driver is bounded regardless of row count or skew.
    """

    def count_partition(batches: Batches) -> Batches:
        table = np.zeros(1 << bits, np.int64)
        for batch in chunk_batches(batches):
            np.add.at(table, hash_to_slots(batch["text"]), 1)
        return _compress_stripes(table)

    def merge_counts(batches: Batches) -> Batches:
        return _compress_stripes(_sum_stripes(batches, bits))

    partial_counts = documents.select(clean_text().alias("text")).mapInArrow(
        count_partition, _STRIPE_SCHEMA
    )
    return _sum_stripes(
        partial_counts.repartition("stripe")
        .mapInArrow(merge_counts, _STRIPE_SCHEMA)
        .toArrow()
        .to_batches(),
        bits,
    )


def _compress_stripes(table: np.ndarray) -> Batches:
    for stripe_id, stripe in enumerate(np.array_split(table, _NUM_STRIPES)):
        if stripe.any():
            compressed = pa.compress(stripe, "zstd", asbytes=True)
            yield pa.record_batch(
                {"stripe": pa.array([stripe_id], pa.int32()), "counts": [compressed]}
            )


def _sum_stripes(batches: Iterable[pa.RecordBatch], bits: int) -> np.ndarray:
    table = np.zeros(1 << bits, np.int64)
    stripes = np.array_split(table, _NUM_STRIPES)
    for batch in batches:
        for stripe_id, compressed in zip(batch["stripe"].to_numpy(), batch["counts"]):
            counts = pa.decompress(
                compressed.as_buffer(), stripes[stripe_id].nbytes, "zstd"
            )
            stripes[stripe_id] += np.frombuffer(counts, np.int64)
    return table
