"""Helpers for passing text and ragged arrays between Spark, Arrow and NumPy in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Keep chunks small: intermediate arrays use tens of times as much memory as the input text.
CHUNK_BYTES = 1 << 20
TOKEN_ID = np.dtype("<u4")

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batches(spark: SparkSession, size: str = "8m") -> None:
    """Limit the size of the Arrow batches that Spark sends to Python, unless the session already sets a limit.

    Each running task holds several off-heap copies of a batch, and batches can reach 64 MB by default.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, size))


def clean_text(column: Column | str = "text") -> Column:
    """Cast a column to strings that Python can decode, replacing null with "" and invalid UTF-8 with U+FFFD."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(value.cast("string")), lit(""))


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, the cleaned `text` and `extra_columns` to avoid name collisions with internal columns."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        clean_text().alias("text"),
        *extra_columns,
    )


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each at most `size` bytes excluding its last value."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(values)])
    )


def chunk_batches(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks that each hold about `size` bytes of `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch[column], size)
    )


def map_texts(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a cleaned text column in chunks, using an Arrow UDF."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_chunk_slices(texts)]
            or [func(texts)]
        )

    return arrow_udf(apply_in_chunks, return_type)(clean_text(column))


def group_batches_by_key(batches: Batches, key_columns: Sequence[str]) -> Batches:
    """Yield one batch per run of consecutive rows with the same key. The key columns must be numeric."""
    pending, pending_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[name].to_numpy() for name in key_columns])
        group_boundaries = (
            np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        )
        for start, stop in pairwise([0, *group_boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if pending and key != pending_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:stop])
            pending_key = key
    if pending:
        yield pa.concat_batches(pending)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order. Much faster than `numpy.unique` on large integer arrays."""
    sorted_values = np.sort(values)
    is_first_occurrence = np.ones(len(sorted_values), bool)
    is_first_occurrence[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first_occurrence]


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array holding the raw bytes of each segment of `values`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_python_strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()
