"""Vectorized 64-bit hashing of words and word shingles over batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import (
    bytes_and_offsets,
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that any subset of the output bits can be used as a hash."""
    mixed = values.astype(np.uint64) + _GOLDEN
    mixed = (mixed ^ (mixed >> 30)) * _MIX_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_2
    return mixed ^ (mixed >> 31)


@dataclass(frozen=True)
class Words:
    """Words stored as byte spans of `data`. Text i has word indices `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
        """Split texts into words on runs of the bytes in `separators`, which must include the space character."""
        data, text_offsets = bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        is_word_byte = ~np.isin(np.arange(256), list(separators))
        boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `prefix_bytes` bytes. Words are read in eight-byte blocks."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        blocks = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )
        hashes = mix_hash(
            mix_hash(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64)
        )

        long_word_idx = np.flatnonzero(lengths > 8)
        tail_block_offsets = lengths_to_offsets((lengths[long_word_idx] - 1) // 8)
        parent_idx = offsets_to_parent_indices(tail_block_offsets)
        word_idx = long_word_idx[parent_idx]
        byte_offsets = 8 * (
            np.arange(len(parent_idx)) - tail_block_offsets[parent_idx] + 1
        )
        tail_blocks = (
            blocks[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix_hash(mix_hash(tail_blocks) ^ mix_hash(byte_offsets))
        )
        return hashes


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words produces a single shingle, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_offsets = words.offsets + width * np.arange(len(words.offsets))
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[
        np.arange(len(words.starts)) + width * offsets_to_parent_indices(words.offsets)
    ] = words.hashes()

    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN + padded_hashes[step : step + len(rolling_hashes)]
        )
    shingles = mix_hash(rolling_hashes)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(padded_offsets.tolist(), shingle_counts.tolist())
    ]
