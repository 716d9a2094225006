"""Threshold-scaled text sketches, also known as FracMinHash (Irber et al., 2022).

A sketch retains every shingle hash below a fixed fraction of the hash range. Its size grows with the text, and all
sketches sample the same shingles. This supports containment queries, such as finding a paragraph in a book, and makes
a collection's sketch the union of its texts' sketches. A sketch is a sorted `array<bigint>`; only sketches built with
the same parameters are comparable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    lit,
    size,
    sort_array,
    to_json,
    try_divide,
)

from tallyhouse.llm.batches import to_list_array, map_texts, lengths_to_offsets
from tallyhouse.llm.words import build_shingle_sets


@dataclass(frozen=True)
class Sketcher:
    """Samples one in `scale` distinct shingles of `words` words, ignoring whitespace and ASCII case.

    A text too short to have a hash below the threshold retains its minimum hash, so it can still be distinguished
    from other short texts. Null texts and texts without words produce an empty sketch.
    """

    words: int = 5
    scale: int = 8

    def __post_init__(self):
        if self.words < 1 or self.scale < 1:
            raise ValueError("words and scale must be at least 1")

    @property
    def threshold(self) -> int:
        """The maximum hash value to retain. Hashes are 63-bit."""
        return 2**63 // self.scale - 1

    def sketch(self, text: Column | str = "text") -> Column:
        """Compute the sketch of a full text."""
        return map_texts(text, self._sketches, "array<bigint>")

    def merge(self, left: Column | str, right: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their texts' shingles."""
        union = sort_array(array_union(left, right))
        return F.filter(
            union, lambda value, index: (value <= self.threshold) | (index == 0)
        )

    def estimated_shingles(self, sketch: Column | str) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        return (
            size(F.filter(sketch, lambda value: value <= self.threshold)).cast("bigint")
            * self.scale
        )

    def _sketches(self, texts: pa.Array) -> pa.ListArray:
        sketches = []
        for shingles in build_shingle_sets(texts, self.words):
            hashes = (shingles >> 1).astype(np.int64)
            sketches.append(
                hashes[: max(1, hashes.searchsorted(self.threshold, "right"))]
            )
        return to_list_array(
            np.concatenate([np.zeros(0, np.int64), *sketches]),
            lengths_to_offsets(list(map(len, sketches))),
        )


def fingerprint_documents(
    documents: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return `doc_id` and the `sketch` of each full text, without a shuffle. Identical texts have identical sketches.

    Each input row yields one output row, including duplicates and null ids; other columns are ignored. Null and empty
    texts produce an empty sketch. Empty input returns an empty DataFrame.
    """
    return documents.select("doc_id", sketcher.sketch().alias("sketch"))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of `query` shingles in `reference`. An empty text is contained only in an empty text."""
    ratio = try_divide(size(array_intersect(query, reference)), size(query))
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Returns 1 if both are empty."""
    ratio = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(ratio, lit(1.0))


def sketch_to_json(sketch: Column | str) -> Column:
    """Serialize a sketch as a JSON array for stores without array types. Use `from_json` to read it back."""
    return to_json(sketch)
