"""Shared utilities for the linear classifiers: bounded text sampling, sparse features and an optimiser."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, xxhash64

from tallyhouse.llm.batches import clean_text
from tallyhouse.sources.scratch import materialize


def sample_texts(documents: DataFrame, sample_size: int) -> DataFrame:
    """Return the `sample_size` distinct non-empty texts with the smallest hashes, as `draw` (the hash) and `text`.

    The sample depends only on text content, not on ids or partitioning. Duplicate texts count once.
    """
    texts = (
        documents.select(clean_text().alias("text"))
        .filter("text != ''")
        .withColumn("draw", xxhash64("text"))
    )
    n_distinct = texts.agg(approx_count_distinct("draw")).first()[0]
    # Prefilter to twice the expected hash range, which covers the sample and keeps other rows out of the shuffle.
    hash_bound = (
        min(2**64 * 2 * (sample_size + 50) // max(n_distinct, 1), 2**64 - 1) - 2**63
    )
    candidate_hashes = texts.filter(col("draw") <= hash_bound).select("draw").distinct()
    cutoff_hash = (
        candidate_hashes.orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return materialize(
        texts.filter(col("draw") <= lit(cutoff_hash)).dropDuplicates(["draw"])
    )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float = 1.0

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.count)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, n_columns
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay, clipping parameters to at least `lowest`."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        params = np.maximum(
            params - rate * (1 - step / (steps + 1)) * direction, lowest
        )
    return params
