"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping labellers vote on every document. Expectation-maximisation estimates their accuracies from their
agreement across the corpus. The resulting posteriors are soft labels for a linear scorer on hashed features, which
generalizes to texts on which the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm.batches import (
    to_binary_array,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tallyhouse.llm.labellers import (
    LABELLERS,
    Labeller,
    LabelModel,
    WordFeatures,
    fit_label_model,
    apply_labellers,
)
from tallyhouse.llm.training import (
    SparseRows,
    minimise_with_adam,
    sample_texts,
    sigmoid,
)
from tallyhouse.llm.words import mix_hash

MIN_QUALITY = 0.5

_NUM_FEATURES = 1 << 12
_EXAMPLE_SCHEMA = "struct<good: double, slots: array<smallint>, values: array<float>>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the linear scorer trained on its posteriors."""

    labellers: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 (junk) to 1 (prose). Null texts and texts without words score 0."""
        return map_texts(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        words = WordFeatures(texts)
        return pa.array(
            sigmoid(_extract_features(words).times(self.weights) + self.bias)
            * (words.counts > 0)
        )


def fit_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_examples: int = 10_000,
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on at most `max_examples` distinct texts.

    Votes are collected to the driver as one count per pattern, of which there are at most 3 ** len(labellers).
    """
    label_model = fit_label_model(*_count_vote_patterns(documents, labellers))

    def build_examples(texts: pa.Array) -> pa.Array:
        words = WordFeatures(texts)
        features = _extract_features(words)
        offsets = lengths_to_offsets(np.bincount(features.rows, minlength=len(texts)))
        fields = [
            label_model.posterior(apply_labellers(words, labellers)),
            to_list_array(features.columns.astype(np.int16), offsets),
            to_list_array(features.values.astype(np.float32), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["good", "slots", "values"])

    sample = sample_texts(documents, max_examples).withColumn(
        "example", map_texts("text", build_examples, _EXAMPLE_SCHEMA)
    )
    examples = sample.select("draw", "example.*").toArrow().sort_by("draw")
    slots = examples["slots"].combine_chunks()
    values = examples["values"].combine_chunks()
    row_indices = offsets_to_parent_indices(slots.offsets.to_numpy())
    features = SparseRows(
        len(examples),
        row_indices,
        slots.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )
    return QualityModel(
        label_model, *_fit_scorer(features, examples["good"].to_numpy())
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    min_score: float = MIN_QUALITY,
) -> DataFrame:
    """Return `doc_id`, `score` and `kept` (score >= `min_score`), fitting a model on `documents` if none is given.

    The output has one row per input row, including duplicates and rows with a null id; other columns are ignored.
    Null and empty texts score 0, and texts are scored without truncation. Empty input produces an empty result.
    """
    score = (model or fit_quality_model(documents)).score()
    return documents.select("doc_id", score.alias("score")).withColumn(
        "kept", col("score") >= min_score
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    min_score: float = MIN_QUALITY,
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with all their original columns."""
    return documents.filter(
        (model or fit_quality_model(documents)).score() >= min_score
    )


def _count_vote_patterns(
    documents: DataFrame, labellers: Sequence[Labeller]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns and the document count for each."""

    def encode_votes(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            apply_labellers(WordFeatures(texts), labellers),
            len(labellers) * np.arange(len(texts) + 1),
        )

    pattern_counts = (
        documents.select(map_texts("text", encode_votes, "binary").alias("votes"))
        .groupBy("votes")
        .count()
    )
    rows = sorted(pattern_counts.collect())
    votes = np.frombuffer(b"".join(row["votes"] for row in rows), np.int8).reshape(
        -1, len(labellers)
    )
    return votes, np.array([row["count"] for row in rows], float)


def _extract_features(words: WordFeatures) -> SparseRows:
    """Extract hashed features: word-shape unigrams and bigrams, and the identity of short words.

    Each value is the fraction of words that have the feature. Smoothing shrinks short texts' scores toward the bias.
    """
    shape = words.kinds + 256 * words.stutters() + 1
    lexical_hashes = np.where(
        words.lengths <= 2,
        words.hashes,
        mix_hash(shape + (np.minimum(words.lengths // 4, 5) + 1 << 40)),
    )
    hashes = np.stack(
        [
            mix_hash(shape),
            mix_hash(shape + (words.previous(shape) + 1 << 20)),
            lexical_hashes,
        ]
    )
    flat_indices, counts = np.unique(
        words.owners * _NUM_FEATURES + (hashes % _NUM_FEATURES).astype(np.int64),
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, _NUM_FEATURES)
    return SparseRows(
        len(words.counts), rows, columns, counts / (words.counts[rows] + 3)
    )


def _fit_scorer(
    features: SparseRows, soft_labels: np.ndarray, l2_penalty: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels and return its weights and bias."""

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        errors = (sigmoid(features.times(weights) + bias) - soft_labels) / max(
            features.count, 1
        )
        return np.append(
            features.transposed_times(errors, _NUM_FEATURES) + l2_penalty * weights,
            errors.sum(),
        )

    fitted = minimise_with_adam(
        compute_gradient, np.zeros(_NUM_FEATURES + 1), steps=150, rate=0.5
    )
    return fitted[:-1], float(fitted[-1])
