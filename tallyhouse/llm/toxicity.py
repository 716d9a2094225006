"""A toxicity classifier trained on confirmed toxic texts and unlabelled texts, with no negative examples.

It minimises the non-negative risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator"
(2017). Features are hashed words and word prefixes, plus indicators for repeats within a short window, which
distinguish abuse from a benign word with the same prefix. Features are binary and weights are non-negative, so
padding an abusive passage with benign words cannot lower its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when, xxhash64

from tallyhouse.llm.batches import (
    to_list_array,
    clean_text,
    distinct,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tallyhouse.llm.counters import count_slots
from tallyhouse.llm.training import (
    SparseRows,
    minimise_with_adam,
    sample_texts,
    sigmoid,
)
from tallyhouse.llm.words import Words, mix_hash
from tallyhouse.sources.scratch import materialize

MAX_TOXICITY = 0.3

_SLOT_BITS = 22
_STEM_BYTES = (4, 5, 6, 7)
_REPEAT_WITHIN_WORDS = 50
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_SEPARATORS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over the hashed features (`slots`) selected as predictive of toxicity."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 to 1. Null and empty texts get the model's minimum score."""
        return map_texts(text, self._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _extract_binary_features(texts, self.slots).times(self.weights)
                + self.bias
            )
        )


def fit_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = 20_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Fit on up to `max_examples` distinct texts from each input. `prior` is the toxic fraction of `unlabelled`.

    Features of both samples are counted in Spark. Only the `max_features` most significantly overrepresented in
    toxic texts are collected for training. If either input has no text, the model scores everything 0.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    samples = [sample_texts(df, max_examples) for df in (toxic, unlabelled)]
    sizes = [sample.count() for sample in samples]
    if not all(sizes):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)

    counts = [
        count_slots(
            sample, lambda texts: _extract_binary_features(texts).columns, _SLOT_BITS
        )
        for sample in samples
    ]
    slots = _select_predictive_slots(*counts, *sizes, prior)[:max_features]
    positive_features, unlabelled_features = (
        _collect_features(sample, slots) for sample in samples
    )
    return ToxicityModel(
        slots,
        *minimise_pu_risk(positive_features, unlabelled_features, len(slots), prior),
    )


def fit_from_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit on up to `max_examples` documents labelled 1 in `labels` (`doc_id`, `toxic`), using all as unlabelled data.

    Labels of 0 are only used to estimate the class prior. Underestimating the prior hurts recall far more than
    overestimating it hurts precision, so one standard error is added. Label rows containing nulls are ignored. If a
    text has multiple labels, the maximum is used.
    """
    labels = labels.select("doc_id", col("toxic").cast("int").alias("toxic")).dropna()
    labelled = documents.select("doc_id", xxhash64(clean_text()).alias("draw")).join(
        labels, "doc_id"
    )
    toxic_id = when(col("toxic") == 1, col("doc_id"))
    distinct_texts = materialize(
        labelled.groupBy("draw").agg(F.min(toxic_id).alias("doc_id"))
    )
    n_toxic, n_total = distinct_texts.agg(count("doc_id") + 1, count("*") + 2).first()
    toxic_rate = n_toxic / n_total
    prior = min(
        toxic_rate
        + np.sqrt(toxic_rate * (1 - toxic_rate) / min(n_total, max_examples)),
        0.5,
    )

    positive_ids = (
        distinct_texts.dropna().orderBy("draw").limit(max_examples).select("doc_id")
    )
    toxic = documents.join(broadcast(positive_ids), "doc_id", "left_semi")
    return fit_toxicity_model(toxic, documents, prior, max_examples)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = MAX_TOXICITY
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    Each input row produces one output row, including duplicates and null ids; other columns are ignored. Null and
    empty texts get the minimum score, and long texts are not truncated. Empty input returns an empty result.
    """
    scored = documents.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = MAX_TOXICITY
) -> DataFrame:
    """Keep the rows for which `score_toxicity` predicts 0, preserving all columns."""
    return documents.filter(model.score() < threshold)


def minimise_pu_risk(
    positives: SparseRows,
    unlabelled: SparseRows,
    width: int,
    prior: float,
    l1_strength: float = 0.008,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative positive-unlabelled risk under the sigmoid loss.

    The negative-class risk is the risk on unlabelled texts minus the prior times the risk on positives. It can only
    fall below zero through overfitting, so it is clipped at zero. `l1_strength` sets the L1 penalty, which favours a
    few features that cover many texts.
    """
    penalty = l1_strength * prior / np.sqrt(positives.count)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]

        def mean_score_and_grad(examples: SparseRows) -> tuple[float, np.ndarray]:
            scores = sigmoid(examples.times(weights) + bias)
            logit_grads = scores * (1 - scores) / examples.count
            return scores.mean(), np.append(
                examples.transposed_times(logit_grads, width), logit_grads.sum()
            )

        (pos_mean, pos_grad), (unlabelled_mean, unlabelled_grad) = mean_score_and_grad(
            positives
        ), mean_score_and_grad(unlabelled)
        neg_risk = unlabelled_mean - prior * pos_mean
        neg_grad = unlabelled_grad - prior * pos_grad
        grad = -prior * pos_grad + (neg_grad if neg_risk >= 0 else 0)
        return grad + np.append(np.full(width, penalty), 0)

    initial_params = np.append(np.ones(width), -3.0)
    fitted = minimise_with_adam(
        compute_gradient,
        initial_params,
        steps=400,
        rate=0.2,
        lowest=np.append(np.zeros(width), -np.inf),
    )
    return fitted[:-1], float(fitted[-1])


def _extract_binary_features(
    texts: pa.Array, slots: np.ndarray | None = None
) -> SparseRows:
    """Build a binary feature matrix. If `slots` is given, only those features are kept and columns index into it."""
    words = Words.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _ASCII_SEPARATORS,
    )
    hashes = [mix_hash(words.hashes())]
    positions = [np.arange(len(words.starts))]
    for prefix_bytes in _STEM_BYTES:
        eligible_idx = np.flatnonzero(words.lengths >= prefix_bytes)
        hashes.append(words.hashes(prefix_bytes)[eligible_idx])
        positions.append(eligible_idx)
    positions = np.concatenate(positions)
    columns = (np.concatenate(hashes) >> 64 - _SLOT_BITS).astype(np.int64)
    if slots is None:
        rows, columns = _with_repeat_features(words, positions, columns)
    else:
        slot_to_column = np.full(1 << _SLOT_BITS, -1, np.int32)
        slot_to_column[slots] = np.arange(len(slots))
        is_selected = (slot_to_column[columns] >= 0) | (
            slot_to_column[columns ^ 1] >= 0
        )
        rows, columns = _with_repeat_features(
            words, positions[is_selected], columns[is_selected]
        )
        columns = slot_to_column[columns]
        rows = rows[columns >= 0]
        columns = columns[columns >= 0]
    return SparseRows(
        len(texts), *np.divmod(distinct(rows << _SLOT_BITS | columns), 1 << _SLOT_BITS)
    )


def _with_repeat_features(
    words: Words, positions: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and slots for the features at these word positions, adding slot XOR 1 for nearby repeats."""
    slots, positions = np.divmod(np.sort(slots << 32 | positions), 1 << 32)
    rows = offsets_to_parent_indices(words.offsets)[positions]
    repeat_idx = np.flatnonzero(
        (np.diff(slots) == 0)
        & (np.diff(rows) == 0)
        & (np.diff(positions) <= _REPEAT_WITHIN_WORDS)
    )
    return np.append(rows, rows[repeat_idx]), np.append(slots, slots[repeat_idx] ^ 1)


def _select_predictive_slots(
    toxic_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    n_toxic: int,
    n_unlabelled: int,
    prior: float,
) -> np.ndarray:
    """Select the features that occur mostly in toxic texts, in descending order of significance."""
    slots = np.flatnonzero(toxic_counts >= 2)
    toxic_rate = toxic_counts[slots] / n_toxic
    overall_rate = (unlabelled_counts[slots] + 1) / (n_unlabelled + 1)
    significance = toxic_counts[slots] * np.log(
        np.minimum(toxic_rate / overall_rate, 1 / prior)
    )
    is_predictive = prior * toxic_rate / overall_rate >= 0.5
    return slots[is_predictive][np.argsort(-significance[is_predictive], kind="stable")]


def _collect_features(sample: DataFrame, slots: np.ndarray) -> SparseRows:
    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        features = _extract_binary_features(texts, slots)
        return to_list_array(
            features.columns.astype(np.int32),
            lengths_to_offsets(np.bincount(features.rows, minlength=len(texts))),
        )

    examples = sample.select(
        "draw", map_texts("text", extract_feature_lists, "array<int>").alias("features")
    ).toArrow()
    feature_lists = examples.sort_by("draw")["features"].combine_chunks()
    return SparseRows(
        len(feature_lists),
        offsets_to_parent_indices(feature_lists.offsets.to_numpy()),
        feature_lists.flatten().to_numpy(),
    )
