"""Heuristic labelling functions that vote on whether a text is prose, and a label model that learns their accuracy."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import offsets_to_parent_indices
from tallyhouse.llm.training import sigmoid
from tallyhouse.llm.words import WHITE_SPACE, Words, mix_hash

GOOD, ABSTAIN, BAD = 1, 0, -1

# Character class bit flags. All non-ASCII characters count as caseless letters.
LOWER, UPPER, CASELESS, DIGIT, STOP, EXCLAMATION, PUNCTUATION, SYMBOL = (
    1 << bit for bit in range(8)
)
LETTER = LOWER | UPPER | CASELESS


def _build_char_class_table() -> np.ndarray:
    table = np.repeat(np.array([SYMBOL, CASELESS], np.uint8), 128)
    characters_by_class = {
        0: WHITE_SPACE.decode(),
        LOWER: string.ascii_lowercase,
        UPPER: string.ascii_uppercase,
        DIGIT: string.digits,
        STOP: ".?",
        EXCLAMATION: "!",
        PUNCTUATION: ",;:'\"()-",
    }
    for char_class, characters in characters_by_class.items():
        table[list(characters.encode())] = char_class
    return table


_CHAR_CLASS_BY_BYTE = _build_char_class_table()


class WordFeatures:
    """Per-word features for a batch: text index (`owners`), byte `lengths`, `hashes` and character classes (`kinds`)."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self.counts = np.diff(words.offsets)
        self.owners = offsets_to_parent_indices(words.offsets)
        self.lengths = words.lengths
        self.hashes = words.hashes()
        self.kinds = np.bitwise_or.reduceat(
            _CHAR_CLASS_BY_BYTE[words.data], words.starts
        )
        self._firsts = words.offsets[:-1][self.counts > 0]

    def has(self, char_classes: int) -> np.ndarray:
        return (self.kinds & char_classes) > 0

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word, filling with zero at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self._firsts] = 0
        return shifted

    def stutters(self) -> np.ndarray:
        return self.hashes == self.previous(self.hashes)

    def ends_repeated_pair(self) -> np.ndarray:
        """Flag the second word of all but one occurrence of each bigram within a text."""
        bigram_hashes = (
            mix_hash(self.previous(self.hashes) + self.owners.astype(np.uint64))
            + self.hashes
        )
        order = np.argsort(bigram_hashes)
        repeated = np.zeros(len(bigram_hashes), bool)
        repeated[order[1:]] = np.diff(bigram_hashes[order]) == 0
        return repeated

    def is_ordinary(self) -> np.ndarray:
        """Flag words that are typical of prose.

        These contain a lowercase or caseless letter, have no digit, "!" or symbol, and differ from the previous word.
        """
        return (
            self.has(LOWER | CASELESS)
            & ~self.has(DIGIT | EXCLAMATION | SYMBOL)
            & ~self.stutters()
        )


@dataclass(frozen=True)
class Labeller:
    """Votes based on the fraction of words flagged by `suspect`. Abstains between its thresholds and on short texts."""

    name: str
    suspect: Callable[[WordFeatures], np.ndarray]
    good_below: float
    bad_above: float
    min_words: int = 6

    def vote(self, words: WordFeatures) -> np.ndarray:
        flagged_counts = np.bincount(
            words.owners[self.suspect(words)], minlength=len(words.counts)
        )
        flagged_ratio = flagged_counts / np.maximum(words.counts, 1)
        conditions = [
            words.counts < self.min_words,
            flagged_ratio > self.bad_above,
            flagged_ratio < self.good_below,
        ]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


LABELLERS = (
    Labeller("shouting", lambda words: words.has(UPPER) & ~words.has(LOWER), 0.2, 0.4),
    Labeller("noisy_marks", lambda words: words.has(SYMBOL | EXCLAMATION), 0.15, 0.3),
    Labeller("no_letters", lambda words: ~words.has(LETTER), 0.15, 0.3),
    Labeller("no_small_letters", lambda words: ~words.has(LOWER | CASELESS), 0.2, 0.35),
    Labeller("stutter", WordFeatures.stutters, 0.1, 0.3),
    Labeller("repeated_pairs", WordFeatures.ends_repeated_pair, 0.3, 0.5, min_words=30),
    Labeller("few_ordinary_words", lambda words: ~words.is_ordinary(), 0.25, 0.35),
    Labeller(
        "few_function_words",
        lambda words: ~words.is_ordinary() | (words.lengths > 3),
        0.88,
        0.94,
        min_words=40,
    ),
)


def apply_labellers(words: WordFeatures, labellers: Sequence[Labeller]) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.column_stack([labeller.vote(words) for labeller in labellers]).astype(
        np.int8
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labeller's accuracy on good and bad texts, excluding abstentions.

    As in Dawid and Skene (1979), votes are assumed to be conditionally independent given the true class.
    """

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its votes."""
        good_evidence = (votes == GOOD) @ np.log(
            self.right_on_good / (1 - self.right_on_bad)
        )
        bad_evidence = (votes == BAD) @ np.log(
            self.right_on_bad / (1 - self.right_on_good)
        )
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + good_evidence
            - bad_evidence
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 200
) -> LabelModel:
    """Fit a label model by expectation-maximisation over distinct vote patterns, weighted by their `counts`.

    A text is initially labelled bad if at least two labellers vote BAD. Pseudo-counts encode the prior that labellers
    rarely reject good texts, which prevents label switching when the corpus contains only one class.
    """
    p_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(max_steps):
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        model = LabelModel(
            good_share=(good_counts.sum() + 3) / (counts.sum() + 4),
            right_on_good=(good_counts @ (votes == GOOD) + 50)
            / (good_counts @ (votes != ABSTAIN) + 50.5),
            right_on_bad=(bad_counts @ (votes == BAD) + 2)
            / (bad_counts @ (votes != ABSTAIN) + 4),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
            break
    return model
