"""Signature trees over sets, with a dual-tree traversal that finds all candidate pairs for a similarity join.

Each leaf represents one set. An internal node stores the bitwise OR of its descendants' bitmaps and their set size
range. The overlap between sets under two nodes is at most the number of bits the two bitmaps share, plus the tokens
lost to hash collisions. If this upper bound is too low, the node pair and all its descendant pairs are pruned.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FAN_OUT = 4

_CHILD_PAIRS = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
_WORDS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of a signature tree.

    `bitmaps` has one row of 64-bit words per node. `hidden` is the maximum number of tokens lost to hash collisions
    in any one set under the node.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def take(self, indices: np.ndarray) -> TreeLevel:
        return TreeLevel(
            self.bitmaps[indices],
            self.smallest[indices],
            self.largest[indices],
            self.hidden[indices],
        )

    def parents(self) -> TreeLevel:
        group_starts = np.arange(0, len(self), FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
            np.maximum.reduceat(self.hidden, group_starts),
        )


def build_bitmap(bits: np.ndarray, width: int) -> np.ndarray:
    """Build a bitmap of `width` bits with the positions in `bits` set, packed into 64-bit words."""
    flags = np.zeros(width + -width % 64, bool)
    flags[bits] = True
    return np.packbits(flags).view(np.uint64)


def build_hashed_leaves(bitmaps: np.ndarray, sizes: np.ndarray) -> TreeLevel:
    """Build leaves whose token bits may collide. Traversal finds every similar pair, plus some false positives."""
    return TreeLevel(bitmaps, sizes, sizes, sizes - _popcount(bitmaps))


def build_exact_leaves(sets: list[np.ndarray]) -> TreeLevel:
    """Build leaves with a dedicated bit for each token that occurs in multiple sets, so traversal is exact."""
    tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
    token_bits = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)
    width = int(token_bits.max()) + 2
    bits_per_set = (token_bits[tokens.searchsorted(members)] for members in sets)
    sizes = np.array(list(map(len, sets)))
    return TreeLevel(
        np.stack([build_bitmap(bits[bits >= 0], width) for bits in bits_per_set]),
        sizes,
        sizes,
        np.zeros_like(sizes),
    )


def find_similar_pairs(
    leaves: TreeLevel, right_mask: np.ndarray | None, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique pairs of leaves whose Jaccard similarity may reach `threshold`.

    `right_mask` splits the leaves into two trees that are joined with each other. If it is None, a single tree is
    self-joined. Leaves are sorted by set size to keep size ranges narrow and near-duplicates adjacent.
    """
    order = np.argsort(leaves.smallest, kind="stable")
    sides = (
        [order]
        if right_mask is None
        else [order[~right_mask[order]], order[right_mask[order]]]
    )
    if not all(map(len, sides)):
        return order[:0], order[:0]
    levels = [[leaves.take(side) for side in sides]]
    while max(map(len, levels[-1])) > FAN_OUT:
        levels.append([level.parents() for level in levels[-1]])

    left_idx = right_idx = np.zeros(1, np.int64)
    for trees in reversed(levels):
        left, right = trees[0], trees[-1]
        left_idx = (FAN_OUT * left_idx[:, None] + _CHILD_PAIRS[0]).ravel()
        right_idx = (FAN_OUT * right_idx[:, None] + _CHILD_PAIRS[1]).ravel()
        is_valid = (
            (left_idx < len(left))
            & (right_idx < len(right))
            & ((left_idx <= right_idx) | (left is not right))
        )
        left_idx, right_idx = _prune(
            left, left_idx[is_valid], right, right_idx[is_valid], threshold
        )
    left_idx = sides[0][left_idx]
    right_idx = sides[-1][right_idx]
    return left_idx[left_idx != right_idx], right_idx[left_idx != right_idx]


def _prune(
    left: TreeLevel,
    left_idx: np.ndarray,
    right: TreeLevel,
    right_idx: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the node pairs whose overlap upper bound would meet `threshold` at their minimum set sizes."""
    shared_bits = np.zeros(len(left_idx), np.int64)
    chunk_size = max(_WORDS_PER_CHUNK // left.bitmaps.shape[1], 1)
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        shared_bits[chunk] = _popcount(
            left.bitmaps[left_idx[chunk]] & right.bitmaps[right_idx[chunk]]
        )

    max_overlap = shared_bits + np.minimum(
        left.hidden[left_idx], right.hidden[right_idx]
    )
    max_overlap = np.minimum(
        max_overlap, np.minimum(left.largest[left_idx], right.largest[right_idx])
    )
    min_union = left.smallest[left_idx] + right.smallest[right_idx] - max_overlap
    is_candidate = (
        threshold.denominator * max_overlap >= threshold.numerator * min_union
    )
    return left_idx[is_candidate], right_idx[is_candidate]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
