"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Greedy longest matching proposes tokens for a
whole batch of words, a pairwise check verifies many of them, and only the rest fall back to sequential merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_python_strings,
)


class MergeTable:
    """A BPE vocabulary and its ranked merges. `suffix` is the end-of-word marker, if the vocabulary uses one."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str = "",
    ):
        self._size = max(vocabulary.values()) + 1
        self._rank = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._made = [vocabulary[left + right] for left, right in merges]
        self._left, self._right = np.array(list(self._rank), np.int64).reshape(-1, 2).T
        self._pairs = pd.Index(self._left * self._size + self._right)

        # Rank of the merge that produces each token, or -1 for single characters.
        self._birth = np.full(self._size, -1)
        self._birth[self._made] = ranks = np.arange(len(merges))
        max_input_ranks = np.maximum(self._birth[self._left], self._birth[self._right])
        if len(set(self._made)) < len(merges) or (max_input_ranks >= ranks).any():
            raise ValueError(
                "each token must come from one merge of tokens that earlier merges make"
            )

        alphabet = [token for token in vocabulary if len(token) == 1]
        self._symbol = np.full((max(map(ord, alphabet)) + 2, 2), -1)
        for char in alphabet:
            self._symbol[ord(char)] = vocabulary[char], vocabulary.get(
                char + suffix, -1
            )
        self._build_trie()

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, dropping out-of-vocabulary characters."""
        symbols, symbol_offsets = self.spell(to_python_strings(words))
        tokens, token_offsets = self.speculate(symbols, symbol_offsets)
        failed = self.failing_words(tokens, token_offsets)
        reencoded = [
            self.merge(symbols[start:stop].tolist())
            for start, stop in zip(symbol_offsets[failed], symbol_offsets[failed + 1])
        ]

        speculative = to_list_array(tokens.astype(np.uint32), token_offsets)
        fallback = to_list_array(
            np.fromiter(chain.from_iterable(reencoded), np.uint32),
            lengths_to_offsets(list(map(len, reencoded))),
        )
        indices = np.arange(len(words))
        indices[failed] = len(words) + np.arange(len(failed))
        return pa.concat_arrays([speculative, fallback]).take(indices)

    def spell(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened character-level token ids and the word offsets. Words must be non-empty."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(list(map(len, words)))
        is_word_end = np.zeros(len(code_points), np.intp)
        is_word_end[offsets[1:] - 1] = 1
        symbols = self._symbol[
            np.minimum(code_points, len(self._symbol) - 1), is_word_end
        ]
        return symbols[symbols >= 0], lengths_to_offsets(symbols >= 0)[offsets]

    def speculate(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match, and return the flattened tokens and the word offsets."""
        count = len(symbols)
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        token = symbols.copy()
        match_end = np.arange(1, count + 1)
        start = np.arange(count)
        cursor = match_end.copy()
        node = symbols
        while len(start):
            node = self._edges.get_indexer(
                node * self._size + symbols[np.minimum(cursor, count - 1)]
            )
            active = (node >= 0) & (cursor < word_end[start])
            start = start[active]
            cursor = cursor[active] + 1
            node = node[active] + self._size
            is_terminal = self._token_at[node] >= 0
            token[start[is_terminal]], match_end[start[is_terminal]] = (
                self._token_at[node[is_terminal]],
                cursor[is_terminal],
            )

        # Follow the matches from the start of each word. Pointer doubling keeps the iteration count low for long words.
        jump = np.append(np.where(match_end < word_end, match_end, count), count)
        token_starts = offsets[:-1][np.diff(offsets) > 0]
        while len(next_starts := jump[token_starts][jump[token_starts] < count]):
            token_starts = np.append(token_starts, next_starts)
            jump = jump[jump]
        token_starts.sort()
        return token[token_starts], np.searchsorted(token_starts, offsets)

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        word_indices = offsets_to_parent_indices(offsets)
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        return np.unique(
            word_indices[
                pair_starts[
                    ~self.compatible(
                        tokens[pair_starts], tokens[pair_starts + 1], len(self._made)
                    )
                ]
            ]
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Check, for each token pair, that no merge with rank less than `rank_limit` would cross its boundary.

        The merges that produced the two tokens are undone at the boundary, latest first. The newly adjacent parts
        must not have a merge that precedes the one just undone. Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            rank = self._pairs.get_indexer(left * self._size + right)
            crosses_boundary = (rank >= 0) & (rank < rank_limit)
            is_compatible[pending[crosses_boundary]] = False

            latest_rank = np.maximum(self._birth[left], self._birth[right])
            active = ~crosses_boundary & (latest_rank >= 0)
            pending = pending[active]
            left = left[active]
            right = right[active]
            latest_rank = latest_rank[active]
            split_right = self._birth[right] == latest_rank
            left = np.where(split_right, left, self._right[latest_rank])
            right = np.where(split_right, self._left[latest_rank], right)
            rank_limit = latest_rank + split_right
        return is_compatible

    def merge(self, symbols: list[int]) -> list[int]:
        """Encode one word by applying the lowest-ranked merge, leftmost first, until none applies."""
        get_rank = self._rank.get
        tokens = [*symbols, None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = self._made[rank], None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for first, second in (prev_pos[pos], pos), (pos, next_pos[pos]):
                if (rank := get_rank((tokens[first], tokens[second]))) is not None:
                    heapq.heappush(heap, (rank, first))
        return [token for token in tokens if token is not None]

    def _build_trie(self) -> None:
        """Build a trie of the tokens that are the encoding of their own text, as no others can appear in the output.

        First-level nodes use their symbol as the node id. Every other node's id is `_size` plus its edge index.
        """
        stable_mask = self.compatible(
            self._left, self._right, np.arange(len(self._made))
        )
        symbols_by_token = {
            symbol: (symbol,) for symbol in self._symbol[self._symbol >= 0].tolist()
        }
        edges: dict[int, int] = {}
        token_by_node = {}
        for (left, right), token, is_stable in zip(self._rank, self._made, stable_mask):
            if is_stable and left in symbols_by_token and right in symbols_by_token:
                node, *rest = symbols_by_token[token] = (
                    symbols_by_token[left] + symbols_by_token[right]
                )
                for symbol in rest:
                    node = edges.setdefault(
                        node * self._size + symbol, self._size + len(edges)
                    )
                token_by_node[node] = token
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_at = np.full(self._size + len(edges), -1)
        self._token_at[list(token_by_node)] = list(token_by_node.values())
