"""Pre-tokenization: split texts at boundaries no token spans, so each distinct pre-token is tokenized only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import to_binary_array, to_list_array, bytes_and_offsets

# Second-to-last UTF-8 byte of every non-ASCII whitespace character and of SentencePiece's space marker.
_POSSIBLE_WHITESPACE_BYTES = (0x80, 0x81, 0x96, 0x9A, 0xA0, 0xC2)

# Synthetic texts for detecting tokenizers whose tokens span a pre-token boundary.
_EDGE_CASE_TEXTS = (
    "of the day",
    " a  b   c ",
    "End.\n\nNext one,\r\n it's 1 000\n",
    "x  y ▁ z",
    "f(x) {\n\t};\n",
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def pre_tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into pre-tokens before every space or line feed that follows a visible character."""
    data, text_offsets = bytes_and_offsets(texts)
    whitespace_positions = (
        np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    )
    prev_bytes = data[whitespace_positions - 1]
    follows_visible = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80)
        | ~np.isin(data[whitespace_positions - 2], _POSSIBLE_WHITESPACE_BYTES)
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_positions[follows_visible]] = is_boundary[text_offsets] = (
        True
    )
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, text_offsets),
    )


def validate_pre_tokenization(
    encode_full_text: Callable[[str], object],
    encode_via_pre_tokens: Callable[[pa.Array], list],
) -> None:
    """Raise ValueError if pre-tokenization changes the tokenizer's output on the edge-case texts."""
    if list(map(encode_full_text, _EDGE_CASE_TEXTS)) != encode_via_pre_tokens(
        pa.array(_EDGE_CASE_TEXTS)
    ):
        raise ValueError(
            "this tokenizer's tokens depend on text beyond a space or a line end"
        )


def concat_lists_by_group(parts: pa.ListArray, groups: pa.ListArray) -> pa.ListArray:
    """Concatenate the lists in `parts` by group. `parts` holds one list per flattened element of `groups`."""
    return to_list_array(
        parts.values, parts.offsets.to_numpy()[groups.offsets.to_numpy()]
    )


class MemoCache:
    """Memoizes `compute` per distinct string, caching results in first-seen order until the keys fill `max_bytes`.

    Frequent strings tend to appear early, so nothing is ever evicted. Keys and results are stored in Arrow arrays.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        initial_entries: dict[str, list[int]],
        max_bytes: int = 3 << 20,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array(initial_entries.keys(), pa.string())
        self._results = pa.array(initial_entries.values(), pa.list_(pa.uint32()))

    def __call__(self, strings: pa.Array) -> pa.Array:
        cached_count = len(self._keys)
        encoded = pa.concat_arrays([self._keys, strings]).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[cached_count:])]
        )
        capacity = (
            np.searchsorted(
                bytes_and_offsets(encoded.dictionary)[1], self._max_bytes, "right"
            )
            - 1
        )
        self._keys, self._results = encoded.dictionary[:capacity], results[:capacity]
        return results.take(encoded.indices[cached_count:])
