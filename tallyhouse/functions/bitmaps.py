"""SQL expressions that locate an integer key in a bitmap of 64-bit words."""

from __future__ import annotations


def word_index_sql(key_column: str) -> str:
    """Return a SQL expression for the index of the word that contains the key's bit."""
    return f"shiftright(bigint(`{key_column}`), 6)"


def bit_mask_sql(key_column: str) -> str:
    """Return a SQL expression for a 64-bit mask with only the key's bit set."""
    return f"shiftleft(1L, int(`{key_column}` & 63))"
