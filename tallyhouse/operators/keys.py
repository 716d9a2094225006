"""Exact integer key statistics and deduplication for very large tables, without shuffling one row per key.

Each task first packs its keys into 64-bit bitmap words, with one bit per key. Sequential ids share words, so up to
64 times fewer rows are shuffled; sparse ids cost the same as a plain count per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from tallyhouse.functions.bitmaps import bit_mask_sql, word_index_sql
from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.sources.scratch import materialize_with_metrics

_BITMAP_BYTES = 16


def summarize_keys(df: DataFrame, key: str) -> DataFrame:
    """Return one row with `row_count`, `null_keys`, `repeats` (rows beyond the first per key) and key bounds.

    No key is below `lowest` or above `highest`; both are null if there are no keys.
    """
    return _build_key_bitmaps(df, key).selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        "coalesce(sum(rows) FILTER (WHERE word IS NULL), 0) AS null_keys",
        "coalesce(sum(rows - bit_count(bits)), 0) AS repeats",
        "shiftleft(min(word), 6) AS lowest",
        "shiftleft(max(word), 6) + 63 AS highest",
    )


def find_common_keys(
    existing: DataFrame, batch: DataFrame, key: str, *group_by: Column | str
) -> DataFrame:
    """Return the distinct non-null keys present in both inputs, with their `group_by` columns from `existing`."""
    batch_bitmaps = _build_key_bitmaps(batch, key).select(
        "word", col("bits").alias("offered")
    )
    shared_bits = "filter(sequence(0, 63), bit -> getbit(bits & offered, bit) = 1)"
    return (
        _build_key_bitmaps(existing, key, *group_by)
        .join(batch_bitmaps, "word")
        .filter("bits & offered != 0")
        .withColumn(
            key,
            expr(f"explode(transform({shared_bits}, bit -> shiftleft(word, 6) + bit))"),
        )
        .drop("word", "bits", "odd_bits", "rows", "offered")
    )


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows with a guaranteed unique key and duplicate candidates.

    The candidates include every row with a duplicate or null key, so only they need deduplication. They may also
    include false positives from the same bitmap words, or all rows if there are too many duplicate keys to broadcast.
    """
    # If the keys with an even row count account for all of a word's extra rows, its other keys must be unique.
    candidate_bits = (
        "if(rows = bit_count(bits) + bit_count(bits ^ odd_bits), bits ^ odd_bits, bits)"
    )
    candidate_bitmaps, metrics = materialize_with_metrics(
        _build_key_bitmaps(df, key)
        .filter("word IS NULL OR rows > bit_count(bits)")
        .selectExpr("word AS _word", f"{candidate_bits} AS _suspects"),
        words=count("*"),
    )
    empty_df = df.filter(lit(False))
    if not metrics["words"]:
        return df, empty_df
    if not fits_broadcast(df.sparkSession, metrics["words"] * _BITMAP_BYTES):
        return empty_df, df
    joined = df.join(
        broadcast(candidate_bitmaps), expr(f"_word = {word_index_sql(key)}"), "left"
    )
    is_unique = expr(
        f"`{key}` IS NOT NULL AND coalesce(_suspects, 0) & {bit_mask_sql(key)} = 0"
    )
    return joined.filter(is_unique).select(*df.columns), joined.filter(
        ~is_unique
    ).select(*df.columns)


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like `df.distinct()`, but shuffle only duplicate candidates. Intended for mostly unique keys."""
    unique_rows, duplicate_candidates = split_duplicate_candidates(df, key)
    return unique_rows.unionByName(duplicate_candidates.distinct())


def _build_key_bitmaps(df: DataFrame, key: str, *group_by: Column | str) -> DataFrame:
    """Return each `word`'s row count (`rows`), key bitmap (`bits`) and bitmap of keys with an odd count (`odd_bits`)."""
    return df.groupBy(*group_by, expr(f"{word_index_sql(key)} AS word")).agg(
        expr(f"bit_or({bit_mask_sql(key)}) AS bits"),
        expr(f"bit_xor({bit_mask_sql(key)}) AS odd_bits"),
        expr("count(*) AS rows"),
    )
