"""Small test corpora. All texts, including the junk and toxic samples, are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ner tu sa vel or pri dan".split()
FUNCTION_WORDS = "the of and to in a is".split()
INSULTS = "zorbwit glumphead skrunge fudwump".split()

# Text fragments that tokenizers handle specially.
EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\xa0　▁\x85\x1c\0aeΣİé́日😀à'1.!-",
    "  ",
    "th",
    "'s",
    "aaaa",
    "</w>",
    "<s>",
    "<|endoftext|>",
]

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = "row node score kept draw ids part block group digest fingerprint_0 sketch host rule end vector a.b".split()


def make_prose(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def make_junk_text(seed: int, num_words: int = 80) -> str:
    words = make_prose(seed, num_words).split()
    variants = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words[:4] for _ in range(num_words // 4)),
    ]
    return variants[seed % len(variants)]


def make_toxic_text(seed: int, num_words: int = 80) -> str:
    first, second = random.Random(seed).sample(INSULTS, 2)
    return f"{make_prose(seed, num_words)} {first.capitalize()}, {second}"


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 14)))
        for _ in range(count)
    ]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, a duplicate row, a duplicate id and null ids."""
    text_cases = [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, make_prose(9004, 60_000)),
    ]
    duplicates = [
        (9005, make_prose(9005)),
        (9005, make_prose(9005)),
        (9005, make_prose(9006)),
    ]
    return [*text_cases, *duplicates, (None, make_prose(9007)), (None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted some output."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost here")

    return df.mapInArrow(inject_failure, df.schema)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and the minimum id in its connected component."""
    adjacency = [
        [j for j in range(len(ids)) if j != i and is_linked(i, j)]
        for i in range(len(ids))
    ]
    results = []
    for node, neighbors in enumerate(adjacency):
        visited, frontier = {node}, {node}
        while frontier := {j for i in frontier for j in adjacency[i]} - visited:
            visited |= frontier
        results.append(
            (
                len(neighbors),
                min((ids[i] for i in visited if ids[i] is not None), default=None),
            )
        )
    return results


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
