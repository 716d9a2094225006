"""Format turns as training text with a loss mask, and parse them back, using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tallyhouse.llm.chat_layouts import ASSISTANT

PART_POSITIONS = 256


@dataclass(frozen=True)
class Template:
    r"""Chat template that renders each turn as `opening`, role, `separator`, text and `closing`.

    Within roles and texts, these markers and the `reserved` control strings are escaped with a backslash after their
    first character (`</s>` becomes `<\/s>`), and existing backslashes are doubled. This prevents a text from
    terminating its turn or injecting another.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        markers = (self.opening, self.separator, self.closing)
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters and must not hold a backslash"
            )
        suffixes = tuple(
            marker[start:] for marker in markers for start in range(1, len(marker))
        )
        if any(
            marker in other or marker.startswith(suffixes)
            for marker, other in permutations(markers, 2)
        ):
            raise ValueError("markers must not contain or overlap one another")

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(
            map(re.escape, (self.opening, self.separator, self.closing, *self.reserved))
        )
        return regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into the original `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = substring(
                substring_index(turn, self.separator, 1),
                len(self.opening) + 1,
                2**31 - 1,
            )
            text = substring_index(turn, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing)), ""), parse_turn
        )

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text covered by each span of a loss mask."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span["start"] + 1, span["length"])
            ),
        )


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    part_positions: int = PART_POSITIONS,
) -> DataFrame:
    """Format the output of `extract_canonical_turns` as `conv_id`, `part`, `text` and `loss_spans`.

    Each span holds the zero-based `start` and the `length`, in code points, of one assistant turn's text.
    Conversations are split into parts of `part_positions` positions, one row each, so a very long conversation cannot
    overload a single task. Concatenating the parts in order gives the text of the full conversation.

    Turns are ordered by position (nulls last), index, role and text. Duplicate rows are preserved. A null role or text
    is treated as empty, rows with a null id form one conversation, and other columns are ignored. Texts are never
    truncated. Empty input returns an empty DataFrame.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    escaped = _in_parts(
        turns.select("conv_id", "position", "index", role, text), part_positions
    ).select(
        "conv_id",
        "part",
        "position",
        "index",
        (col("role") == ASSISTANT).alias("in_loss"),
        template.escape(col("role")).alias("role"),
        template.escape(col("text")).alias("text"),
    )

    turn = concat(
        lit(template.opening),
        "role",
        lit(template.separator),
        "text",
        lit(template.closing),
    )
    window = Window.partitionBy("conv_id", "part").orderBy(
        "position", "index", "role", "text"
    )
    end = (
        F.sum(length(turn))
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
    )
    start = col("end") - len(template.closing) - length("text")
    span = struct(start.alias("start"), length("text").alias("length"))
    return (
        escaped.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(
            array_join(
                sort_array(collect_list(struct("end", turn.alias("turn"))))["turn"], ""
            ).alias("text"),
            sort_array(collect_list(when(col("in_loss"), span))).alias("loss_spans"),
        )
    )


def find_multipart_conversations(
    df: DataFrame, part_positions: int = PART_POSITIONS
) -> DataFrame:
    """Return each `conv_id`, including null, whose records or turns span more than one part.

    Only these conversations need to be reassembled after formatting. Reads only `conv_id` and `position`.
    """
    grouped = _in_parts(df.select("conv_id", "position"), part_positions).groupBy(
        "conv_id"
    )
    return (
        grouped.agg((F.min("part") < F.max("part")).alias("divided"))
        .filter("divided")
        .select("conv_id")
    )


def _in_parts(df: DataFrame, part_positions: int) -> DataFrame:
    if part_positions < 1:
        raise ValueError("a part must hold at least one position")
    position = coalesce(col("position").cast("bigint"), lit(2**63 - 1))
    return df.withColumn("position", position).withColumn(
        "part", expr(f"position div {part_positions}")
    )
