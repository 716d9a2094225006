"""Convert prompt, instruction and message records in any known layout to turns, using only built-in Spark functions.

A record's nested field paths, restricted to those that define a layout, are hashed into a fingerprint. The
fingerprint selects a layout, which maps source fields to roles and texts. Paths are written as
`messages[].role`, where `[]` denotes the elements of an array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    create_map,
    flatten,
    is_variant_null,
    lit,
    lower,
    map_entries,
    posexplode_outer,
    sha2,
    size,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType, VariantType

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Aliases that datasets use for the three canonical roles.
ROLE_NAMES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "gpt", "bot", "model"),
}

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """Concatenates the non-empty `fields` into one turn with a fixed role. Emits no turn if all fields are missing."""

    role: str
    fields: Sequence[str]

    def turns(self, record: Column) -> Column:
        texts = array_compact(
            array(
                *(_get_variant_field(record, field, "string") for field in self.fields)
            )
        )
        turn = _turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return when(size(texts) > 0, array(turn))


@dataclass(frozen=True)
class Messages:
    """Emits one turn per element of the array at `path`, or one for the record itself if no path is given.

    The text is either a string or a list of parts whose `text` fields are concatenated.
    """

    path: str | None
    role: str
    text: str

    def turns(self, record: Column) -> Column:
        return transform(
            (
                _get_variant_field(record, self.path, "array<variant>")
                if self.path
                else array(record)
            ),
            self._turn,
        )

    def _turn(self, message: Column) -> Column:
        role = _get_variant_field(message, self.role, "string")
        alias_pairs = (
            (lit(name), lit(canonical))
            for canonical, names in ROLE_NAMES.items()
            for name in names
        )
        canonical = try_element_at(
            create_map(*chain.from_iterable(alias_pairs)), lower(role)
        )
        parts = _get_variant_field(message, self.text, "array<struct<text: string>>")
        text = coalesce(
            array_join(parts["text"], ""),
            _get_variant_field(message, self.text, "string"),
        )
        return _turn(coalesce(canonical, role), text)


@dataclass(frozen=True)
class Layout:
    """Matches records that contain all of `paths` and no other path used to define a layout."""

    name: str
    paths: Sequence[str]
    mappings: Sequence[FixedRoleTurn | Messages]

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256("\n".join(sorted(self.paths)).encode()).hexdigest()

    def turns(self, record: Column) -> Column:
        return flatten(
            array_compact(array(*(mapping.turns(record) for mapping in self.mappings)))
        )


_SYSTEM = FixedRoleTurn(SYSTEM, ["system", "system_prompt"])
_MESSAGES = [_SYSTEM, Messages("messages", "role", "content")]
_INSTRUCTION = FixedRoleTurn(USER, ["instruction", "input", "context"])

LAYOUTS = (
    Layout("turn", ["role"], [Messages(None, "role", "text")]),
    Layout("messages", ["messages[].role"], _MESSAGES),
    Layout("messages_beside_prompt", ["messages[].role", "prompt"], _MESSAGES),
    Layout(
        "speakers",
        ["conversations[].from"],
        [_SYSTEM, Messages("conversations", "from", "value")],
    ),
    Layout(
        "parts", ["contents[].role"], [_SYSTEM, Messages("contents", "role", "parts")]
    ),
    Layout(
        "instruction_output",
        ["instruction", "output"],
        [_SYSTEM, _INSTRUCTION, FixedRoleTurn(ASSISTANT, ["output"])],
    ),
    Layout(
        "instruction_response",
        ["instruction", "response"],
        [_SYSTEM, _INSTRUCTION, FixedRoleTurn(ASSISTANT, ["response"])],
    ),
    *(
        Layout(
            f"{user_field}_{assistant_field}",
            [user_field, assistant_field],
            [
                _SYSTEM,
                FixedRoleTurn(USER, [user_field]),
                FixedRoleTurn(ASSISTANT, [assistant_field]),
            ],
        )
        for user_field, assistant_field in [
            ("prompt", "completion"),
            ("prompt", "response"),
            ("question", "answer"),
        ]
    ),
)


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return `conv_id`, `position`, `fingerprint`, `layout` and `turns` per `record` (JSON string, variant or struct).

    A conversation may span several records, ordered by `position`. Null fields are treated as missing.
    Records that are null, are invalid JSON or match no layout are retained with a null layout and null turns.
    Duplicate rows are preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    by_fingerprint = {layout.fingerprint: layout for layout in layouts}
    if not layouts or len(by_fingerprint) < len(layouts):
        raise ValueError("there must be layouts, and they must differ in their paths")
    known_paths = sorted({path for layout in layouts for path in layout.paths})
    depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)

    input_df = records.select("conv_id", "position", "record")
    parsed = input_df.withColumn(
        "record", _as_variant(col("record"), input_df.schema["record"].dataType)
    )
    paths = array_sort(
        array_intersect(field_paths(col("record"), depth), lit(known_paths))
    )
    fingerprinted = parsed.withColumn("fingerprint", sha2(array_join(paths, "\n"), 256))

    name = lit(None).cast("string")
    turns = lit(None).cast(_TURNS_SCHEMA)
    for fingerprint, layout in by_fingerprint.items():
        is_match = col("fingerprint") == fingerprint
        name = when(is_match, layout.name).otherwise(name)
        turns = when(is_match, layout.turns(col("record"))).otherwise(turns)
    return fingerprinted.select(
        "conv_id", "position", "fingerprint", name.alias("layout"), turns.alias("turns")
    )


def extract_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode the turns from `detect_layouts` into `conv_id`, `position`, `index` (in the record), `role`, `text`."""
    turns = detect_layouts(records, layouts).select(
        "*", posexplode_outer("turns").alias("index", "turn")
    )
    return turns.filter(col("index").isNotNull()).select(
        "conv_id", "position", "index", "turn.*"
    )


def field_paths(value: Column, depth: int, path: Column | None = None) -> Column:
    """Return the distinct paths to non-null values in a variant, up to `depth` levels below `path`."""
    current_paths = array().cast("array<string>") if path is None else array(path)
    if depth == 0:
        return current_paths

    def build_child(segment: Column, child_value: Column) -> Column:
        return struct(
            concat(lit("") if path is None else path, segment).alias("path"),
            child_value.alias("value"),
        )

    separator = lit("" if path is None else ".")
    fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    children = coalesce(
        transform(
            fields,
            lambda field: build_child(concat(separator, field["key"]), field["value"]),
        ),
        transform(
            try_variant_get(value, "$", "array<variant>"),
            lambda element: build_child(lit("[]"), element),
        ),
    )
    non_null = F.filter(
        children,
        lambda child: child["value"].isNotNull() & ~is_variant_null(child["value"]),
    )
    nested_paths = flatten(
        transform(
            non_null,
            lambda child: field_paths(child["value"], depth - 1, child["path"]),
        )
    )
    return coalesce(array_union(current_paths, nested_paths), current_paths)


def _as_variant(record: Column, data_type: DataType) -> Column:
    if isinstance(data_type, VariantType):
        return record
    return (
        to_variant_object(record)
        if isinstance(data_type, StructType | MapType)
        else try_parse_json(record)
    )


def _get_variant_field(value: Column, path: str, data_type: str) -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
