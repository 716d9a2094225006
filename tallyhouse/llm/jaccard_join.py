"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because the bitmaps of its upper nodes saturate. Instead,
Spark distributes the sets into candidate groups that together cover every similar pair, and trees are built per group:

1. Collapse documents with identical shingle sets into one node.
2. Apply prefix filtering (Wang et al., 2012): two similar sets must share several of their rarest shingles. Nodes
   that share such a shingle are grouped under the smallest node id among them.
3. Find the candidates in each group using trees of hashed bitmaps, at about one byte per shingle.
4. Re-read only the candidates' texts, and verify the links in each connected cluster using trees of exact bitmaps.

A large group or cluster is split into blocks, and each pair of blocks forms a tile that is searched in one traversal.
Tiles emit one row per node, never per pair. Shingles are identified by 64-bit hashes and sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.functions.columns import fingerprint
from tallyhouse.llm.batches import (
    Batches,
    to_list_array,
    select_id_and_text,
    lengths_to_offsets,
    chunk_batches,
    group_batches_by_key,
)
from tallyhouse.llm.classes import (
    TILE_RESULT_SCHEMA,
    assign_duplicate_clusters,
    collapse_exact_duplicates,
    merge_tile_components,
    build_tile_result,
)
from tallyhouse.llm.counters import count_slots
from tallyhouse.llm.signature_tree import (
    TreeLevel,
    build_bitmap,
    build_exact_leaves,
    build_hashed_leaves,
    find_similar_pairs,
)
from tallyhouse.llm.words import build_shingle_sets
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

MAX_BROADCAST_ROWS = 1_000_000

_BITS_PER_SHINGLE = 4
_MIN_WIDTH_LOG = 9
_ROW_KEY = ["fingerprint_0", "fingerprint_1"]
_TILE_KEY = ["group", "width_log", "low_block", "high_block"]
_SUMMARY_SCHEMA = (
    "doc_id bigint, fingerprint_0 bigint, fingerprint_1 bigint, n_shingles bigint, digest binary, "
    "rarest array<bigint>, spare bigint, signature binary, width_logs array<int>"
)


@dataclass(frozen=True)
class JoinOptions:
    """Options for the similarity join.

    Two documents are linked if the Jaccard similarity of their `words`-word shingle sets is at least `threshold`.
    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `words` words forms one shingle.

    The other options only affect performance: `frequency_bits` sizes the table that estimates shingle frequencies,
    and `block_rows` and `block_shingles` are approximate limits on the number of sets and shingles per block.
    """

    words: int = 5
    threshold: float = 0.8
    frequency_bits: int = 22
    block_rows: int = 512
    block_shingles: int = 400_000

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap of a set of this size with any match, which is also the match's minimum size."""
        return ceil(self.exact_threshold * size)


def link_documents(
    documents: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id`, `n_links` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `n_links` counts the other rows directly
    linked to it. Exactly one row per component is kept, and it has the component's id.

    Null texts and texts without words are never linked. Repeated rows are treated like any other duplicates, null
    ids sort last, and other columns are ignored. Texts are compared without truncation. Empty input produces an
    empty result.
    """
    return _cluster_documents(documents, options).select(
        "doc_id", "n_shingles", "component_id", "n_links", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, options: JoinOptions = JoinOptions()
) -> DataFrame:
    """Return the rows that `link_documents` marks as kept, with all their original columns."""
    keep_flags = (
        _cluster_documents(documents, options).filter("n_links > 0").groupBy(*_ROW_KEY)
    )
    keep_flags = keep_flags.agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        keep_flags.filter("NOT all_stay"),
        rows=count("*"),
        repeated=count_if("one_stays"),
    )

    def join_on_row_key(keys: DataFrame, how: str) -> DataFrame:
        condition = [
            key_col == keys[name] for key_col, name in zip(_row_key(), _ROW_KEY)
        ]
        return documents.join(
            _broadcast_if_small(keys, metrics["rows"]), condition, how
        )

    retained = join_on_row_key(duplicate_keys, "left_anti")
    if not metrics["repeated"]:
        return retained
    return retained.union(
        join_on_row_key(duplicate_keys.filter("one_stays"), "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _cluster_documents(documents: DataFrame, options: JoinOptions) -> DataFrame:
    texts = select_id_and_text(documents, *_row_key())

    def texts_to_leaves(tile: pa.RecordBatch) -> TreeLevel:
        return build_exact_leaves(build_shingle_sets(tile["text"], options.words))

    def compute() -> DataFrame:
        summaries = _summarise(texts, options)
        nodes = collapse_exact_duplicates(summaries, ["digest"], "doc_id")
        representatives = nodes.select(col("node").alias("row"), "node", "copies")
        node_summaries = summaries.join(
            _broadcast_if_small(representatives, nodes.count()), "row"
        )
        candidates = _search(
            _assign_candidate_groups(node_summaries), _signatures_to_leaves, options
        )
        links = _search(
            _cluster_candidates(candidates, node_summaries, texts),
            texts_to_leaves,
            options,
        )
        row_metadata = summaries.drop("rarest", "spare", "signature", "width_logs")
        return assign_duplicate_clusters(
            row_metadata, nodes, links, ["digest"], "doc_id"
        )

    return materialize_result(documents.sparkSession, compute)


def _summarise(texts: DataFrame, options: JoinOptions) -> DataFrame:
    """Assign row ids and materialize the per-row summaries needed for candidate generation."""
    shift = 64 - options.frequency_bits

    def compute_slots(text_batch: pa.Array) -> np.ndarray:
        return np.concatenate(build_shingle_sets(text_batch, options.words)) >> shift

    counts = count_slots(texts, compute_slots, options.frequency_bits)
    frequencies = texts.sparkSession.sparkContext.broadcast(
        np.minimum(counts, 2**32 - 1).astype(np.uint32)
    )

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        prefix_length = (
            len(shingles)
            - options.least_overlap(len(shingles))
            + 1
            + _extra_prefix_length(len(shingles))
        )
        return shingles[
            np.argsort(frequencies.value[shingles >> shift], kind="stable")[
                :prefix_length
            ]
        ]

    def get_width_logs(size: int) -> list[int]:
        """Return every log2 bitmap width this set may need, since pairs are compared at the smaller set's width."""
        return list(
            range(_width_log(options.least_overlap(size)), _width_log(size) + 1)
        )

    def summarise_batches(batches: Batches) -> Batches:
        for batch in chunk_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], options.words)
            sizes, prefixes = list(map(len, shingle_sets)), list(
                map(select_prefix, shingle_sets)
            )
            summary_columns = {
                "n_shingles": sizes,
                "digest": pa.array(
                    (
                        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                        for shingles in shingle_sets
                    ),
                    pa.binary(),
                ),
                "rarest": to_list_array(
                    np.concatenate(prefixes).view(np.int64),
                    lengths_to_offsets(list(map(len, prefixes))),
                ),
                "spare": [
                    _extra_prefix_length(options.least_overlap(size)) for size in sizes
                ],
                "signature": list(map(_signature, shingle_sets)),
                "width_logs": pa.array(
                    map(get_width_logs, sizes), pa.list_(pa.int32())
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *_ROW_KEY)} | summary_columns
            )

    summaries = materialize(
        texts.mapInArrow(summarise_batches, _SUMMARY_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    frequencies.unpersist()
    return summaries


def _assign_candidate_groups(node_summaries: DataFrame) -> DataFrame:
    """Return each node's signature once per candidate `group` and bitmap width that it belongs to.

    A node shares at least `spare` + 1 prefix shingles with any match, and the pair only needs to be grouped on the
    first. Each node therefore skips its last `spare` shared shingles, which leaves most nodes in no group at all.
    """
    postings = node_summaries.select(
        "node", posexplode("rarest").alias("place", "shingle")
    )
    shingle_groups = postings.groupBy("shingle").agg(
        F.min("node").alias("group"), count("*").alias("holders")
    )
    hits = postings.join(
        materialize(shingle_groups.filter("holders > 1").drop("holders")), "shingle"
    )
    sorted_hits = hits.groupBy("node").agg(
        sort_array(collect_list(struct("place", "group"))).alias("hits")
    )
    required_groups = F.slice(
        "hits.group", 1, greatest(F.size("hits") - col("spare"), lit(0)).cast("int")
    )
    members = sorted_hits.join(node_summaries, "node").withColumn(
        "group", explode(array_distinct(required_groups))
    )
    width_log = explode("width_logs").alias("width_log")
    return members.select(
        "group", width_log, "node", "copies", "n_shingles", "signature"
    )


def _cluster_candidates(
    candidates: DataFrame, node_summaries: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each candidate node's text, with its cluster as `group`. A pair of nodes is in at most one cluster."""
    members = merge_tile_components(candidates).join(node_summaries, "node")
    members = members.select(
        col("component").alias("group"), "node", "copies", "n_shingles", *_ROW_KEY
    )
    members, metrics = materialize_with_metrics(members, rows=count("*"))
    candidate_texts = texts.join(
        _broadcast_if_small(members, metrics["rows"]), _ROW_KEY
    ).dropDuplicates(["node"])
    return candidate_texts.select(
        "group", lit(0).alias("width_log"), "node", "copies", "n_shingles", "text"
    )


def _search(
    members: DataFrame,
    build_leaves: Callable[[pa.RecordBatch], TreeLevel],
    options: JoinOptions,
) -> DataFrame:
    """Search every tile of every group for similar pairs and materialize the results."""

    def search_tiles(batches: Batches) -> Batches:
        for tile in group_batches_by_key(batches, _TILE_KEY):
            if len(tile) == 1:
                continue
            low_block = tile["low_block"][0].as_py()
            high_block = tile["high_block"][0].as_py()
            right_mask = (
                None
                if low_block == high_block
                else tile["block"].to_numpy() == high_block
            )
            left, right = find_similar_pairs(
                build_leaves(tile), right_mask, options.exact_threshold
            )
            if len(left):
                yield build_tile_result(
                    tile["node"].to_numpy(), tile["copies"].to_numpy(), left, right
                )

    tiles = (
        _assign_tiles(materialize(members), options)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )
    return materialize(tiles.mapInArrow(search_tiles, TILE_RESULT_SCHEMA))


def _assign_tiles(members: DataFrame, options: JoinOptions) -> DataFrame:
    """Hash each member to a block within its group, and replicate it once per block it is compared with."""
    row_count = count("*")
    shingle_count = F.sum("n_shingles")
    block_count = least(
        row_count,
        F.ceil(
            greatest(
                row_count / options.block_rows, shingle_count / options.block_shingles
            )
        ),
    )
    groups = members.groupBy("group", "width_log").agg(block_count.alias("blocks"))
    return (
        members.join(
            materialize(groups.filter("blocks > 1")), ["group", "width_log"], "left"
        )
        .fillna(1, "blocks")
        .withColumn("block", pmod(xxhash64("node"), col("blocks")))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("blocks", "partner")
    )


def _row_key() -> list[Column]:
    """Return the key for joining back to the input documents, which works even for null or duplicate ids."""
    return fingerprint(["doc_id", "text"])


def _broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def _extra_prefix_length(size: int) -> int:
    """Return how far to extend a prefix beyond the length that guarantees one shared shingle with every match."""
    return min(size // 32 + 2, size - 1)


def _width_log(size: int) -> int:
    return max((_BITS_PER_SHINGLE * size).bit_length(), _MIN_WIDTH_LOG)


def _signature(shingles: np.ndarray) -> bytes:
    width = 1 << _width_log(len(shingles))
    return build_bitmap(shingles % width, width).tobytes()


def _signatures_to_leaves(tile: pa.RecordBatch) -> TreeLevel:
    """Build tree leaves from a tile's signatures.

    Bit positions are hashes modulo a power of two, so wider bitmaps can be OR-folded to the tile's width.
    """
    word_count = (1 << tile["width_log"][0].as_py()) // 64
    signatures = (
        np.frombuffer(bits, np.uint64)
        for bits in tile["signature"].to_numpy(zero_copy_only=False)
    )
    folded = [
        np.bitwise_or.reduce(signature.reshape(-1, word_count))
        for signature in signatures
    ]
    return build_hashed_leaves(np.stack(folded), tile["n_shingles"].to_numpy())
