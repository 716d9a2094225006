"""Assign each input row a duplicate cluster from a similarity join, without materializing all linked pairs.

Rows with identical content collapse into one *node*. Each task compares a bounded tile of nodes and emits, for each
linked node, the number of rows it is linked to and the smallest node reachable from it within that tile.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct

from tallyhouse.operators.components import connected_components
from tallyhouse.sources.scratch import materialize, materialize_with_metrics

TILE_RESULT_SCHEMA = "node bigint, root bigint, links bigint"


def build_tile_result(
    nodes: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Compute each linked node's root and link count in a tile. Edge endpoints `src` and `dst` index into `nodes`."""
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, parent, nodes)
    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "root": min_nodes[parent[is_linked]],
            "links": link_counts[is_linked].astype(np.int64),
        }
    )


def collapse_exact_duplicates(
    df: DataFrame, content_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Deduplicate on non-null `content_cols`, returning each group's minimum `row` as `node` and its size as `copies`.

    `first` is the sort key of the duplicate with the smallest id in `id_col`.
    """
    grouped = df.dropna(subset=list(content_cols)).groupBy(*content_cols)
    min_sort_key = F.min(_row_sort_key(id_col)).alias("first")
    return materialize(
        grouped.agg(
            F.min("row").alias("node"), count("*").alias("copies"), min_sort_key
        )
    )


def merge_tile_components(tile_results: DataFrame) -> DataFrame:
    """Merge materialized tile results into total `links` and a `component` (its smallest node) for each `node`.

    Each node is assigned to its smallest root. Connected components then runs on a much smaller graph: only the roots
    that share a node.
    """
    per_node = tile_results.groupBy("node").agg(
        F.sum("links").alias("links"),
        F.min("root").alias("leader"),
        (F.min("root") < F.max("root")).alias("ties"),
    )
    linked, metrics = materialize_with_metrics(per_node, ties=count_if("ties"))
    if not metrics["ties"]:
        return linked.select("node", "links", col("leader").alias("component"))
    edges = tile_results.join(linked.filter("ties"), "node").select(
        col("root").alias("a"), col("leader").alias("b")
    )
    merged = linked.join(
        connected_components(edges).withColumnRenamed("node", "leader"),
        "leader",
        "left",
    )
    return merged.select(
        "node", "links", coalesce("component", "leader").alias("component")
    )


def assign_duplicate_clusters(
    df: DataFrame,
    nodes: DataFrame,
    tile_results: DataFrame,
    content_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to `df`, whose ids are in `id_col`.

    Exactly one row per component is marked as kept: the one with the smallest id, nulls last. Rows with null content
    are singletons. Aggregates are materialized before being joined back, so Spark can split a skewed cluster across
    many tasks.
    """
    linked = materialize(
        nodes.join(merge_tile_components(tile_results), "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .select(*content_cols, "n_links", "component", "first")
    )
    representatives = materialize(
        linked.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first").alias("overall"))
    )
    clusters = linked.join(representatives, "component", "left").select(
        *content_cols, "n_links", "overall", "first"
    )
    representative = coalesce("overall", "first", _row_sort_key(id_col))
    columns = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": representative["id"],
        "kept": representative["row"] == col("row"),
    }
    return (
        df.join(clusters, list(content_cols), "left")
        .withColumns(columns)
        .drop("overall", "first")
    )


def _row_sort_key(id_col: str) -> Column:
    """Build a sort key that orders rows by id, nulls last, with the row number as a tiebreaker."""
    return struct(col(id_col).isNull().alias("unnamed"), col(id_col).alias("id"), "row")
