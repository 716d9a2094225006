"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tallyhouse.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected edges (`a`, `b`) with the smallest node they can reach.

    Returns `node` and `component`, omitting the smallest node of each component, which is its own label.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014) until every component is a star. The edge count never grows, and a chain of n nodes takes
    about log n iterations. Neighbours are never collected into a list, so a node may have any degree.
    """
    edges = materialize(_canonicalise_edges(edges, "a", "b"))
    while True:
        arcs = edges.select(inline(array(_arc("high", "low"), _arc("low", "high"))))
        # In a star, a node that has a smaller neighbour has no other neighbour.
        has_smaller_neighbour = col("smallest") < col("node")
        min_neighbours, metrics = materialize_with_metrics(
            arcs.groupBy("node").agg(
                F.min("neighbour").alias("smallest"), count("*").alias("degree")
            ),
            unsettled=count_if(has_smaller_neighbour & (col("degree") > 1)),
        )
        if not metrics["unsettled"]:
            return min_neighbours.filter(has_smaller_neighbour).select(
                "node", col("smallest").alias("component")
            )
        edges = materialize(
            _small_star(materialize(_large_star(edges, min_neighbours)))
        )


def _arc(node: str, neighbour: str) -> Column:
    return struct(col(node).alias("node"), col(neighbour).alias("neighbour"))


def _canonicalise_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    pairs = edges.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return pairs.filter(col("high") != col("low")).distinct()


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of the node and its neighbours."""
    joined = edges.join(min_neighbours, col("low") == col("node"))
    return joined.select("high", least("low", "smallest").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    relinked_node = when(col("low") == col("smallest"), col("high")).otherwise(
        col("low")
    )
    return _canonicalise_edges(
        edges.join(min_neighbours, "high").withColumn("moved", relinked_node),
        "moved",
        "smallest",
    )
