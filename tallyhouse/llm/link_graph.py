"""Trust and distrust propagation over the host link graph, using only DataFrame operations.

Trust propagates forward along links from trusted seeds (TrustRank; Gyöngyi et al., 2004). Distrust propagates
backward from blocked seeds, since a host is responsible for its outbound links but not its inbound links
(Anti-TrustRank; Krishnan and Raj, 2006).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    max_steps: int = 50,
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for every host reachable from the seeds.

    `seeds` has the columns `host` and `trusted`, and `edges` has `source` and `target`.

    Both scores are personalised PageRank, scaled so that each seed starts with unit mass regardless of the number of
    seeds. In each iteration, every host splits `damping` times the mass it last received equally among its
    neighbours. Iteration stops when no host receives more than `tolerance`, or after `max_steps`. Edges and seeds
    are deduplicated; self-loops and rows containing nulls are ignored.

    Each iteration is materialized, so losing an executor costs only one iteration and Spark can split skewed joins
    on high-degree hosts.
    """

    def compute() -> DataFrame:
        arcs = _build_arcs(edges)
        deltas = [
            materialize(
                seeds.select("host", "trusted")
                .dropna()
                .distinct()
                .withColumn("mass", lit(1.0))
            )
        ]
        for _ in range(max_steps):
            messages = arcs.join(deltas[-1], ["host", "trusted"]).groupBy(
                col("neighbour").alias("host"), "trusted"
            )
            incoming_mass = messages.agg(
                F.sum(damping * col("mass") / col("degree")).alias("mass")
            )
            delta, metrics = materialize_with_metrics(
                incoming_mass, largest=F.max("mass")
            )
            deltas.append(delta)
            if (metrics["largest"] or 0) <= tolerance:
                break
        by_host = reduce(DataFrame.unionByName, deltas).groupBy("host")
        return by_host.agg(
            _sum_mass_where(col("trusted")).alias("trust"),
            _sum_mass_where(~col("trusted")).alias("distrust"),
        )

    return materialize_result(edges.sparkSession, compute)


def _build_arcs(edges: DataFrame) -> DataFrame:
    """Build a forward trust arc and a reverse distrust arc per link, with the host's out-degree for that arc type."""
    links = (
        edges.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    arcs = materialize(
        links.select(
            inline(
                array(_arc("source", "target", True), _arc("target", "source", False))
            )
        )
    )
    degrees = materialize(
        arcs.groupBy("host", "trusted").agg(count("*").alias("degree"))
    )
    return materialize(arcs.join(degrees, ["host", "trusted"]))


def _arc(host_col: str, neighbour_col: str, trusted: bool) -> Column:
    return struct(
        col(host_col).alias("host"),
        lit(trusted).alias("trusted"),
        col(neighbour_col).alias("neighbour"),
    )


def _sum_mass_where(condition: Column) -> Column:
    return F.sum(when(condition, col("mass")).otherwise(0.0))
