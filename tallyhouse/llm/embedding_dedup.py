"""Find near-duplicate vectors with an exact epsilon grid order join (Boehm et al., 2001).

For unit vectors, a cosine similarity of at least t implies a distance of at most epsilon = sqrt(2 - 2t), and
projection never increases distance. Vectors are sorted by cell in a grid of width epsilon over the leading principal
axes. The sorted sequence is self-joined by recursively splitting intervals, pruning pairs whose bounding boxes are
more than epsilon apart. Spark runs the recursion down to block pairs, and tasks continue it within each pair.

Blocks are assigned by position, so a hot label or cell is spread across many tasks. Pruning depends on the data:
with isotropic vectors, almost all block pairs that share a label must still be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    concat_ws,
    exists,
    explode,
    expr,
    floor,
    forall,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import fingerprint
from tallyhouse.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tallyhouse.llm.classes import (
    TILE_RESULT_SCHEMA,
    assign_duplicate_clusters,
    collapse_exact_duplicates,
    build_tile_result,
)
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

_FINGERPRINT_COLUMNS = ["fingerprint_0", "fingerprint_1"]
_FAN_OUT = 32
# PCA uses only this many leading vector components, which bounds the size of the matrix collected to the driver.
_MAX_PROJECTED = 512


@dataclass(frozen=True)
class GridOptions:
    """Vectors with the same non-null label are linked if their float64 cosine similarity is at least `threshold`.

    The other options only affect performance: `dimensions` is the number of grid dimensions, `block_rows` the vectors
    per block sent to a task, and `leaf_rows` the vectors per interval compared in one matrix multiplication.
    """

    threshold: float = 0.93
    dimensions: int = 8
    block_rows: int = 2048
    leaf_rows: int = 256

    def __post_init__(self):
        if (
            not -1 <= self.threshold <= 1
            or min(self.dimensions, self.block_rows, self.leaf_rows) < 1
        ):
            raise ValueError("the threshold must be a cosine, and all sizes at least 1")

    @property
    def epsilon(self) -> float:
        """The maximum distance between linked unit vectors, including a tolerance for rounding error."""
        return float(np.sqrt(2 - 2 * self.threshold + 1e-9))


def link_embeddings(
    embeddings: DataFrame, options: GridOptions = GridOptions()
) -> DataFrame:
    """Cluster rows of `vec_id`, `embedding` and `label`, returning `vec_id`, `n_links`, `component_id` and `kept`.

    `component_id` is the smallest id in the row's connected component, and `n_links` counts the other rows directly
    linked to it. Exactly one row per component, which has that id, is marked as kept.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or has a null label.
    Vectors of different dimensions are never linked. Duplicate rows are treated like any other exact match, null ids
    sort last, and other columns are ignored. Empty input returns an empty DataFrame.
    """

    def compute() -> DataFrame:
        rows, metrics = materialize_with_metrics(
            _prepare_embeddings(embeddings), width=F.max(size("vector"))
        )
        nodes = collapse_exact_duplicates(rows, _FINGERPRINT_COLUMNS, "vec_id")
        vectors = rows.join(nodes, rows["row"] == nodes["node"]).select(
            "node", "copies", "space", "vector"
        )
        axes = _compute_principal_axes(
            vectors,
            int(np.clip(metrics["width"] or 1, 1, _MAX_PROJECTED)),
            options.dimensions,
        )
        ordered = _with_grid_order(vectors, axes, options)
        tile_results = _search(
            ordered, _find_candidate_block_pairs(ordered, options), options
        )
        clusters = assign_duplicate_clusters(
            rows.drop("space", "vector"),
            nodes,
            tile_results,
            _FINGERPRINT_COLUMNS,
            "vec_id",
        )
        return clusters.select("vec_id", "n_links", "component_id", "kept")

    return materialize_result(embeddings.sparkSession, compute)


def _with_grid_order(
    vectors: DataFrame, axes: np.ndarray, options: GridOptions
) -> DataFrame:
    """Add each vector's projection onto the principal axes (`point`), its `position` in grid order and its `block`."""

    def project(batch: pa.Array) -> pa.Array:
        points = _to_unit_vectors(batch, len(axes)) @ axes
        return to_list_array(points.ravel(), axes.shape[1] * np.arange(len(batch) + 1))

    projected = vectors.withColumn(
        "point", arrow_udf(project, "array<double>")("vector")
    )
    projected = materialize(
        projected.withColumn(
            "cell", transform("point", lambda x: floor(x / options.epsilon))
        )
    )
    numbered = with_row_number(
        projected, ["space", "cell", "node"], "position", first=0
    ).drop("cell")
    return numbered.withColumn("block", expr(f"position div {options.block_rows}"))


def _find_candidate_block_pairs(ordered: DataFrame, options: GridOptions) -> DataFrame:
    """Find block pairs (`low` <= `high`) that may contain a link by traversing a bounding box hierarchy top-down."""
    box_cols = {
        f"{bound}_{axis}": get("point", axis)
        for axis in range(options.dimensions)
        for bound in ("min", "max")
    }
    box_cols |= {"min_space": col("space"), "max_space": col("space")}
    box_aggs = [
        (F.min if name.startswith("min") else F.max)(name).alias(name)
        for name in box_cols
    ]

    boxes = (
        ordered.withColumns(box_cols)
        .groupBy(col("block").alias("interval"))
        .agg(*box_aggs)
    )
    boxes, metrics = materialize_with_metrics(boxes, blocks=F.count("*"))
    levels = [boxes]
    parent = expr(f"`interval` div {_FAN_OUT}")
    while _FAN_OUT ** len(levels) < metrics["blocks"]:
        levels.append(
            materialize(levels[-1].groupBy(parent.alias("interval")).agg(*box_aggs))
        )

    pairs = ordered.sparkSession.range(1).select(
        col("id").alias("low"), col("id").alias("high")
    )
    for level in reversed(levels):
        for side in ("low", "high"):
            pairs = pairs.join(
                level.select(parent.alias(side), struct("*").alias(f"{side}_box")), side
            )
        low, high = col("low_box"), col("high_box")
        candidates = pairs.filter(
            (low["interval"] <= high["interval"])
            & _may_be_within_epsilon(low, high, options)
        )
        pairs = materialize(
            candidates.select(
                low["interval"].alias("low"), high["interval"].alias("high")
            )
        )
    return pairs


def _may_be_within_epsilon(left: Column, right: Column, options: GridOptions) -> Column:
    bound_fields = [
        (f"min_{axis}", f"max_{axis}") for axis in range(options.dimensions)
    ]
    gaps = [
        greatest(lit(0.0), left[low] - right[high], right[low] - left[high])
        for low, high in bound_fields
    ]
    return (left["max_space"] >= right["min_space"]) & (
        sum(gap * gap for gap in gaps) <= options.epsilon**2
    )


def _search(ordered: DataFrame, pairs: DataFrame, options: GridOptions) -> DataFrame:
    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("position")
        src, dst = _Tile(tile, options).links()
        return pa.table(
            build_tile_result(
                tile["node"].to_numpy(), tile["copies"].to_numpy(), src, dst
            )
        )

    tiles = ordered.join(
        pairs.withColumn("block", explode(array_distinct(array("low", "high")))),
        "block",
    )
    return materialize(
        tiles.groupBy("low", "high").applyInArrow(search_tile, TILE_RESULT_SCHEMA)
    )


class _Tile:
    """One block to self-join, or two blocks to join with each other, sorted in grid order."""

    def __init__(self, rows: pa.Table, options: GridOptions):
        self._options = options
        self._blocks = rows["block"].to_numpy()
        self._spaces = (
            rows["space"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        self._points = (
            rows["point"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        )
        self._vectors = rows["vector"].combine_chunks()

    def links(self) -> np.ndarray:
        """Return the row indices of both endpoints of each link."""
        num_rows = len(self._blocks)
        right_start = int(self._blocks.searchsorted(self._blocks[-1]))
        edges = self._join(
            slice(0, right_start or num_rows), slice(right_start, num_rows)
        )
        return np.concatenate([np.zeros((2, 0), np.int32), *edges], axis=1)

    def _join(self, left: slice, right: slice) -> Iterator[np.ndarray]:
        if self._distant(left, right):
            return
        left_parts = self._split(left)
        right_parts = self._split(right)
        if len(left_parts) == len(right_parts) == 1:
            yield self._compare(left, right)
            return
        for left_part in left_parts:
            for right_part in right_parts:
                if left_part.start <= right_part.start:
                    yield from self._join(left_part, right_part)

    def _distant(self, left: slice, right: slice) -> bool:
        if self._spaces[left.stop - 1] < self._spaces[right.start]:
            return True
        left_points = self._points[left]
        right_points = self._points[right]
        gaps = np.maximum(
            left_points.min(axis=0) - right_points.max(axis=0),
            right_points.min(axis=0) - left_points.max(axis=0),
        ).clip(min=0)
        return gaps @ gaps > self._options.epsilon**2

    def _split(self, interval: slice) -> list[slice]:
        """Split an interval in two, on a `space` boundary if it spans several. Leaf intervals are not split."""
        first_space, last_space = self._spaces[[interval.start, interval.stop - 1]]
        if first_space < last_space:
            middle = int(
                self._spaces.searchsorted((first_space + last_space) // 2, "right")
            )
        elif interval.stop - interval.start > self._options.leaf_rows:
            middle = (interval.start + interval.stop) // 2
        else:
            return [interval]
        return [slice(interval.start, middle), slice(middle, interval.stop)]

    def _compare(self, left: slice, right: slice) -> np.ndarray:
        a, b = (
            _scale_vectors(self._vectors[part])[0].reshape(part.stop - part.start, -1)
            for part in (left, right)
        )
        squared_norm_products = np.outer(
            np.einsum("ij,ij->i", a, a), np.einsum("ij,ij->i", b, b)
        )
        is_linked = a @ b.T / np.sqrt(squared_norm_products) >= self._options.threshold
        rows, columns = np.nonzero(
            np.triu(is_linked, 1) if left == right else is_linked
        )
        return np.array([rows + left.start, columns + right.start], np.int32)


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Assign row ids and, for valid embeddings, add `space` (dimension and label), `vector` and a hash of both."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    rows = embeddings.select("vec_id", "label", when(is_valid, vector).alias("vector"))
    space = concat_ws(":", size("vector"), col("label").cast("string")).alias("space")
    rows = rows.select(
        "vec_id", monotonically_increasing_id().alias("row"), space, "vector"
    )
    hashes = (
        when(col("vector").isNotNull(), hash_col)
        for hash_col in fingerprint(["space", "vector"])
    )
    return rows.withColumns(dict(zip(_FINGERPRINT_COLUMNS, hashes)))


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened values and offsets, scaling each vector by a power of two so that squaring cannot overflow."""
    values = vectors.flatten().to_numpy()
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets))), offsets


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """L2-normalise each vector, then truncate or zero-pad it to `width` components."""
    values, offsets = _scale_vectors(vectors)
    row = offsets_to_parent_indices(offsets)
    column = np.arange(len(values)) - offsets[row]
    values = values / np.sqrt(np.bincount(row, values**2))[row]
    matrix = np.zeros((len(vectors), width))
    matrix[row[column < width], column[column < width]] = values[column < width]
    return matrix


def _compute_principal_axes(vectors: DataFrame, width: int, count: int) -> np.ndarray:
    """Return the top `count` principal axes of the unit vectors as columns. Each task emits one moment matrix."""

    def compute_moments(batches: Batches) -> Batches:
        sums = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), _to_unit_vectors(batch["vector"], width)]
            )
            sums += augmented.T @ augmented
        yield pa.record_batch({"entry": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_moments, "entry bigint, value double"
    )
    entries = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((width + 1, width + 1))
    sums.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :count]
