"""Find near-duplicate embeddings with the epsilon grid order join of Böhm et al. (2001).

Unit vectors with cosine similarity of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)`` of each
other, and projection never increases that distance. Vectors are therefore sorted by their cell in
a grid of width epsilon over the top principal axes, then self-joined recursively: interval pairs
whose bounding boxes are more than epsilon apart are pruned, and the rest are subdivided. Spark
runs the recursion down to block pairs, and a task continues it within each pair.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import (
    connected_components,
    merge_labels,
    map_to_components,
)
from tillbook.llm.frames import checkpoint_to_parquet, named, integer_divide
from tillbook.llm.tasks import Columns, column, map_groups, map_partitions, map_values
from tillbook.llm.vectors import (
    to_matrix,
    group_by_dimension,
    normalize_rows,
    prepare_vectors,
)
from tillbook.operators.frames import lookup_join
from tillbook.operators.ordering import add_global_row_number

_FAN_OUT = 8
_LEAF_SIZE = 256
# Cap the vector elements per block so that task memory does not depend on the vector dimension.
_BLOCK_COMPONENTS = 1 << 21
# Pad epsilon so that rounding error in the projection never prunes a matching pair.
_TOLERANCE = 1e-7


def find_embedding_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    grid_dimensions: int = 16,
    block_size: int = 16_384,
) -> DataFrame:
    """Link all pairs of same-label vectors with a cosine similarity of at least ``min_cosine``.

    Returns one row per id with ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the row has
    that id). The join is exact, with no false negatives. If ``label_column`` is None, all vectors
    are compared. ``grid_dimensions`` and ``block_size`` only affect performance.

    A vector has no links if its label is null, or if it is null, empty, zero or contains a null or
    non-finite element. Vectors of different dimensions are not compared. Rows with a null id are
    dropped, and duplicate ids keep the greatest vector. Other columns are ignored, and empty input
    produces an empty result.
    """
    label = named(label_column) if label_column else F.lit(0)
    vectors = prepare_vectors(
        embeddings, id_column, vector_column, label.alias("label")
    )
    digest = F.struct(*(F.xxhash64(F.lit(seed), "label", "vector") for seed in (0, 1)))
    is_comparable = F.col("usable") & F.isnotnull("label")
    vectors = vectors.withColumn("digest", F.when(is_comparable, digest))

    distinct = vectors.filter(is_comparable).groupBy("digest", "label", "vector")
    distinct = checkpoint_to_parquet(
        distinct.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    matches = checkpoint_to_parquet(
        _grid_order_join(distinct, min_cosine, grid_dimensions, block_size)
    )

    degrees = matches.groupBy("id").agg(F.sum("links").alias("links"))
    digest_results = distinct.join(degrees, "id", "left").select(
        "digest",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.col("id").alias("component"),
    )
    components = connected_components(matches.select("id", "root"))
    digest_results = map_to_components(digest_results, "component", components)
    component_id = F.coalesce("component", "id")
    return lookup_join(vectors.select("id", "digest"), digest_results, "digest").select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _grid_order_join(
    vectors: DataFrame, min_cosine: float, grid_dimensions: int, block_size: int
) -> DataFrame:
    """Return each linked vector's link count and local component root, per block pair."""
    epsilon = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE
    axes = _compute_principal_axes(vectors, grid_dimensions)
    projected = map_values(
        vectors, F.col("vector"), partial(_project_batch, axes), "point array<double>"
    )
    projected = projected.select(
        "id",
        "copies",
        "vector",
        "point",
        F.struct("label", F.size("vector").alias("length")).alias("space"),
        F.transform("point", lambda coordinate: F.floor(coordinate / epsilon)).alias(
            "cell"
        ),
    )
    ranked = add_global_row_number(projected, ["space", "cell", "point"], "rank").drop(
        "cell"
    )
    rows_per_block = F.least(
        F.lit(block_size), F.ceil(_BLOCK_COMPONENTS / F.col("space.length"))
    )
    ranked = ranked.withColumn(
        "block", integer_divide(F.col("rank") - 1, rows_per_block)
    )

    pairs = _find_candidate_block_pairs(ranked, axes.shape[1], epsilon)
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    tiles = ranked.join(pair_blocks, ["space", "block"]).drop(
        "space", "block", "left", "right", "point"
    )
    link_tile = partial(_link_blocks, axes, min_cosine, epsilon)
    schema = "id bigint, links bigint, root bigint"
    return map_groups(tiles, ["left_start", "right_start"], link_tile, schema)


def _compute_principal_axes(vectors: DataFrame, count: int) -> np.ndarray:
    """Return the top PCA axes, as columns, of normalized vectors of the most common dimension."""
    length = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    pca_input = vectors.select("vector").filter(F.size("vector") == length)
    partial_sums = map_partitions(
        pca_input, partial(_compute_moments, length), "entry bigint, total double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((length + 1, length + 1))
    moments.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    moments /= max(moments[0, 0], 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return np.linalg.eigh(covariance)[1][:, ::-1][:, :count]


def _compute_moments(length: int, batches: Iterable[pa.RecordBatch]) -> Columns:
    """Accumulate the Gram matrix. A leading column of ones also yields the count and the sums."""
    totals = np.zeros((length + 1, length + 1))
    for batch in batches:
        unit_vectors, _ = normalize_rows(to_matrix(batch["vector"]))
        augmented = np.column_stack([np.ones(len(unit_vectors)), unit_vectors])
        totals += augmented.T @ augmented
    nonzero_indices = np.flatnonzero(totals)
    return nonzero_indices, totals.flat[nonzero_indices]


def _project_batch(axes: np.ndarray, vectors: pa.ListArray) -> Columns:
    points = np.zeros((len(vectors), axes.shape[1]))
    for row_indices, matrix in group_by_dimension(vectors):
        points[row_indices] = _project_onto_axes(normalize_rows(matrix)[0], axes)
    return [pa.FixedSizeListArray.from_arrays(points.ravel(), axes.shape[1])]


def _project_onto_axes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    shared_dims = min(unit_vectors.shape[1], len(axes))
    return unit_vectors[:, :shared_dims] @ axes[:shared_dims]


def _find_candidate_block_pairs(
    ranked: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return the block pairs that may contain a link by traversing a bounding-box tree top-down."""

    def merge_boxes(boxes: DataFrame, width: int) -> DataFrame:
        return boxes.groupBy(
            "space", integer_divide(F.col("block"), width).alias("block")
        ).agg(
            F.min("start").alias("start"),
            F.array(*(F.min(F.col("low")[axis]) for axis in range(dimensions))).alias(
                "low"
            ),
            F.array(*(F.max(F.col("high")[axis]) for axis in range(dimensions))).alias(
                "high"
            ),
        )

    def expand_children(pairs: DataFrame, side: str, boxes: DataFrame) -> DataFrame:
        first_child = F.col(side) * _FAN_OUT
        children = pairs.withColumn(
            side, F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))
        )
        boxes = boxes.toDF(
            "space", side, f"{side}_start", f"{side}_low", f"{side}_high"
        )
        return children.join(boxes, ["space", side])

    points = ranked.selectExpr(
        "space", "block", "rank as start", "point as low", "point as high"
    )
    blocks = checkpoint_to_parquet(merge_boxes(points, 1))
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    widths = [1]
    while widths[-1] * _FAN_OUT <= last_block:
        widths.append(widths[-1] * _FAN_OUT)

    squared_distance = " + ".join(
        f"pow(greatest(left_low[{i}] - right_high[{i}], right_low[{i}] - left_high[{i}], 0), 2)"
        for i in range(dimensions)
    )
    root = F.lit(0).cast("bigint")
    pairs = blocks.select("space", root.alias("left"), root.alias("right")).distinct()
    for width in reversed(widths):
        boxes = merge_boxes(blocks, width)
        pairs = expand_children(pairs.select("space", "left", "right"), "left", boxes)
        pairs = expand_children(pairs, "right", boxes)
        pairs = pairs.filter(
            (F.col("left") <= F.col("right")) & (F.expr(squared_distance) <= epsilon**2)
        )
    return pairs.select("space", "left", "right", "left_start", "right_start")


def _link_blocks(
    axes: np.ndarray, min_cosine: float, epsilon: float, tile: pa.Table
) -> Columns:
    """Count a block pair's links, materializing only the edges that merge two components."""
    tile = tile.sort_by("rank")
    ids = tile["id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    unit_vectors, _ = normalize_rows(to_matrix(column(tile, "vector")))
    points = _project_onto_axes(unit_vectors, axes)
    split_index = int(
        np.searchsorted(tile["rank"].to_numpy(), tile["right_start"][0].as_py())
    )
    left_block = slice(0, split_index or len(ids))
    right_block = slice(split_index, len(ids))

    degrees = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for left, right in _find_candidate_intervals(
        points, left_block, right_block, epsilon
    ):
        adjacency = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        adjacency = np.triu(adjacency, 1) if left == right else adjacency
        if adjacency.any():
            degrees[left] += adjacency @ copy_counts[right]
            degrees[right] += copy_counts[left] @ adjacency
            rows, columns = np.nonzero(
                adjacency & (labels[left, None] != labels[right])
            )
            merge_labels(labels, rows + left.start, columns + right.start)
    return ids[degrees > 0], degrees[degrees > 0], ids[labels[degrees > 0]]


def _find_candidate_intervals(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    left_points = points[left]
    right_points = points[right]
    gaps = np.maximum(
        left_points.min(0) - right_points.max(0),
        right_points.min(0) - left_points.max(0),
    ).clip(0)
    if gaps @ gaps > epsilon**2:
        return
    if max(len(left_points), len(right_points)) <= _LEAF_SIZE:
        yield left, right
        return
    for left_child in _split_interval(left):
        for right_child in _split_interval(right):
            if left_child.start <= right_child.start:
                yield from _find_candidate_intervals(
                    points, left_child, right_child, epsilon
                )


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_SIZE:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
