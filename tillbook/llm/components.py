"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import checkpoint_to_parquet
from tillbook.operators.frames import lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the smallest reachable node as its ``component``.

    ``edges_df`` has two columns of the same orderable type. The smallest node of each component is
    omitted from the output. Uses the alternating large-star/small-star algorithm of Kiveris et al.
    (2014). The number of iterations is logarithmic in the longest path, and adjacency lists are
    never collected.
    """
    endpoint_cols = edges_df.columns
    edges = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    edges = checkpoint_to_parquet(
        edges.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_star(_large_star(edges)).distinct())
    return edges.withColumnRenamed("parent", "component")


def map_to_components(df: DataFrame, col_name: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``col_name`` with its component, leaving unmatched nodes unchanged."""
    joined_df = lookup_join(df, components.toDF(col_name, "_found"), col_name)
    return joined_df.withColumn(col_name, F.coalesce("_found", col_name)).drop("_found")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union edges into ``labels`` in place, mapping each index to its smallest connected index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    return map_to_components(edges, "parent", _get_min_parents(edges))


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined_df = lookup_join(edges, _get_min_parents(edges), "node")
    return joined_df.select(
        relinked_node.alias("node"), F.col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) as (node, parents)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("all")
    )
    return degrees.filter("parents > 0 and all > 1").count() == 0
