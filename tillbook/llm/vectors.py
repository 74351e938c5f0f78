"""Helpers that validate and convert embedding columns for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import named, deduplicate_by_id


def prepare_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str, *extra_cols: Column
) -> DataFrame:
    """Return a unique, non-null ``id`` with its ``vector``, ``usable`` flag and ``extra_cols``.

    A vector is unusable if it is null, empty or all zeros, or has a null or non-finite component.
    Float vectors stay in single precision, at half the size, until ``to_matrix`` upcasts them
    inside a task.
    """
    ((_, source_type),) = embeddings.select(named(vector_column)).dtypes
    vector = named(vector_column).cast(
        source_type if source_type == "array<float>" else "array<double>"
    )
    # Spark sorts NaN above infinity, so one comparison rules out both.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_usable = (max_abs > 0) & (max_abs < float("inf")) & ~F.exists(vector, F.isnull)
    deduplicated_df = deduplicate_by_id(embeddings, id_column, vector_column)
    return deduplicated_df.filter(named(id_column).isNotNull()).select(
        named(id_column).cast("bigint").alias("id"),
        vector.alias("vector"),
        F.coalesce(is_usable, F.lit(False)).alias("usable"),
        *extra_cols,
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their norms, avoiding overflow. Zero rows stay zero."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1), (norms * max_abs).ravel()


def group_by_dimension(vectors: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and return the row indices and matrix of each group."""
    dims = vectors.value_lengths().to_numpy()
    indices_per_dim = (np.flatnonzero(dims == dim) for dim in np.unique(dims))
    return [(indices, to_matrix(vectors.take(indices))) for indices in indices_per_dim]
