"""PCA whitening: center embeddings, project onto the principal axes, and scale to unit variance.

Executors sum the vectors and then their centered outer products, per partition. Only those
aggregates, whose size depends on the dimension alone, are collected to the driver, which computes
the leading eigenpairs of the covariance matrix.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import named
from tillbook.llm.spectrum import leading_eigenpairs
from tillbook.llm.tasks import Columns, map_partitions, map_values
from tillbook.llm.vectors import to_matrix


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``count`` vectors.

    ``variances`` is in descending order, and ``axes`` has a unit-length row for each entry.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


def fit_whitening(
    embeddings: DataFrame, n_components: int = 32, *, vector_column: str = "embedding"
) -> Whitening:
    """Fit a whitening transform from the leading eigenvectors of the population covariance.

    A vector is excluded if it is null or empty, has a null or non-finite entry, or does not have
    the most common dimension (ties go to the largest). Zero vectors and duplicate rows are
    included. Zero-variance directions cannot be whitened, so too few, identical or no vectors
    yield fewer components, possibly none. Axes with equal variance form an arbitrary basis of
    their eigenspace.
    """
    vector = named(vector_column).cast("array<double>")
    dim_counts_df = (
        embeddings.filter(_is_finite(vector))
        .groupBy(F.size(vector).alias("length"))
        .count()
    )
    dim, _ = dim_counts_df.orderBy(F.desc("count"), F.desc("length")).first() or (0, 0)
    count, mean, covariance = _compute_moments(
        embeddings.filter(_is_valid_vector(vector, dim)), vector, dim
    )
    if not np.isfinite(covariance).all():
        raise OverflowError("the vectors are too large for their squares to be summed")
    variances, axes = leading_eigenpairs(covariance, n_components)
    return Whitening(count, mean, axes, variances, float(np.trace(covariance)))


def whiten(
    embeddings: DataFrame, whitening: Whitening, *, vector_column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column, dropping rows whose vectors would be excluded from the fit.

    An existing column with that name is replaced and all others are kept. Empty input gives an
    empty result.
    """
    vector = named(vector_column).cast("array<double>")
    projection = whitening.axes.T / np.sqrt(whitening.variances)

    def project(vectors: pa.ListArray) -> Columns:
        components = (to_matrix(vectors) - whitening.mean) @ projection
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * components.shape[1]
        return [pa.ListArray.from_arrays(offsets, components.ravel())]

    valid_df = embeddings.filter(_is_valid_vector(vector, len(whitening.mean)))
    return map_values(valid_df, vector, project, "whitened array<double>")


def compute_identity_error(whitened_df: DataFrame, whitening: Whitening) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training data this validates the fit; on new data it measures drift. Returns 0 if there
    are no rows or no components.
    """
    n_components = len(whitening.variances)
    count, _, covariance = _compute_moments(
        whitened_df, F.col("whitened"), n_components
    )
    return float(np.abs(covariance - np.eye(n_components)).max()) if count else 0.0


def _is_finite(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (max_abs < float("inf")) & ~F.exists(vector, F.isnull)


def _is_valid_vector(vector: Column, dim: int) -> Column:
    return (F.size(vector) == dim) & _is_finite(vector)


def _compute_moments(
    df: DataFrame, vector: Column, dim: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance of the vectors.

    Vectors are centered first to avoid catastrophic cancellation when the mean is large.
    """
    if not dim:
        return 0, np.zeros(0), np.zeros((0, 0))
    vectors_df = df.select(vector.alias("vector"))
    count, *sums = _sum_over_batches(vectors_df, _count_and_sums, (1, dim + 1))[0]
    mean = np.array(sums) / max(count, 1)
    scatter = _sum_over_batches(vectors_df, partial(_scatter_matrix, mean), (dim, dim))
    return int(count), mean, (scatter + scatter.T) / (2 * max(count, 1))


def _count_and_sums(matrix: np.ndarray) -> np.ndarray:
    return np.append(len(matrix), matrix.sum(axis=0))


def _scatter_matrix(mean: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    centered = matrix - mean
    return centered.T @ centered


def _sum_over_batches(
    vectors_df: DataFrame,
    func: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum ``func`` over all batches. Spark combines the per-partition sums element-wise."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Columns:
        total = sum(
            (func(to_matrix(batch["vector"])) for batch in batches), np.zeros(shape)
        )
        return np.arange(total.size), total.ravel()

    partial_sums_df = map_partitions(
        vectors_df, sum_partition, "entry int, value double"
    )
    indices, values = partial_sums_df.groupBy("entry").sum("value").toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), math.prod(shape)).reshape(
        shape
    )
