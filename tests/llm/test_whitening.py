import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import make_embeddings_df, make_invalid_vectors
from tests.support.compare import values
from tillbook.llm.spectrum import leading_eigenpairs
from tillbook.llm.whitening import fit_whitening, compute_identity_error, whiten

# Covers zero, repeated, nearly equal and well-separated eigenvalues.
EIGENVALUES = st.sampled_from([0, 1e-6, 1, 1 + 1e-15, 1 + 1e-13, 1 + 1e-9, 2, 50])


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(EIGENVALUES, max_size=14),
    st.integers(0, 20),
    st.sampled_from([1e-100, 1, 1e100]),
)
def test_spectrum_slicing_finds_leading_eigenpairs_in_order(spectrum, seed, scale):
    size = len(spectrum)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size))).Q
    matrix = (
        rotation * spectrum @ rotation.T if seed else np.diag(np.array(spectrum, float))
    )
    eigenvalues, eigenvectors = leading_eigenpairs(scale * matrix, 9)
    expected = sorted(filter(None, spectrum), reverse=True)[:9]
    np.testing.assert_allclose(eigenvalues / scale, expected, rtol=0, atol=1e-10)
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(expected)), atol=1e-13
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors.T, eigenvectors.T * expected, rtol=0, atol=1e-10
    )


def test_whitening_matches_dense_eigendecomposition_with_large_mean(spark):
    rng = np.random.default_rng(25)
    matrix = np.floor(rng.normal(size=(900, 40)) @ rng.normal(size=(40, 40))) + 1e6
    df = make_embeddings_df(spark, matrix.tolist(), [0] * 900).repartition(7)
    model = fit_whitening(df, 12)
    whitened_df = whiten(df, model)

    variances, eigenvectors = np.linalg.eigh(np.cov(matrix.T, bias=True))
    expected = ((matrix - matrix.mean(axis=0)) @ eigenvectors / np.sqrt(variances))[
        :, :-13:-1
    ]
    actual = np.array([row for _, row in values(whitened_df, "vec_id", "whitened")])
    np.testing.assert_allclose(
        actual, expected * np.sign(actual[0] * expected[0]), atol=1e-9
    )
    np.testing.assert_allclose(model.explained, variances[:-13:-1] / variances.sum())
    assert compute_identity_error(whitened_df, model) < 1e-12
    assert compute_identity_error(whitened_df.filter("whitened[0] > 0"), model) > 0.5
    assert compute_identity_error(whiten(df.limit(0), model), model) == 0


def test_handles_edge_case_rows_tied_variances_and_column_name_collisions(spark):
    axis_vectors = [
        [2.0, 0.0, 0.0],
        [-2.0, 0.0, 0.0],
        [0.0, 2.0, 0.0],
        [0.0, -2.0, 0.0],
    ]
    vectors = [*axis_vectors, *axis_vectors, [1.0, 1.0], *make_invalid_vectors(3)]
    ids = [None, 1, 1, *range(3, len(vectors))]
    df = make_embeddings_df(spark, vectors, [None] * len(ids), ids)
    df = df.withColumns(
        {"whitened": F.lit("old"), "vector": F.lit(7), "length": F.lit(8)}
    )
    model = fit_whitening(df)
    assert model.count == 9
    np.testing.assert_allclose(model.variances, [16 / 9] * 2)
    actual = values(whiten(df, model), "vec_id", "vector", "whitened")
    assert [row[:2] for row in actual] == [
        (vec_id, 7) for vec_id in (None, 1, 1, 3, 4, 5, 6, 7, 11)
    ]
    np.testing.assert_allclose(
        np.linalg.norm([row[2] for row in actual], axis=1), [1.5] * 8 + [0]
    )


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    df = make_embeddings_df(spark, vectors, [0] * len(vectors))
    model = fit_whitening(df)
    whitened_df = whiten(df, model)
    assert values(whitened_df, "whitened") == [[] for vector in vectors if vector]
    assert compute_identity_error(whitened_df, model) == 0
