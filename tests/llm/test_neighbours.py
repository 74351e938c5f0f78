import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_embeddings_df, make_invalid_vectors
from tests.support.compare import values
from tillbook.llm.neighbours import Quantizer, build_index, find_nearest_neighbours


@pytest.mark.parametrize("shard_bits", [100_000, 4000])
def test_recall_and_exact_scores_across_shards(spark, as_on_a_cluster, shard_bits):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(0.3, 1, (1500, 40)) * rng.uniform(0.5, 2, (1500, 1))).astype(
        np.float32
    )
    df = make_embeddings_df(spark, matrix.tolist(), [0] * len(matrix))
    index = build_index(df)
    queries_df = df.filter("vec_id % 20 = 0")
    actual = values(
        find_nearest_neighbours(index, queries_df, shard_bits=shard_bits, batch_size=30)
    )

    scores = matrix.astype(float) @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    true_top_k = {
        (query, i)
        for query in range(0, 1500, 20)
        for i in np.argsort(-scores[query])[:20]
    }
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 1500, 20) for r in range(1, 21)
    ]
    assert len(true_top_k & {(query, i) for query, _, i, _ in actual}) >= 0.99 * len(
        true_top_k
    )
    assert [row[3] for row in actual] == pytest.approx(
        [scores[q, i] for q, _, i, _ in actual], 1e-12
    )


def test_quantized_estimates_are_unbiased_and_within_reported_error():
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(4000, 64))
    query = np.eye(64)[:1]
    quantizer = Quantizer({64: np.zeros(64)}, min_bits=256, seed=1)
    codes, scales, errors = quantizer.encode(pa.array(matrix.tolist()))
    signs = (
        np.unpackbits(np.frombuffer(b"".join(codes), np.uint8)).reshape(4000, 256) * 2.0
        - 1
    )
    z_scores = (
        signs @ quantizer.rotate(query)[0] * scales - matrix @ query[0]
    ) / errors
    assert abs(z_scores.mean()) < 0.1 and 0.8 < z_scores.std() < 1.1


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    vectors = [
        [1, 0],
        [1, 0],
        *[[2, 5]] * 50,
        [9, 9],
        [9, 9, 9],
        *make_invalid_vectors(2),
    ]
    ids = [0, 0, *range(50, 0, -1), None, *range(60, 68)]
    df = make_embeddings_df(spark, vectors, [None] * len(ids), ids)
    df = df.withColumns(
        {name: F.lit("x") for name in ("id", "code", "score", "length")}
    )
    result_df = find_nearest_neighbours(
        build_index(df), df.filter("vec_id = 0 or vec_id >= 60"), 3
    )
    assert values(result_df) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0)]


@pytest.mark.parametrize(
    "vectors, expected",
    [([], []), ([[1, 2]], []), ([[1, 2], [-1, 0]], [(0, 1, 1, -1.0), (1, 1, 0, -1.0)])],
)
def test_handles_fewer_than_k_candidates(spark, vectors, expected):
    df = make_embeddings_df(spark, vectors, [0] * len(vectors))
    assert values(find_nearest_neighbours(build_index(df), df)) == expected
