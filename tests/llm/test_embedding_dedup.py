import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_embeddings_df,
    make_invalid_vectors,
    reference_components,
)
from tests.support.compare import values
from tillbook.llm import embedding_dedup
from tillbook.llm.embedding_dedup import find_embedding_near_duplicates


@pytest.mark.parametrize(
    "length, block_size, min_cosine", [(3, 8, 0.995), (24, 600, 0.93)]
)
def test_near_duplicates_match_brute_force(
    spark, as_on_a_cluster, length, block_size, min_cosine
):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(200, length))
    matrix = centroids[rng.integers(0, 200, 900)] + 0.27 * rng.normal(
        size=(900, length)
    )
    matrix = np.vstack([matrix, matrix[[5] * 300], 4 * matrix[:20]]).astype(np.float32)
    labels = rng.choice([0, 0, 0, 1], len(matrix))

    normalized = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= min_cosine) & (labels[:, None] == labels)
    roots = reference_components(
        len(matrix), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in enumerate(roots)
    ]

    df = make_embeddings_df(spark, matrix.tolist(), labels.tolist())
    assert (
        values(find_embedding_near_duplicates(df, min_cosine, block_size=block_size))
        == expected
    )


def test_counts_links_of_large_cluster_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_BLOCK_COMPONENTS", 8 * 700)
    cluster = 1 + 0.01 * np.random.default_rng(1).normal(size=(2000, 8))
    df = make_embeddings_df(spark, [*cluster.tolist(), [-1.0] * 8], [0] * 2001)
    expected = [(i, 1999, 0, i == 0) for i in range(2000)] + [(2000, 0, 2000, True)]
    assert values(find_embedding_near_duplicates(df)) == expected


@pytest.mark.parametrize("precision", ["float", "double"])
def test_cosine_uses_double_precision_regardless_of_input_type(spark, precision):
    # Adjacent vectors have cosines 1 - 5e-9 and 1 - 2e-8; both round to 1 in single precision.
    vectors = [(0, [1.0, 0.0]), (1, [1.0, 1e-4]), (2, [1.0, 3e-4])]
    df = spark.createDataFrame(vectors, f"vec_id bigint, embedding array<{precision}>")
    result_df = find_embedding_near_duplicates(df, 1 - 1e-8, label_column=None)
    assert values(result_df, "vec_id", "n_links") == [(0, 1), (1, 1), (2, 0)]


def test_prunes_distant_block_pairs(spark):
    points_df = spark.range(200).selectExpr(
        "0 space", "id block", "id rank", "array(id / 10) point"
    )
    pairs_df = embedding_dedup._find_candidate_block_pairs(
        points_df, dimensions=1, epsilon=0.15
    )
    assert values(pairs_df, "left", "right") == [
        (left, right)
        for left in range(200)
        for right in (left, left + 1)
        if right < 200
    ]


def test_edge_case_rows_are_not_linked(spark):
    invalid_vectors = make_invalid_vectors(2) * 2
    vectors = [
        *invalid_vectors,
        [1, 1],
        [1, 1],
        [1, 1, 0],
        [2, 2],
        [2, 2],
        [3, 3],
        [1, 1],
    ]
    labels = [0] * len(invalid_vectors) + [None, None, 0, 0, 0, 0, 0]
    df = make_embeddings_df(
        spark, vectors, labels, [*range(len(invalid_vectors) + 3), 50, 50, 51, None]
    )
    df = df.withColumns(
        {name: F.lit("x") for name in ("id", "vector", "digest", "kept")}
    )
    singletons = [(i, 0, i, True) for i in range(len(invalid_vectors) + 3)]
    linked = [(50, 1, 50, True), (51, 1, 50, False)]
    assert values(find_embedding_near_duplicates(df)) == singletons + linked


def test_empty_input(spark):
    assert (
        values(find_embedding_near_duplicates(make_embeddings_df(spark, [], []))) == []
    )
