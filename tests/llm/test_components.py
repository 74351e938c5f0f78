import random
from itertools import pairwise

import numpy as np

from tests.llm.corpora import reference_components
from tillbook.llm.components import connected_components, merge_labels


def _make_edges() -> list[tuple[int, int]]:
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    star = [(199, leaf) for leaf in range(120, 199)]
    random_edges = [(rng.randrange(60, 120), rng.randrange(60, 120)) for _ in range(40)]
    return [*pairwise(chain), *star, *random_edges, *random_edges, (7, 7)]


def test_distributed_components_match_reference(spark, as_on_a_cluster):
    result_df = connected_components(
        spark.createDataFrame(_make_edges(), "a long, b long")
    )
    expected = enumerate(reference_components(200, _make_edges()))
    assert sorted(result_df.collect()) == [
        (node, root) for node, root in expected if node != root
    ]


def test_merge_labels_builds_components_incrementally():
    labels = np.arange(200)
    for batch in np.array_split(np.array(_make_edges()), 5):
        merge_labels(labels, *batch.T)
    assert labels.tolist() == reference_components(200, _make_edges())
