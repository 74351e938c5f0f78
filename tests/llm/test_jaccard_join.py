import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_components,
    words,
)
from tests.support.compare import values
from tillbook.llm import jaccard_join
from tillbook.llm.jaccard_join import near_duplicate_groups


def brute_force_jaccard_clusters(texts: list, min_percent: int = 80) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
        for w in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= min_percent * len(shingles[a] | shingles[b])
    ]
    return list(
        zip(
            range(len(shingles)),
            map(len, shingles),
            reference_components(len(shingles), edges),
        )
    )


def _make_corpus() -> list:
    rng = random.Random(5)
    texts = [words(rng, rng.randint(1, 200)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, text, rng.randint(0, 5))
        for text in texts[:30]
        for _ in range(4)
    ]
    revision, shared_prefix, long_doc = (
        words(rng, 100),
        words(rng, 90),
        words(rng, 12_000),
    )
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(25)]
    texts += [shared_prefix + words(rng, rng.randint(0, 40)) for _ in range(100)]
    # The first pair of slices shares 8 of 10 shingles, exactly at the threshold; 7 of 9 is below.
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        long_doc[:14],
        long_doc[:12],
        long_doc[20:33],
        long_doc[20:31],
    ]
    texts = (
        [" ".join(text) for text in texts]
        + EDGE_CASE_TEXTS * 2
        + ["A b", "a\nB ", "É", "é"]
    )
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("min_percent", [80, 50])
def test_groups_match_brute_force(spark, as_on_a_cluster, min_percent):
    result_df = near_duplicate_groups(
        documents(spark, _make_corpus()), min_percent, block_tokens=1024
    )
    assert values(result_df) == brute_force_jaccard_clusters(
        _make_corpus(), min_percent
    )


def test_matrix_join_finds_all_pairs_despite_poor_leader_assignment(spark, monkeypatch):
    original_likely_leaders = jaccard_join._likely_leaders

    def subsample_leader_requests(distinct_df):
        requests_df, leaders = original_likely_leaders(distinct_df)
        return requests_df.filter("id % 4 = 0"), leaders

    monkeypatch.setattr(jaccard_join, "_likely_leaders", subsample_leader_requests)
    result_df = near_duplicate_groups(
        documents(spark, _make_corpus()), block_tokens=512
    )
    assert values(result_df) == brute_force_jaccard_clusters(_make_corpus())


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    texts = ["b c", "b c", "a", "B C", "b c"]
    ids = [7, 7, 7, -3, None]
    docs = documents(spark, texts, ids, id=texts, size=texts, component_id=texts)
    assert values(near_duplicate_groups(docs)) == [(-3, 1, -3), (7, 1, -3)]


def test_empty_input(spark):
    assert values(near_duplicate_groups(documents(spark, []))) == []
