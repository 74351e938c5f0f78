import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_find_runs,
    reference_split_words,
    words,
)
from tests.support.compare import values
from tillbook.llm.periodic_runs import collapse_periodic_runs
from tillbook.llm.squares import find_maximal_runs


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=5), st.integers(1, 4)),
        max_size=8,
    )
)
def test_maximal_runs_match_brute_force(parts):
    sequence = [word for unit, repeats in parts for word in unit * repeats]
    assert find_maximal_runs(sequence) == reference_find_runs(sequence, 2, 2)


def test_finds_nested_runs_in_fibonacci_word():
    previous, word = [0], [0, 1]
    while len(word) < 900:
        previous, word = word, word + previous
    assert find_maximal_runs(word) == reference_find_runs(word, 2, 2)


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (5, 2), (1, 4)])
def test_collapse_matches_brute_force(spark, min_words, min_repeats):
    rng = random.Random(23)

    def make_nested_run(depth: int) -> list[str]:
        unit = (
            make_nested_run(depth - 1) + words(rng, 1)
            if depth
            else rng.choices("ab", k=9)
        )
        unit = unit[: rng.randint(1, len(unit))]
        return (unit * 30)[: rng.randint(2 * len(unit), 3 * len(unit) + 20)]

    texts = [
        words(rng, rng.randint(0, 9)) + make_nested_run(n % 3) + make_nested_run(0)
        for n in range(90)
    ]
    texts = [" ".join(text) for text in texts] + EDGE_CASE_TEXTS
    result_df = collapse_periodic_runs(documents(spark, texts), min_words, min_repeats)
    for doc_id, runs, text in values(result_df, "doc_id", "runs", "text"):
        doc_words = reference_split_words(texts[doc_id])
        assert runs == reference_find_runs(doc_words, min_words, min_repeats)
        removed = {
            start + i for start, length, period in runs for i in range(period, length)
        }
        assert reference_split_words(text) == [
            word for i, word in enumerate(doc_words) if i not in removed
        ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = ["so\n" + "ha " * 24 + "Ha", "ha " * 23, "ha " * 23, None, ""]
    docs_df = documents(spark, texts, [None, 1, 1, 2, 3], runs=texts, start=[9] * 5)
    columns = ("doc_id", "text", "n_words", "n_removed", "runs", "start")
    assert values(collapse_periodic_runs(docs_df), *columns) == [
        (None, "so\nha Ha", 26, 23, [(1, 24, 1)], 9),
        *[(1, texts[1], 23, 0, [], 9)] * 2,
        (2, None, 0, 0, [], 9),
        (3, "", 0, 0, [], 9),
    ]
    assert collapse_periodic_runs(documents(spark, [])).isEmpty()


def test_large_text_is_not_truncated(spark):
    rng = random.Random(24)
    text = [*words(rng, 250_000), "!", *words(rng, 20_000) * 4]
    result_df = collapse_periodic_runs(documents(spark, [" ".join(text)]))
    assert values(result_df, "runs", "n_removed") == [
        ([(250_001, 80_000, 20_000)], 60_000)
    ]
