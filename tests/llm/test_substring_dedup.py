import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_split_words,
    words,
)
from tests.support.compare import values
from tillbook.llm import queries, substring_dedup
from tillbook.llm.substring_dedup import remove_repeated_spans, repeated_spans
from tillbook.llm.suffix_automaton import SuffixAutomaton


def reference_substring_dedup(
    texts: dict[int, str | None], window_size: int
) -> dict[int, list[str]]:
    """Return each document's words after removing windows that occur in an earlier document."""
    seen, retained = set(), {}
    for doc_id, text in sorted(texts.items()):
        doc_words = reference_split_words(text)
        windows = [
            tuple(doc_words[i : i + window_size])
            for i in range(len(doc_words) - window_size + 1)
        ]
        removed = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(window_size)
        }
        retained[doc_id] = [
            word for i, word in enumerate(doc_words) if i not in removed
        ]
        seen.update(windows)
    return retained


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("012", max_size=25), st.text("0123", max_size=25))
def test_matching_statistics_return_longest_matching_suffix_lengths(indexed, query):
    automaton = SuffixAutomaton(map(int, indexed)).frozen()
    actual = automaton.matching_statistics(
        np.array([int(c) if c != "3" else -1 for c in query])
    )
    ends = range(1, len(query) + 1)
    expected = [
        max(n for n in range(end + 1) if query[end - n : end] in indexed)
        for end in ends
    ]
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    ("size", "broadcast_bytes"), [(1, 0), (7, 0), (7, 1 << 24), (20, 0)]
)
def test_span_removal_matches_brute_force(
    spark, as_on_a_cluster, monkeypatch, size, broadcast_bytes
):
    monkeypatch.setattr(substring_dedup, "_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(21)
    shared_span, texts = words(rng, 25), [
        words(rng, rng.randint(1, 120)) for _ in range(25)
    ]
    texts += [
        apply_random_edits(rng, rng.choice(texts[:4]), rng.randint(0, 4))
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[25:45]]
    texts += [
        [*words(rng, 9), *shared_span, *rng.choice(texts[:3])[:9]] for _ in range(30)
    ]
    # With a two-word vocabulary, anchors are widely shared, but most windows only with later documents.
    texts += [rng.choices("ab", k=60) for _ in range(30)]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(text) for text in texts
    ] + 2 * EDGE_CASE_TEXTS
    ids = rng.sample(range(-100, 100), len(texts))

    docs_df = documents(spark, texts, ids)
    actual = values(
        remove_repeated_spans(docs_df, size, shard_words=32), "doc_id", "text"
    )
    expected = reference_substring_dedup(dict(zip(ids, texts)), size)
    assert {doc_id: reference_split_words(text) for doc_id, text in actual} == expected


def test_spans_report_source_document_and_ignore_intra_document_repeats(spark):
    docs_df = documents(
        spark, ["a b c d a b c d", "x c d e f", "a b c d e f g", "A b c"]
    )
    assert values(repeated_spans(docs_df, 3)) == [(2, 0, 4, 0), (2, 2, 6, 1)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    texts = ["a b c", "x\n a  b\tc\ny a b c ", "a b c", "a b", None, "", "a b c"]
    docs_df = documents(spark, texts, [1, 2, 3, 3, 4, 5, None], id=[9] * 7, spans=texts)
    columns = ("doc_id", "text", "n_words", "n_removed", "spans", "id")
    assert values(remove_repeated_spans(docs_df, 3), *columns) == [
        (None, "a b c", 3, 0, [], 9),
        (1, "a b c", 3, 0, [], 9),
        (2, "x\n y ", 8, 6, [(1, 4), (5, 8)], 9),
        (3, "", 3, 3, [(0, 3)], 9),
        (4, None, 0, 0, [], 9),
        (5, "", 0, 0, [], 9),
    ]


def test_large_texts_are_not_truncated(spark):
    long_text = words(random.Random(22), 300_000)
    texts = [
        long_text,
        [*long_text[:200_000], "changed", *long_text[200_001:]],
        ["la"] * 200_000,
        ["la"] * 50,
    ]
    deduplicated_df = remove_repeated_spans(
        documents(spark, list(map(" ".join, texts)))
    )
    assert values(deduplicated_df, "doc_id", "n_removed") == [
        (0, 0),
        (1, 299_999),
        (2, 0),
        (3, 50),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_handles_empty_corpus_and_blank_texts(spark, texts):
    assert values(remove_repeated_spans(documents(spark, texts)), "text") == texts


def test_query_matches_brute_force_on_sample_corpus(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.001" / "documents.parquet")
    texts = dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = []
    for doc_id, retained in reference_substring_dedup(texts, 50).items():
        n_words = len(reference_split_words(texts[doc_id]))
        digest = hashlib.sha256(" ".join(retained).encode())
        expected.append((doc_id, n_words, n_words - len(retained), digest.hexdigest()))
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert (
        values(queries.deduplicated_substrings(spark, str(sample_data / "sf0.001")))
        == expected
    )
