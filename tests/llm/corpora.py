"""Small synthetic corpora and reference implementations for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "ÄÖ Äb\u00a0c 😀 \x00\x1c\ufeff",
    "a\x0bb\x0cc  d\n\ne ",
    "a" * 5000,
]


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, /, **extra_columns
) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def make_embeddings_df(
    spark: SparkSession, vectors: list, labels: list, ids: list | None = None
) -> DataFrame:
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def make_invalid_vectors(length: int) -> list:
    padding = [1.0] * (length - 1)
    return [
        None,
        [],
        [0.0] * length,
        *([invalid, *padding] for invalid in (None, np.nan, np.inf, -np.inf)),
    ]


def words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba ke li mo nu pa re si to vu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for word in words(rng, n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = [word]
    return edited


def make_false_positive_lines(rng: random.Random, n_groups: int) -> list[str]:
    """Generate groups of four lines that share nearly all n-grams but have low edit similarity."""
    templates = [" ".join(words(rng, 300)) for _ in range(n_groups)]
    return [f"{template} {letter * 700}" for letter in "cdfg" for template in templates]


def reference_components(n_nodes: int, edges) -> list[int]:
    """Compute connected components by iterative label propagation."""
    labels, edges = list(range(n_nodes)), list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_find_runs(
    sequence: list, min_words: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each run by brute force over all periods."""
    token_ids = np.unique(np.array(sequence, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(sequence) // min_repeats + 1):
        matches = np.concatenate(
            [[False], token_ids[period:] == token_ids[:-period], [False]]
        )
        bounds = np.flatnonzero(np.diff(matches)).reshape(-1, 2)
        for start, stop in bounds[bounds[:, 1] - bounds[:, 0] >= period].tolist():
            periods.setdefault((start, stop - start + period), period)
    runs = [
        (*span, p)
        for span, p in periods.items()
        if span[1] >= max(min_words, min_repeats * p)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))
