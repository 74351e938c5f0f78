"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

Runs are found per document by ``squares.find_maximal_runs``, without a shuffle. Every word of a
long run belongs to an n-gram that occurs at least twice in the text, so only spans of such words
are passed to the automaton. This prefilter misses no runs and discards most ordinary prose.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    named,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from tillbook.llm.squares import find_maximal_runs
from tillbook.llm.tasks import Columns, map_values
from tillbook.llm.texts import to_list_array
from tillbook.llm.words import TokenizedTexts

_RUN_FIELDS = ("start", "length", "period")


def collapse_periodic_runs(
    docs: DataFrame,
    min_words: int = 24,
    min_repeats: int = 3,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Collapse each periodic run to its first period, and add ``runs`` and word count columns.

    Words are split on ASCII whitespace and compared exactly. A run repeats its minimal ``period``
    at least ``min_repeats`` times, has at least ``min_words`` words, and cannot be extended in
    either direction. ``runs`` lists the zero-based ``start`` and the ``length`` of every run,
    including overlapping ones, sorted by start and then period. A word and its trailing whitespace
    are removed if the word lies past the first period of any run. ``n_words`` is the original word
    count and ``n_removed`` is the number of words removed.

    Null text stays null, and null or empty text has no runs. Texts of any length are processed in
    full, in near-linear time. Rows are processed independently, so ids may be null or duplicated.
    Existing columns with the output names are overwritten and all others are preserved. Empty
    input produces empty output.
    """
    if min_words < 1 or min_repeats < 2:
        raise ValueError(
            "a run has at least one word, and holds its period at least twice"
        )
    collapsed_column = temp_column_name()
    run_schema = ", ".join(f"{name} bigint" for name in _RUN_FIELDS)
    schema = f"{collapsed_column} string, n_words bigint, n_removed bigint, runs array<struct<{run_schema}>>"
    collapse = partial(_collapse_runs, min_words, min_repeats)
    collapsed_df = map_values(docs, sanitize_text(text_column), collapse, schema)
    text = F.coalesce(collapsed_column, named(text_column)).alias(text_column)
    return with_struct_fields(collapsed_df, F.struct(text)).drop(collapsed_column)


def _collapse_runs(min_words: int, min_repeats: int, texts: pa.Array) -> Columns:
    words = TokenizedTexts(texts)
    tokens, run_tuples = words.spellings(), []
    # A run minus one period occurs twice, and that repeated part has at least this many words.
    ngram_size = math.ceil(min_words * (min_repeats - 1) / min_repeats)
    for span_start, span_end in zip(*_find_repeated_ngram_spans(words, ngram_size)):
        token_ids = (
            tokens[span_start:span_end].dictionary_encode().indices.to_numpy().tolist()
        )
        run_tuples += [
            (span_start + start, length, period)
            for start, length, period in find_maximal_runs(token_ids)
            if length >= max(min_words, min_repeats * period)
        ]

    starts, lengths, periods = np.array(run_tuples, np.int64).reshape(-1, 3).T
    drop_mask = words.covered(starts + periods, starts + lengths)
    text_indices = words.owner[starts]
    runs = pa.StructArray.from_arrays(
        [starts - words.first[text_indices], lengths, periods], _RUN_FIELDS
    )
    n_removed = np.bincount(words.owner[drop_mask], minlength=len(texts))
    return (
        words.without(drop_mask),
        words.counts,
        n_removed,
        to_list_array(runs, text_indices, len(texts)),
    )


def _find_repeated_ngram_spans(
    words: TokenizedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans covered by n-grams that occur more than once in the same text.

    Hash collisions can only add false positives.
    """
    starts = np.flatnonzero(words.fit(ngram_size))
    keys = (words.gram_hashes(ngram_size) + words.owner.astype(np.uint64))[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return words.stretches(words.covered(repeated_starts, repeated_starts + ngram_size))
