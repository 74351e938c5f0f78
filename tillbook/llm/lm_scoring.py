"""Score texts with a byte-level context-tree model and a word unigram baseline.

Both models score a text term by term, using byte n-grams and words respectively. Documents are
hash-partitioned into blocks of bounded size. Each block emits its distinct terms once and joins
back only their model values, so neither model is broadcast or has to fit on one machine.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.context_tree import (
    MAX_DEPTH,
    extract_byte_ngrams,
    compute_code_lengths,
)
from tillbook.llm.frames import checkpoint_to_parquet, hash_bucket, select_unique_texts
from tillbook.llm.tasks import (
    Columns,
    iter_chunk_slices,
    column,
    repartition_round_robin,
    map_cogroups,
    map_groups,
)
from tillbook.llm.texts import hash_strings, split_lowercase_words, find_run_starts

# Terms are encoded as integers: byte n-grams are non-negative and word hashes are negative.
_WORD_FLAG = np.int64(-(1 << 63))
_END_TOKEN = -1
_CHUNK_SIZE = 1 << 20

_Terms = tuple[np.ndarray, np.ndarray]


def score_documents(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Train on the documents where ``training`` is true, then score every document.

    Each text is tokenized into ASCII-lowercased words plus an end token. Returns one row per ID with:

    - ``log10_probability`` of the space-joined words and end token under context-tree weighting
      with ``depth`` bytes of context; ``n_bytes`` encoded; and ``bits_per_byte``, the code length;
    - ``unigram_log10_probability`` with add-one smoothing; ``n_tokens``, including the end token;
      ``n_known``, the tokens seen in training; and ``train_tokens``, the size of the training data.

    Null text is treated as empty and still has an end token. Without training data, every byte
    costs 8 bits. Rows with a null ID are dropped; if rows share an ID, the greatest text is used.
    Other columns are ignored, and empty input gives empty output. Long texts are not truncated.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    is_training = F.coalesce(training, F.lit(False)).alias("training")
    texts = select_unique_texts(docs, id_column, text_column, is_training)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    texts = texts.withColumn("block", hash_bucket(num_blocks, "id").cast("int"))

    count_terms = partial(_count_terms, depth)
    schema = "block int, term bigint, count bigint"
    terms = checkpoint_to_parquet(
        map_groups(texts, ["block"], count_terms, schema, num_blocks)
    )
    counts = checkpoint_to_parquet(
        terms.groupBy("term").agg(F.sum("count").alias("count"))
    )
    word_counts = counts.where("term < 0 and count > 0")
    ngram_counts = counts.where("term >= 0")
    train_tokens, vocab_size = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()

    code_lengths = compute_code_lengths(
        ngram_counts.withColumnRenamed("term", "gram"), depth
    )
    term_values = checkpoint_to_parquet(
        code_lengths.toDF("term", "value").union(word_counts)
    )
    scores = map_cogroups(
        repartition_round_robin(texts.drop("training"), "block", num_blocks),
        repartition_round_robin(
            terms.drop("count").join(term_values, "term"), "block", num_blocks
        ),
        ["block"],
        partial(_score_block, depth, train_tokens + vocab_size + 1),
        "id bigint, n_bytes bigint, bits double, n_tokens bigint, n_known bigint, unigram double",
    )
    return scores.select(
        F.col("id").alias(id_column),
        (F.col("bits") * -math.log10(2)).alias("log10_probability"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
        F.col("unigram").alias("unigram_log10_probability"),
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
    )


def _read_terms(
    block: pa.Table, depth: int
) -> Iterator[tuple[pa.Table, _Terms, _Terms]]:
    """Yield each chunk's rows, n-grams and tokens, the last two as (values, count per text)."""
    for chunk in iter_chunk_slices(block["text"], _CHUNK_SIZE):
        words = split_lowercase_words(column(block[chunk], "text"))
        hashes = hash_strings(words.flatten()).view(np.int64) | _WORD_FLAG
        tokens = np.insert(hashes, words.offsets.to_numpy()[1:], _END_TOKEN)
        ngrams = extract_byte_ngrams(pc.binary_join(words, " "), depth)
        yield block[chunk], ngrams, (tokens, words.value_lengths().to_numpy() + 1)


def _count_terms(depth: int, block: pa.Table) -> Columns:
    """Return a block's distinct terms and their counts in its training texts."""
    terms = counts = np.zeros(0, np.int64)
    for rows, *term_groups in _read_terms(block, depth):
        partial_counts = [(terms, counts)]
        for values, lengths in term_groups:
            is_training = np.repeat(rows["training"].to_numpy(), lengths)
            for mask, weight in ((is_training, 1), (~is_training, 0)):
                unique_terms, occurrences = np.unique(values[mask], return_counts=True)
                partial_counts.append((unique_terms, occurrences * weight))
        terms, counts = (np.concatenate(parts) for parts in zip(*partial_counts))
        order = np.argsort(terms, kind="stable")
        starts = find_run_starts(terms[order])
        terms = terms[order[starts]]
        counts = np.add.reduceat(counts[order], starts)
    return np.full(len(terms), block["block"][0].as_py()), terms, counts


def _score_block(
    depth: int, denominator: int, block: pa.Table, model: pa.Table
) -> Columns:
    """Score a block's texts. ``model`` holds its n-gram code lengths and known-word counts."""
    term_index = pd.Index(model["term"].to_numpy())
    # Unknown words map to index -1, so append a count of 0 for them.
    values = np.append(model["value"].to_numpy(), 0)

    def sum_per_text(term_values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.add.reduceat(term_values, np.cumsum(lengths) - lengths)

    scores = []
    for rows, (ngrams, n_bytes), (tokens, n_tokens) in _read_terms(block, depth):
        bits = sum_per_text(values[term_index.get_indexer(ngrams)], n_bytes)
        counts = values[term_index.get_indexer(tokens)]
        n_known = sum_per_text((counts > 0).astype(np.int64), n_tokens)
        unigram_log_prob = sum_per_text(np.log10((counts + 1) / denominator), n_tokens)
        scores.append(
            (rows["id"].to_numpy(), n_bytes, bits, n_tokens, n_known, unigram_log_prob)
        )
    return [np.concatenate(parts) for parts in zip(*scores)]
