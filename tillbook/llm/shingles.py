"""Represent documents as sets of hashed word shingles, referred to as tokens."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import Columns, column, map_groups, map_texts, map_values
from tillbook.llm.texts import (
    to_list_array,
    hash_strings,
    split_lowercase_words,
    splitmix64,
    list_parent_indices,
    find_run_starts,
)

_NUM_BANDS = 6
_HASHES_PER_BAND = 3
_TEXT_BYTES_PER_SHARD = 16 << 20
_TEXT_CHUNK_BYTES = 4 << 20


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct tokens of each text.

    A text with fewer than ``width`` words produces one token, or an empty set if it has no words.
    """
    words = split_lowercase_words(texts)
    lengths = words.value_lengths().to_numpy()
    text_indices = list_parent_indices(words)
    # Zero-pad each text so that shingles never cross a text boundary.
    padded = np.zeros(len(text_indices) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * (width - 1)] = hash_strings(
        words.flatten()
    )
    tokens = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        tokens = splitmix64(tokens + padded[offset : offset + len(tokens)])

    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    starts = words.offsets.to_numpy()[:-1] + np.arange(len(texts)) * (width - 1)
    tokens = tokens.view(np.int64)
    tokens = np.concatenate(
        [np.sort(tokens[start : start + n]) for start, n in zip(starts, counts)]
    )
    text_indices = np.repeat(np.arange(len(texts)), counts)
    is_first = np.ones(len(tokens), bool)
    is_first[1:] = (tokens[1:] != tokens[:-1]) | (text_indices[1:] != text_indices[:-1])
    return to_list_array(tokens[is_first], text_indices[is_first], len(texts))


def with_token_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its ``tokens``, their ``digest`` and their MinHash LSH ``bands``.

    Every text must contain at least one word. Sets that match in any band are likely similar.
    """
    schema = "tokens array<bigint>, digest binary, bands array<bigint>"
    return map_values(
        texts, F.col("text"), partial(_compute_signatures, width), schema
    ).drop("text")


def compute_set_sizes(texts: DataFrame, width: int) -> DataFrame:
    """Return the token set ``size`` and the ``private`` token count for each ``id``.

    A token is private if it occurs in no other document of the corpus. The count is a lower bound:
    ownership is resolved only for even tokens, which halves the largest shuffle of the join.
    Tokens are shuffled in arrays, once per chunk of texts, so common passages cause no key skew.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    shards = max(math.ceil(total_bytes / _TEXT_BYTES_PER_SHARD), parallelism)
    emit_ownership = partial(_emit_token_ownership, width, shards)
    schema = _build_shard_schema(
        "ids", "sizes", "private", "claimed", "owners", "shared"
    )
    ownership_df = map_texts(texts, emit_ownership, schema, _TEXT_CHUNK_BYTES)
    resolve_ownership = partial(_resolve_token_ownership, shards)
    schema = _build_shard_schema("ids", "sizes", "private")
    counts_df = map_groups(ownership_df, ["shard"], resolve_ownership, schema, shards)
    return map_groups(
        counts_df, ["shard"], _sum_counts, "id bigint, size bigint, private bigint"
    )


def _compute_signatures(width: int, texts: pa.Array) -> Columns:
    token_sets = build_shingle_sets(texts, width)
    tokens = token_sets.flatten().to_numpy().view(np.uint64)
    starts = token_sets.offsets.to_numpy()[:-1]
    digests = [
        xxhash.xxh3_128_digest(token_set) for token_set in np.split(tokens, starts[1:])
    ]
    multipliers = splitmix64(
        np.arange(1, _NUM_BANDS * _HASHES_PER_BAND + 1, dtype=np.uint64)
    ) | np.uint64(1)
    minhashes = np.column_stack(
        [np.minimum.reduceat(tokens * multiplier, starts) for multiplier in multipliers]
    )
    bands = (
        splitmix64(minhashes).reshape(-1, _HASHES_PER_BAND).sum(axis=1).view(np.int64)
    )
    return token_sets, digests, pa.FixedSizeListArray.from_arrays(bands, _NUM_BANDS)


def _emit_token_ownership(
    width: int, shards: int, keys: pa.Array, texts: pa.Array
) -> Columns:
    """Emit, per shard, the chunk's single-owner tokens with their text ids, and its shared tokens.

    Each text's set size and single-owner token count are included to avoid another pass.
    """
    token_sets = build_shingle_sets(texts, width)
    ids = keys.to_numpy()
    tokens = token_sets.flatten().to_numpy()
    is_even = tokens & 1 == 0
    tokens = tokens[is_even]
    text_indices = list_parent_indices(token_sets)[is_even]
    is_singleton, shared = _split_singletons(tokens)
    counts = (
        ids,
        token_sets.value_lengths().to_numpy(),
        np.bincount(text_indices[is_singleton], minlength=len(ids)),
    )
    return _pack_shard_rows(
        shards,
        counts,
        (tokens[is_singleton], ids[text_indices[is_singleton]]),
        (shared,),
    )


def _resolve_token_ownership(shards: int, shard: pa.Table) -> Columns:
    """Forward the counts, with negative corrections for tokens that also occur in other chunks."""
    ids, sizes, private_counts, claimed, owner_ids, shared = _unpack_shard_rows(shard)
    is_singleton, _ = _split_singletons(np.concatenate([claimed, shared]))
    conflict_ids, conflict_counts = np.unique(
        owner_ids[~is_singleton[: len(owner_ids)]], return_counts=True
    )
    counts = (
        np.append(ids, conflict_ids),
        np.pad(sizes, (0, len(conflict_ids))),
        np.append(private_counts, -conflict_counts),
    )
    return _pack_shard_rows(shards, counts)


def _sum_counts(shard: pa.Table) -> Columns:
    ids, *counts = _unpack_shard_rows(shard)
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    return unique_ids, *(
        np.bincount(inverse, values).astype(np.int64) for values in counts
    )


def _build_shard_schema(*column_names: str) -> str:
    return ", ".join(["shard int", *(f"{name} array<bigint>" for name in column_names)])


def _pack_shard_rows(shards: int, *tables: tuple[np.ndarray, ...]) -> Columns:
    """Hash-partition each table by its first column and return one row per non-empty shard."""
    assignments = [
        splitmix64(table[0].view(np.uint64)) % np.uint64(shards) for table in tables
    ]
    assignments = [
        shard_ids.astype(np.min_scalar_type(shards)) for shard_ids in assignments
    ]
    columns = [used_shards := np.unique(np.concatenate(assignments))]
    for shard_ids, table in zip(assignments, tables):
        order = np.argsort(shard_ids, kind="stable")
        offsets = np.append(
            np.searchsorted(shard_ids[order], used_shards), len(order)
        ).astype(np.int32)
        columns += [
            pa.ListArray.from_arrays(offsets, values[order]) for values in table
        ]
    return columns


def _unpack_shard_rows(shard: pa.Table) -> list[np.ndarray]:
    return [column(shard, name).flatten().to_numpy() for name in shard.column_names[1:]]


def _split_singletons(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur once, and the distinct values that repeat."""
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    is_singleton_run = np.diff(starts, append=len(values)) == 1
    is_singleton = np.zeros(len(values), bool)
    is_singleton[order[starts[is_singleton_run]]] = True
    return is_singleton, values[order[starts[~is_singleton_run]]]
