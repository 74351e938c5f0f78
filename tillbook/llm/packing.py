"""Pack pieces into training sequences with best-fit vector bin packing (Panigrahy et al., 2011).

Each sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths). Pieces are placed longest first. Among the sequences where a piece fits all three limits,
it goes to the one left with the smallest weighted residual norm.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    checkpoint_to_parquet,
    hash_bucket,
    named,
    temp_column_name,
)
from tillbook.llm.tasks import Columns, map_groups


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits, and the weight of each residual when choosing a sequence.

    If unset, ``documents`` and ``attention`` default to the maximum possible for ``tokens``.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def capacities(self) -> np.ndarray:
        """Return the token, document and attention limits as a vector."""
        attention = self.attention or self.tokens**2
        return np.array([self.tokens, self.documents or self.tokens, attention])


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    *,
    length_column: str = "length",
    shard_size: int = 16_384,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``; pieces are contiguous from offset 0.

    Pieces are hash-partitioned into shards of about ``shard_size`` and packed in parallel. All
    shards have the same length distribution, so sharding costs about one extra sequence per shard.

    Every row is packed, including duplicates. Ties go to the earliest sequence. A piece whose
    length is null, below 1 or too large for an empty sequence gets nulls. Existing columns with the
    output names are overwritten and others are preserved. Empty input gives empty output.
    """
    join_key = temp_column_name()
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        join_key, F.monotonically_increasing_id()
    )
    pieces = checkpoint_to_parquet(pieces)
    num_shards = pieces.count() // shard_size + 1
    max_tokens, _, max_attention = limits.capacities().tolist()
    lengths = pieces.select(
        F.col(join_key).alias("key"),
        named(length_column).cast("bigint").alias("length"),
        hash_bucket(num_shards, join_key).alias("shard"),
    ).filter(F.col("length").between(1, min(max_tokens, math.isqrt(max_attention))))
    schema = f"{join_key} bigint, sequence_id bigint, offset bigint"
    assignments = map_groups(
        lengths, ["shard"], partial(_pack_partition, limits, num_shards), schema
    )
    return pieces.join(assignments, join_key, "left").drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated binary ``ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    grouped = packed.filter(F.isnotnull("sequence_id")).groupBy("sequence_id")
    return grouped.agg(
        concatenated_ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each one's zero-based sequence ID and offset."""
    capacities = limits.capacities()
    scales = (np.array(limits.weights) / capacities)[:, None] ** 2
    residuals = np.repeat(capacities[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(residuals[0, :num_sequences] >= length)
        remaining = residuals.take(candidates, axis=1) - demand[:, None]
        norms = np.where(
            (remaining >= 0).all(axis=0),
            (scales * remaining * remaining).sum(axis=0),
            np.inf,
        )
        if norms.min(initial=np.inf) < np.inf:
            sequence_id = candidates[norms.argmin()]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = (
            sequence_id,
            limits.tokens - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand
    return sequence_ids, offsets


def _pack_partition(limits: SequenceLimits, shards: int, shard: pa.Table) -> Columns:
    shard = shard.sort_by([("length", "descending"), ("key", "ascending")])
    sequence_ids, offsets = best_fit(shard["length"].to_numpy(), limits)
    return (
        shard["key"].to_numpy(),
        sequence_ids * shards + shard["shard"].to_numpy(),
        offsets,
    )
