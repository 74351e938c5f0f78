"""Nearest neighbours by inner product from one-bit codes, after RaBitQ (Gao and Long, 2024).

A vector's offset from the centre is rotated at random, and only the signs are kept. With two
correction scalars they give an unbiased estimate of any inner product, and a bound on its error.
Only vectors whose bound reaches the scores already found are scored exactly.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import checkpoint_to_parquet, hash_bucket
from tillbook.llm.tasks import Columns, column, map_values, map_with_build_side
from tillbook.llm.texts import splitmix64
from tillbook.llm.vectors import (
    to_matrix,
    group_by_dimension,
    normalize_rows,
    prepare_vectors,
)

_ROTATION_ROUNDS = 3
_WAVE_GROWTH_FACTOR = 8
_QUERIES_PER_BATCH = 48
_COMPONENTS_PER_BATCH = 1 << 17
# Relative room for rounding, so that a vector that ties with the last one found is still scored.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantizer:
    """The centre of the vectors of each length, and the rotation that their codes share."""

    centres: Mapping[int, np.ndarray]
    min_bits: int
    seed: int

    def bits(self, length: int) -> int:
        """The size of a code: a power of two. Spare bits make the estimates tighter."""
        return 1 << (max(length, self.min_bits, 8) - 1).bit_length()

    def rotate(self, matrix: np.ndarray) -> np.ndarray:
        """Pad the rows to the code size and apply rounds of random signs and Hadamard mixing."""
        count = len(matrix)
        bits = self.bits(matrix.shape[1])
        draws = splitmix64(
            np.arange(_ROTATION_ROUNDS * bits, dtype=np.uint64) + (self.seed << 32)
        )
        rotated = np.pad(matrix, ((0, 0), (0, bits - matrix.shape[1]))).T.copy()
        for signs in np.where(draws & 1, 1.0, -1.0).reshape(-1, bits, 1):
            rotated *= signs / math.sqrt(bits)
            for level in range(bits.bit_length() - 1):
                low, high = rotated.reshape(-1, 2, count << level).swapaxes(0, 1)
                low[:], high[:] = low + high, low - high
        return rotated.T

    def encode(self, vectors: pa.ListArray) -> Columns:
        """Each vector's packed signs, the scale of its estimates, and their standard error."""
        codes = np.empty(len(vectors), object)
        scales, errors = np.zeros((2, len(vectors)))
        for rows, matrix in group_by_dimension(vectors):
            directions, norms = normalize_rows(matrix - self.centres[matrix.shape[1]])
            rotated = self.rotate(directions)
            bits = rotated.shape[1]
            # The cosine between a direction and the corner of the cube that stands for it.
            fit = np.where(
                norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(bits), 1
            ).clip(max=1)
            codes[rows] = [code.tobytes() for code in np.packbits(rotated > 0, axis=1)]
            scales[rows] = norms / fit / math.sqrt(bits)
            errors[rows] = norms / fit * np.sqrt((1 - fit**2) / (bits - 1))
        return codes, scales, errors


@dataclass(frozen=True)
class VectorIndex:
    """Every usable vector with its ``id``, ``code``, ``scale`` and ``error``."""

    rows: DataFrame
    quantizer: Quantizer


def build_index(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_bits: int = 256,
    seed: int = 1,
) -> VectorIndex:
    """Encode all vectors. The centre is the mean of all of them; nothing is sampled.

    Rows without an id take no part, nor do vectors that are null, empty or zero or have a null or
    non-finite component. Of rows that share an id, the greatest vector counts. Other columns are
    ignored.
    """
    vectors = _select_valid_vectors(embeddings, id_column, vector_column)
    components = vectors.select("length", F.posexplode("vector"))
    means = components.groupBy("length", "pos").agg(F.avg("col")).collect()
    centres = {length: np.zeros(length) for length, place, _ in means if place == 0}
    for length, place, mean in means:
        centres[length][place] = mean

    quantizer = Quantizer(centres, min_bits, seed)
    schema = "code binary, scale double, error double"
    rows = map_values(
        vectors, F.col("vector"), quantizer.encode, schema, _COMPONENTS_PER_BATCH
    )
    return VectorIndex(checkpoint_to_parquet(rows), quantizer)


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 20,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    confidence: float = 3.0,
    shard_bits: int = 1 << 22,
    batch_size: int = 4096,
) -> DataFrame:
    """For each query, the ``count`` indexed vectors with the largest inner product, or all.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, which is exact. Ties go
    to the smaller id. A true neighbour is missed only if its estimate is too low by more than
    ``confidence`` standard errors. Queries are read as in ``build_index``, and meet only vectors
    of their own length. An empty index or query table gives an empty result.

    The index is cut into shards of about ``shard_bits`` of codes. Each is shuffled once, and the
    queries stream past it; only cores that would be idle get a copy, for ``batch_size`` queries or
    more. Shards are searched in growing waves, and a query takes the score to beat into the next.
    """
    queries = _select_valid_vectors(queries, id_column, vector_column)
    total_bits = index.rows.agg(F.sum(F.bit_length("code"))).first()[0] or 1
    shards = math.ceil(total_bits / shard_bits)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    lanes = min(math.ceil(cores / shards), queries.count() // batch_size + 1)
    search = partial(
        _make_shard_searcher, index.quantizer, count, confidence, skip_own_id
    )

    def wave(asking: DataFrame, first: int, stop: int) -> DataFrame:
        def task(
            rows: DataFrame, own: str, value: Column, other: str, copies: int
        ) -> DataFrame:
            every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
            placed = rows.withColumn(own, value).withColumn(other, every)
            placed = placed.filter(F.col("shard").between(0, stop - first - 1))
            return placed.withColumn(
                "task", (F.col("shard") * lanes + F.col("lane")).cast("int")
            )

        held = task(
            index.rows, "shard", hash_bucket(shards, "id") - first, "lane", lanes
        )
        passing = task(asking, "lane", hash_bucket(lanes, "id"), "shard", stop - first)
        schema = "query_id bigint, id bigint, score double"
        return map_with_build_side(
            held, passing, "task", (stop - first) * lanes, search, schema
        )

    def best_of(found: DataFrame) -> DataFrame:
        nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(nearest_first))
        return ranked.filter(F.col("rank") <= count)

    done = min(shards, cores)
    best = best_of(wave(queries.withColumn("to_beat", F.lit(-math.inf)), 0, done))
    while done < shards:
        best, first, done = (
            checkpoint_to_parquet(best),
            done,
            min(_WAVE_GROWTH_FACTOR * done, shards),
        )
        last = best.filter(F.col("rank") == count).selectExpr(
            "query_id as id", "score as to_beat"
        )
        asking = queries.join(last, "id", "left").fillna({"to_beat": -math.inf})
        best = best_of(best.drop("rank").union(wave(asking, first, done)))
    return best.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _select_valid_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = prepare_vectors(embeddings, id_column, vector_column).filter("usable")
    return vectors.select("id", "vector", F.size("vector").alias("length"))


def _make_shard_searcher(
    quantizer: Quantizer,
    count: int,
    confidence: float,
    skip_own_id: bool,
    shard: pa.Table,
) -> Callable[[pa.RecordBatch], Iterator[Columns]]:
    """The search of one shard, for any batch of queries."""

    @cache
    def unpacked(length: int) -> tuple[np.ndarray, ...]:
        rows = shard.filter(shard["length"].to_numpy() == length)
        codes = np.frombuffer(b"".join(rows["code"].to_numpy()), np.uint8).reshape(
            len(rows), -1
        )
        signs = np.where(np.unpackbits(codes, axis=1), np.float32(1), np.float32(-1))
        ids, scales, errors = (
            rows[name].to_numpy() for name in ("id", "scale", "error")
        )
        margins = (
            confidence * errors
            + _ROUNDING_TOLERANCE * np.abs(quantizer.centres[length]).sum()
        )
        return ids, to_matrix(column(rows, "vector")), signs, scales, margins

    def nearest(queries: pa.RecordBatch, length: int) -> Iterator[Columns]:
        ids, vectors, signs, scales, margins = unpacked(length)
        matrix = to_matrix(queries["vector"])
        directions, norms = normalize_rows(matrix)
        agreements = quantizer.rotate(directions).astype(np.float32) @ signs.T
        asking = zip(
            queries["id"].tolist(),
            queries["to_beat"].tolist(),
            matrix,
            norms,
            agreements,
        )
        for query_id, to_beat, query, norm, agreement in asking:
            ceilings = query @ quantizer.centres[length] + norm * (
                agreement * scales + margins
            )
            eligible = (ids != query_id) | (not skip_own_id)
            hopeful = np.flatnonzero(eligible & ~(ceilings < to_beat))
            places, scores = _rerank(query, vectors, hopeful, ceilings[hopeful], count)
            best = np.lexsort((ids[places], -scores))[:count]
            best = best[~(scores[best] < to_beat)]
            yield np.full(len(best), query_id), ids[places[best]], scores[best]

    def search(queries: pa.RecordBatch) -> Iterator[Columns]:
        for length in np.intersect1d(queries["length"], shard["length"]).tolist():
            alike = queries.filter(queries["length"].to_numpy() == length)
            for start in range(0, len(alike), _QUERIES_PER_BATCH):
                found = nearest(alike[start : start + _QUERIES_PER_BATCH], length)
                yield [np.concatenate(parts) for parts in zip(*found)]

    return search


def _rerank(
    query: np.ndarray,
    vectors: np.ndarray,
    places: np.ndarray,
    ceilings: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score the most promising vectors exactly, and then all that could still beat those."""

    def exact(chosen: np.ndarray) -> np.ndarray:
        # Summed from left to right, so that equal vectors tie wherever they lie in a shard.
        return np.cumsum(vectors[chosen] * query, axis=1)[:, -1]

    if len(places) > 2 * count:
        promising = np.argpartition(-ceilings, 2 * count)[: 2 * count]
        contenders = ceilings >= np.sort(exact(places[promising]))[-count]
        contenders[promising] = True
        places = places[contenders]
    return places, exact(places)
