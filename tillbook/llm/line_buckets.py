"""Generate near-duplicate candidates among normalized lines ("forms") by joining on SimHash blocks.

Fingerprints that differ in fewer bits than they have blocks must match on a whole block, by the
pigeonhole principle (Manku et al., 2007). Because edits affect only some blocks, most that differ
in far more bits also match. Forms with an equal block share a bucket. Chance collisions grow with
the corpus, so buckets are screened using fingerprints only, and in multiple passes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import simhash
from tillbook.llm.frames import (
    checkpoint_to_parquet,
    hash_bucket,
    apply_in_passes,
    assign_pass,
)
from tillbook.llm.tasks import (
    Columns,
    column,
    map_batches,
    map_groups,
    map_small_groups,
)
from tillbook.llm.texts import (
    to_binary_array,
    splitmix64,
    find_run_starts,
    get_bytes_and_offsets,
)
from tillbook.operators.frames import lookup_join, union_by_name

SIGNATURE_SCHEMA = "node bigint, length int, fingerprint binary"

# Unrelated fingerprints differ in half their bits; lines sharing a quarter of their n-grams differ
# in this fraction. Lines that share fewer rarely have a matching block.
_MAX_HAMMING_FRACTION = 0.41
_PAIRS_PER_BATCH = 1 << 12
_SAMPLES_PER_SLICE = 32
# A key is hot (``is_common``) in a batch if more than this many forms of one length share it.
_SMALL_GROUP_SIZE = 16
# Each batch is partitioned across all hash tables, so it must be large enough to avoid tiny chunks.
_PACK_BATCH_SIZE = 5 << 20
# Broadcast threshold: the sizes of this many skewed buckets take a few megabytes.
_BROADCAST_BUCKETS = 1 << 16
# The low byte of a node ID is the logarithm of the form's length, multiplied by this factor.
_LENGTH_STEPS = 11
_BLOCK_BYTES = simhash.BLOCK_BITS // 8
# Shuffle size of a packed entry, and per-row overhead excluding the fingerprint and form.
_ENTRY_BYTES, _ROW_BYTES = 12, 32
_CANDIDATE_SCHEMA = "node bigint, length int, other bigint, bucket bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings, including hash ``tables`` per block and the byte budget per pass (``room``)."""

    min_percent: int
    blocks: int
    bucket_limit: int
    tables: int
    room: int

    def passes(self, rows: int, text_bytes: int = 0) -> int:
        """Return the number of passes needed to shuffle ``rows`` fingerprints plus ``text_bytes``."""
        return (
            estimate_signature_bytes(rows, self.blocks) + text_bytes
        ) // self.room + 1


def estimate_signature_bytes(rows: int, blocks: int) -> int:
    """Estimate the disk usage of ``rows`` fingerprinted rows in a table or a shuffle."""
    return rows * (blocks * _BLOCK_BYTES + _ROW_BYTES)


def compute_signatures(
    forms: pa.Array, blocks: int, indices: np.ndarray | None = None
) -> Columns:
    """Compute the ``SIGNATURE_SCHEMA`` columns for non-empty forms.

    A node ID combines the form's hash with its approximate length. If ``indices`` is given, only
    those rows are fingerprinted and the others get null.
    """
    lengths = pc.utf8_length(forms).to_numpy()
    digests = map(xxhash.xxh3_64_intdigest, forms.cast(pa.binary()).to_numpy(False))
    nodes = np.fromiter(digests, np.uint64, len(forms)).view(np.int64) & -256
    nodes += (_LENGTH_STEPS * np.log(lengths)).astype(np.int64)
    indices = np.arange(len(forms)) if indices is None else indices
    inverse = np.full(len(forms), -1)
    _, first_indices, inverse[indices] = np.unique(
        nodes[indices], return_index=True, return_inverse=True
    )
    fingerprints = simhash.compute_fingerprints(
        forms.take(indices[first_indices]), blocks
    )
    fingerprints = to_binary_array(
        fingerprints.ravel(), np.arange(len(first_indices)) * blocks
    )
    return nodes, lengths, fingerprints.take(pa.array(inverse, mask=inverse < 0))


def find_bucket_collisions(lines: DataFrame, config: SearchConfig) -> DataFrame:
    """Return colliding forms with their shared ``buckets`` (up to 64 per row) and a ``repeats`` flag.

    A form that collides only with its exact duplicates is returned without buckets or fingerprint.
    """
    num_lines = lines.count()
    num_passes = math.ceil(num_lines * config.blocks * _ENTRY_BYTES / config.room) or 1
    block_groups = np.array_split(
        np.arange(config.blocks), min(num_passes, config.blocks)
    )
    # Each pass reads only part of each fingerprint, so a task can handle proportionally more lines.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    coalesced = lines.coalesce(
        max(lines.rdd.getNumPartitions() // len(block_groups), parallelism)
    )
    collisions = [
        checkpoint_to_parquet(_find_colliding_blocks(coalesced, config, group.tolist()))
        for group in block_groups
    ]
    combined = union_by_name(lines.select("node", "length", "fingerprint"), *collisions)
    return apply_in_passes(
        combined, "node", config.passes(num_lines), _select_forms_with_buckets
    )


def generate_candidates(collisions: DataFrame, config: SearchConfig) -> DataFrame:
    """Generate candidates to verify from the output of ``find_bucket_collisions``.

    Emits at most two rows per form and bucket. A row with ``other`` pairs ``node`` with its leader,
    the smallest node in the bucket with a close fingerprint. A row with ``bucket`` means that
    ``node`` may also be close to other nodes listed with that bucket.
    """

    def explode_buckets(buckets: Column) -> DataFrame:
        return collisions.select(
            F.explode(buckets).alias("bucket"), "node", "length", "fingerprint"
        )

    def run_pass(pass_index: int) -> DataFrame:
        pass_buckets = F.filter(
            "buckets", lambda bucket: assign_pass(bucket, num_passes) == pass_index
        )
        return checkpoint_to_parquet(
            _screen_candidates(
                config.min_percent, skewed_buckets, explode_buckets(pass_buckets)
            )
        )

    num_entries = collisions.agg(F.sum(F.array_size("buckets"))).first()[0] or 0
    skewed_buckets = checkpoint_to_parquet(
        _find_skewed_buckets(explode_buckets(F.col("buckets")), config.bucket_limit)
    )
    if skewed_buckets.count() <= _BROADCAST_BUCKETS:
        skewed_buckets, num_passes = F.broadcast(skewed_buckets), config.passes(
            num_entries
        )
    else:
        # Without a broadcast, entries are shuffled twice: to join on bucket size, then by tile.
        num_passes = config.passes(2 * num_entries)
    return union_by_name(*map(run_pass, range(num_passes)))


def find_close_pairs(
    forms: pa.Table, min_percent: int, groups: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of row pairs in the same ``tile`` with compatible lengths and close fingerprints.

    Each batch includes a mask that is true only in the first bucket a pair shares, so that the pair
    is verified once. If ``groups`` is given, a row is paired only with rows in its ``other`` slice
    that belong to a different group.
    """
    fingerprints = _unpack_fingerprints(column(forms, "fingerprint"))
    words = fingerprints if fingerprints.shape[1] % 2 else fingerprints.view(np.uint64)
    max_distance = _MAX_HAMMING_FRACTION * simhash.BLOCK_BITS * fingerprints.shape[1]
    block = forms["bucket"].to_numpy() >> simhash.BLOCK_BITS
    if groups is not None:
        own_slice = forms["own"].to_numpy()
        other_slice = forms["other"].to_numpy()
    for left, right in _find_length_compatible_pairs(forms, min_percent):
        if groups is not None:
            is_eligible = (own_slice[left] == other_slice[right]) & (
                groups[left] != groups[right]
            )
            left = left[is_eligible]
            right = right[is_eligible]
        is_close = (
            simhash.hamming_distances(words.take(left, 0), words.take(right, 0))
            <= max_distance
        )
        left, right = left[is_close], right[is_close]
        first_shared_block = (
            fingerprints.take(left, 0) == fingerprints.take(right, 0)
        ).argmax(axis=1)
        yield left, right, first_shared_block == block[left]


def _select_forms_with_buckets(both: DataFrame) -> DataFrame:
    def to_bucket_id(block: Column) -> Column:
        # CRC32 is collision-free on four-byte inputs.
        key = F.crc32(
            F.substring("fingerprint", block * _BLOCK_BYTES + 1, _BLOCK_BYTES)
        )
        return F.shiftleft(block.cast("bigint"), simhash.BLOCK_BITS) + key

    masks = _deduplicate_across_blocks(
        both.filter("block is not null").repartition("node")
    )
    masks = masks.groupBy("node", F.expr("block div 64")).agg(
        F.expr("bit_or(shiftleft(1L, block % 64))").alias("mask"),
        F.sequence(F.min("block"), F.max("block")).alias("span"),
    )
    forms = both.filter("fingerprint is not null").groupBy("node")
    forms = forms.agg(
        F.first("length").alias("length"),
        F.first("fingerprint").alias("fingerprint"),
        (F.count("*") > 1).alias("repeats"),
    )
    blocks = F.filter("span", lambda block: F.getbit("mask", block % 64) == 1)
    buckets = F.transform(blocks, to_bucket_id).alias("buckets")
    fingerprint = F.when(F.isnotnull("mask"), F.col("fingerprint")).alias("fingerprint")
    forms = forms.join(masks, "node", "left").filter("repeats or mask is not null")
    return forms.select("node", "repeats", "length", fingerprint, buckets)


def _deduplicate_across_blocks(entries: DataFrame) -> DataFrame:
    """Keep the first block for each node and collision group (``company``).

    Near-duplicates collide in most blocks, but a repeat of the same group adds no new pairs.
    """
    return entries.groupBy("node", "company").agg(F.min("block").alias("block"))


def _find_colliding_blocks(
    lines: DataFrame, config: SearchConfig, blocks: list[int]
) -> DataFrame:
    """Find the ``blocks`` in which each ``node`` collides with a new group of length-compatible forms.

    Most entries have no collision, so entries are packed at twelve bytes each and shuffled to hash
    tables of bounded size. Only the colliding ones are expanded into rows.
    """
    keys = F.substring(
        "fingerprint", blocks[0] * _BLOCK_BYTES + 1, len(blocks) * _BLOCK_BYTES
    )
    schema = "block int, table int, is_common boolean, keys binary, nodes binary"
    pack = partial(_pack_entries, blocks, config.tables)
    packed = map_batches(
        lines.select("node", keys.alias("keys")), pack, schema, _PACK_BATCH_SIZE
    )
    min_percent = config.min_percent
    length_tolerance = (
        math.ceil(_LENGTH_STEPS * math.log(100 / min_percent)) if min_percent else 255
    )
    find_collisions = partial(_find_key_collisions, length_tolerance)
    schema = "block int, node bigint, company bigint"
    return _deduplicate_across_blocks(
        map_groups(packed, ["block", "table"], find_collisions, schema)
    )


def _pack_entries(
    blocks: list[int], tables: int, lines: pa.RecordBatch
) -> Iterator[Columns]:
    """Pack a batch's (key, node) entries by block and hash table, spreading hot keys to avoid skew.

    For a hot key, one representative is routed by key and the rest by node hash. The key's table
    therefore gets only a few entries per batch and length, however many forms share the key.
    """
    unique_nodes, first_indices = np.unique(lines["node"].to_numpy(), return_index=True)
    for block, keys in zip(
        blocks, _unpack_fingerprints(lines["keys"]).take(first_indices, 0).T
    ):
        sort_keys, order = _sort_by_key_and_length(keys, unique_nodes)
        keys = (sort_keys >> 8).astype(np.uint32)
        nodes = unique_nodes.take(order)
        hot_run_heads = np.flatnonzero(
            sort_keys[_SMALL_GROUP_SIZE:] == sort_keys[:-_SMALL_GROUP_SIZE]
        )
        if len(hot_run_heads):
            run_starts = hot_run_heads[find_run_starts(sort_keys[hot_run_heads])]
            partition_keys = (nodes >> 32).astype(np.uint32)
            run_stops = np.searchsorted(sort_keys, sort_keys[run_starts], "right")
            hot_rows = np.concatenate(list(map(np.arange, run_starts, run_stops)))
            partition_keys[run_starts] = keys[run_starts]
            hot_rows = hot_rows[np.argsort(partition_keys[hot_rows])]
            yield _partition_entries(
                block,
                tables,
                True,
                partition_keys[hot_rows],
                keys[hot_rows],
                nodes[hot_rows],
            )
            keys = np.delete(keys, hot_rows)
            nodes = np.delete(nodes, hot_rows)
        if len(keys):
            yield _partition_entries(block, tables, False, keys, keys, nodes)


def _partition_entries(
    block: int,
    tables: int,
    is_common: bool,
    partition_keys: np.ndarray,
    *entries: np.ndarray,
) -> Columns:
    """Range-partition entries across tables by ``partition_keys``, which must be sorted uint32."""
    starts = np.searchsorted(
        partition_keys, ((np.arange(tables) << 32) // tables).astype(np.uint32)
    )
    table_ids = np.flatnonzero(np.diff(starts, append=len(partition_keys)))
    packed = (to_binary_array(values, starts[table_ids]) for values in entries)
    return (
        np.full(len(table_ids), block),
        table_ids,
        np.full(len(table_ids), is_common),
        *packed,
    )


def _sort_by_key_and_length(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the composite (key, length byte) values in ascending order, and their source indices."""
    sort_keys = keys.astype(np.uint64) << 8 | nodes.view(np.uint64) & 255
    if len(keys) > 1 << 24:
        order = np.argsort(sort_keys)
        return sort_keys[order], order
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    packed = sort_keys << 24 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> 24, packed.view(np.int64) & (1 << 24) - 1


def _find_key_collisions(reach: int, table: pa.Table) -> Columns:
    """Return forms that share a key with another within ``reach`` length steps, and a group hash.

    Forms with a hot key are spread across tables, so their group is incomplete here. They get the
    block number instead of a hash, which prevents deduplication against other blocks.
    """
    keys, offsets = get_bytes_and_offsets(column(table, "keys"))
    keys = keys.view(np.uint32)
    nodes = get_bytes_and_offsets(column(table, "nodes"))[0].view(np.int64)
    is_common = np.repeat(
        table["is_common"].to_numpy(), np.diff(offsets) // keys.itemsize
    )
    sort_keys, order = _sort_by_key_and_length(keys, nodes)
    near_indices = np.flatnonzero(np.diff(sort_keys) <= reach)
    matches_previous = np.zeros(len(keys) + 1, bool)
    matches_previous[near_indices + 1] = (
        sort_keys[near_indices] >> 8 == sort_keys[near_indices + 1] >> 8
    )
    colliding = np.flatnonzero(
        matches_previous[:-1] | matches_previous[1:] | is_common.take(order)
    )
    group_ids = np.cumsum(~matches_previous[colliding])
    order = order[colliding]
    is_partial = np.zeros(len(group_ids) + 1, bool)
    is_partial[group_ids[is_common[order]]] = True

    # The same form can arrive from several batches, so deduplicate within each group.
    unique_nodes, node_indices = np.unique(nodes[order], return_inverse=True)
    members = np.sort(group_ids << 32 | node_indices)
    members = members[find_run_starts(members)]
    group_ids = members >> 32
    nodes = unique_nodes[members & (1 << 32) - 1]
    block = table["block"][0].as_py()
    group_hashes = np.zeros(len(is_partial), np.int64)
    np.add.at(group_hashes, group_ids, splitmix64(nodes.view(np.uint64)).view(np.int64))
    group_hashes[is_partial] = block
    selected = np.flatnonzero(
        is_partial[group_ids] | (np.bincount(group_ids)[group_ids] > 1)
    )
    return (
        np.full(len(selected), block, np.int32),
        nodes[selected],
        group_hashes[group_ids[selected]],
    )


def _find_skewed_buckets(entries: DataFrame, bucket_limit: int) -> DataFrame:
    """Return the buckets that need multiple ``slices``, each with its ``smallest`` node.

    The slice count does not affect the final groups, so sizes are estimated from the lowest hashes.
    """
    sampling_factor = bucket_limit // _SAMPLES_PER_SLICE or 1
    sampled = entries.filter(F.col("node") <= 2**64 // sampling_factor - 2**63 - 1)
    num_slices = F.ceil(sampling_factor * F.count("*") / bucket_limit).alias("slices")
    buckets = sampled.groupBy("bucket").agg(num_slices, F.min("node").alias("smallest"))
    return buckets.filter("slices > 1")


def _screen_candidates(
    min_percent: int, skewed_buckets: DataFrame, entries: DataFrame
) -> DataFrame:
    """Screen each bucket for candidates, salting skewed buckets into slices.

    A skewed bucket's smallest node is replicated to every slice to keep the slices connected.
    """
    entries = lookup_join(entries, skewed_buckets, "bucket")
    all_slices = F.sequence(F.lit(0), F.col("slices") - 1)
    own_slice = F.array(hash_bucket(F.coalesce("slices", F.lit(1)), "node"))
    slice_id = F.explode(
        F.when(F.col("node") == F.col("smallest"), all_slices).otherwise(own_slice)
    )
    tiles = entries.withColumn("slice", slice_id).withColumns(
        {"tile": F.xxhash64("bucket", "slice"), "is_crowded": F.isnotnull("slices")}
    )
    tiles = tiles.drop("slice", "slices", "smallest")
    screen = partial(_emit_candidates, min_percent)
    return map_small_groups(tiles, ["tile"], screen, _CANDIDATE_SCHEMA)


def _emit_candidates(
    min_percent: int, forms: pa.Table, _: list[slice]
) -> Iterator[Columns]:
    nodes = forms["node"].to_numpy()
    # Per row, track the smallest close node (the leader), the smallest one for which this is the
    # first shared bucket, and the number of first-bucket pairs that no leader pair covers.
    leader, min_partner = nodes.copy(), nodes.copy()
    min_partner_row = np.zeros(len(nodes), np.int64)
    uncovered_counts = np.zeros(len(nodes), np.int64)
    for left, right, is_first_bucket in find_close_pairs(forms, min_percent):
        larger = np.where(nodes[left] > nodes[right], left, right)
        smaller = left + right - larger
        np.minimum.at(leader, larger, nodes[smaller])
        larger = larger[is_first_bucket]
        smaller = smaller[is_first_bucket]
        np.minimum.at(min_partner, larger, nodes[smaller])
        is_min_partner = min_partner[larger] == nodes[smaller]
        min_partner_row[larger[is_min_partner]] = smaller[is_min_partner]
        np.add.at(uncovered_counts, np.concatenate([larger, smaller]), 1)
    pair_rows = np.flatnonzero((leader == min_partner) & (leader < nodes))
    np.subtract.at(
        uncovered_counts, np.concatenate([pair_rows, min_partner_row[pair_rows]]), 1
    )
    bucket_rows = np.flatnonzero(
        (uncovered_counts > 0) | forms["is_crowded"].to_numpy()
    )
    rows = np.concatenate([pair_rows, bucket_rows])
    is_pair = np.arange(len(rows)) < len(pair_rows)
    other_nodes = pa.array(leader[rows], mask=~is_pair)
    buckets = pa.array(forms["bucket"].to_numpy()[rows], mask=is_pair)
    yield nodes[rows], forms["length"].to_numpy()[rows], other_nodes, buckets


def _find_length_compatible_pairs(
    forms: pa.Table, min_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs in the same tile whose length ratio is at least ``min_percent``."""
    tile_keys = np.unique(forms["tile"].to_numpy(), return_inverse=True)[1] << 32
    lengths = forms["length"].to_numpy().astype(np.int64)
    max_lengths = (
        np.minimum(100 * lengths // min_percent, 2**31) if min_percent else 2**31
    )
    order = np.argsort(tile_keys + lengths)
    stops = np.searchsorted(
        (tile_keys + lengths)[order], (tile_keys + max_lengths)[order], "right"
    )
    counts = (stops - np.arange(1, len(order) + 1)).clip(0)
    cumulative_counts = np.cumsum(counts)
    for rows in np.split(
        np.arange(len(order)),
        find_run_starts(cumulative_counts // _PAIRS_PER_BATCH)[1:],
    ):
        pair_indices = np.arange(
            cumulative_counts[rows[0]] - counts[rows[0]], cumulative_counts[rows[-1]]
        )
        partners = pair_indices + np.repeat(
            stops[rows] - cumulative_counts[rows], counts[rows]
        )
        yield np.repeat(order[rows], counts[rows]), order[partners]


def _unpack_fingerprints(packed: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(packed)[0].view(np.uint32).reshape(len(packed), -1)
