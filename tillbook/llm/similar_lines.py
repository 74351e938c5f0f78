"""Cluster normalized lines that share a bucket and are within a small edit distance.

Each line is first verified against its leaders, which connects a cluster of any size in linear
time. Only lines that remain in different components are compared with the rest of their buckets.
These comparisons are split into tiles, and each pair is checked only in its first shared bucket.
A line's text is shuffled to a tile only if its fingerprint is close to another in that tile.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import (
    connected_components,
    merge_labels,
    map_to_components,
)
from tillbook.llm.edit_distance import are_similar
from tillbook.llm.frames import checkpoint_to_parquet, hash_bucket, apply_in_passes
from tillbook.llm.line_buckets import (
    SearchConfig,
    find_close_pairs,
    estimate_signature_bytes,
)
from tillbook.llm.tasks import Columns, map_batches, map_small_groups
from tillbook.operators.frames import lookup_join

DEFAULT_BLOCKS = 32

_ENTRIES_PER_TABLE = 1 << 17
_PAIR_BATCH_SIZE = 1 << 16
# Verification is faster on large batches of pairs, so many tiles are processed together.
_TILE_BATCH_BYTES = 12 << 20
# A pass and the stored fingerprints share a per-character byte budget, roughly the size of the
# compressed corpus. Small corpora and those with short lines get more, to limit the pass count.
_ROOM_PER_LETTER = 0.65
_ROOM_PER_BLOCK = 3
_LEAST_ROOM = 32 << 20
_PAIR_SCHEMA = "node bigint, other bigint"
_TILE_ASSIGNMENT_SCHEMA = "tile bigint, bucket bigint, own bigint, other bigint, group bigint, node bigint, length int"


def plan_search(
    lines: DataFrame, min_percent: int, blocks: int, bucket_limit: int
) -> SearchConfig:
    """Size the search's tables and passes for the input. The sizing does not affect results."""
    num_lines, num_chars = lines.agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
    ).first()
    spare_bytes = int(_ROOM_PER_LETTER * num_chars) - estimate_signature_bytes(
        num_lines, blocks
    )
    pass_budget = max(spare_bytes, _ROOM_PER_BLOCK * blocks * num_lines, _LEAST_ROOM)
    return SearchConfig(
        min_percent,
        blocks,
        bucket_limit,
        num_lines // _ENTRIES_PER_TABLE + 1,
        pass_budget,
    )


def cluster_similar_lines(
    candidates: DataFrame, forms: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the ``connected_components`` of similar lines in the ``generate_candidates`` output.

    ``forms`` must have the normalized text (``form``) of every candidate. A ``fingerprint`` is
    required only for candidates that are listed with a bucket.
    """

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        # Batch pairs of similar length together so that they share edit distance steps.
        pairs = _join_pair_texts(pairs, forms).sortWithinPartitions(
            F.octet_length("node_form")
        )
        return map_batches(
            pairs, partial(_filter_similar_pairs, min_percent), _PAIR_SCHEMA
        )

    def compare_tiles(assignments: DataFrame) -> DataFrame:
        tiles = lookup_join(assignments, fingerprinted.drop("length"), "node", "inner")
        find_edges = partial(_find_edges_in_tiles, min_percent)
        return map_small_groups(
            tiles, ["tile"], find_edges, _PAIR_SCHEMA, gather_bytes=_TILE_BATCH_BYTES
        )

    def count_passes(df: DataFrame) -> int:
        num_rows, num_chars = df.agg(F.count("*"), F.sum("length")).first()
        return config.passes(num_rows, num_chars or 0)

    min_percent = config.min_percent
    leader_pairs = candidates.filter("other is not null")
    edges = apply_in_passes(
        leader_pairs.select("node", "other"),
        "node",
        count_passes(leader_pairs),
        verify_pairs,
    )
    components = connected_components(edges)
    bucket_entries = candidates.filter("bucket is not null").select("bucket", "node")
    fingerprinted = forms.filter("fingerprint is not null")
    assignments = _assign_tiles(
        components, bucket_entries, fingerprinted.drop("form"), config
    )
    new_edges = apply_in_passes(
        assignments, "tile", count_passes(assignments), compare_tiles
    )
    return (
        components if new_edges.isEmpty() else _merge_components(components, new_edges)
    )


def _assign_tiles(
    components: DataFrame,
    bucket_entries: DataFrame,
    prints: DataFrame,
    config: SearchConfig,
) -> DataFrame:
    """Assign each ``node`` to every ``tile`` where it has a candidate from another component.

    Each bucket is split into slices, and a tile is a pair of slices. Slices of the bucket's largest
    component do not need to be compared with each other.
    """

    def count_slices(num_rows: Column) -> Column:
        return F.ceil(num_rows / config.bucket_limit)

    def prefilter_tiles(tiles: DataFrame) -> DataFrame:
        return map_small_groups(
            tiles,
            ["tile"],
            partial(_filter_rows_with_candidates, config.min_percent),
            _TILE_ASSIGNMENT_SCHEMA,
        )

    labeled = map_to_components(
        bucket_entries.withColumn("group", F.col("node")), "group", components
    )
    labeled = checkpoint_to_parquet(labeled)
    buckets = labeled.groupBy("bucket", "group").count().groupBy("bucket")
    buckets = buckets.agg(
        F.max_by("group", "count").alias("largest"),
        F.max("count").alias("n_settled"),
        (F.sum("count") - F.max("count")).alias("n_roaming"),
    )
    buckets = checkpoint_to_parquet(buckets.filter("n_roaming > 0"))
    largest_slices = count_slices(F.col("n_settled"))
    other_slices = count_slices(F.col("n_roaming"))
    num_assignments = F.sum(
        F.col("n_settled") * other_slices
        + F.col("n_roaming") * (other_slices + largest_slices)
    )
    is_in_largest = F.col("group") == F.col("largest")
    slice_index = F.when(
        is_in_largest, other_slices + hash_bucket(largest_slices, "node")
    )
    sliced = lookup_join(
        lookup_join(labeled, buckets, "bucket", "inner"), prints, "node"
    ).withColumns(
        {
            "own": slice_index.otherwise(hash_bucket(other_slices, "node")),
            "partners": F.when(is_in_largest, other_slices).otherwise(
                other_slices + largest_slices
            ),
        }
    )
    tiles = sliced.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    tile_id = F.xxhash64(
        "bucket", F.least("own", "other"), F.greatest("own", "other")
    ).alias("tile")
    tiles = tiles.select(tile_id, "bucket", "own", "other", "group", *prints.columns)
    return apply_in_passes(
        tiles,
        "tile",
        config.passes(buckets.agg(num_assignments).first()[0] or 0),
        prefilter_tiles,
    )


def _filter_rows_with_candidates(
    min_percent: int, prints: pa.Table, _: list[slice]
) -> Iterator[Columns]:
    has_candidate = np.zeros(len(prints), bool)
    for left, right, is_candidate in find_close_pairs(
        prints, min_percent, prints["group"].to_numpy()
    ):
        has_candidate[left[is_candidate]] = has_candidate[right[is_candidate]] = True
    yield [
        values.to_numpy()[has_candidate]
        for values in prints.drop_columns("fingerprint").columns
    ]


def _find_edges_in_tiles(
    min_percent: int, forms: pa.Table, _: list[slice]
) -> Iterator[Columns]:
    """Yield edges between similar lines in different components.

    The first rounds verify only one candidate per pair of components. Once two components are
    merged, their remaining candidates are skipped.
    """
    nodes = forms["node"].to_numpy()
    texts = forms["form"].to_numpy()
    _, first_indices, inverse = np.unique(
        forms["group"].to_numpy(), return_index=True, return_inverse=True
    )
    labels = first_indices[inverse]
    for pairs in _generate_candidate_pairs(forms, min_percent, labels):
        for is_last_round in (False, False, True):
            pair_labels = np.sort(labels[pairs], axis=0)
            to_verify = np.flatnonzero(pair_labels[0] != pair_labels[1])
            if not is_last_round:
                to_verify = to_verify[
                    np.unique(
                        (pair_labels[0] << 32 | pair_labels[1])[to_verify],
                        return_index=True,
                    )[1]
                ]
            (left, right), pairs = pairs[:, to_verify], np.delete(
                pairs, to_verify, axis=1
            )
            is_similar = are_similar(list(zip(texts[left], texts[right])), min_percent)
            merge_labels(labels, left[is_similar], right[is_similar])
            yield nodes[left[is_similar]], nodes[right[is_similar]]


def _generate_candidate_pairs(
    forms: pa.Table, min_percent: int, labels: np.ndarray
) -> Iterator[np.ndarray]:
    batch, num_pairs = [], 0
    for left, right, is_candidate in find_close_pairs(forms, min_percent, labels):
        batch.append([left[is_candidate], right[is_candidate]])
        num_pairs += is_candidate.sum()
        if num_pairs >= _PAIR_BATCH_SIZE:
            yield np.concatenate(batch, axis=1)
            batch, num_pairs = [], 0
    if num_pairs:
        yield np.concatenate(batch, axis=1)


def _join_pair_texts(pairs: DataFrame, forms: DataFrame) -> DataFrame:
    """Join the normalized text onto both sides of each pair.

    The leader side is joined first, so that a large cluster ends up spread across many tasks.
    """
    for join_key in ("other", "node"):
        pairs = lookup_join(
            pairs,
            forms.select("node", "form").toDF(join_key, f"{join_key}_form"),
            join_key,
            "inner",
        )
    return pairs


def _filter_similar_pairs(min_percent: int, pairs: pa.RecordBatch) -> Iterator[Columns]:
    text_pairs = zip(pairs["node_form"].to_pylist(), pairs["other_form"].to_pylist())
    is_similar = are_similar(list(text_pairs), min_percent)
    yield pairs["node"].filter(is_similar), pairs["other"].filter(is_similar)


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the components with new edges, recomputing only the few that those edges touch."""
    for endpoint in edges.columns:
        edges = map_to_components(edges, endpoint, components)
    merged = connected_components(edges)
    return checkpoint_to_parquet(
        map_to_components(components, "component", merged).union(merged)
    )
