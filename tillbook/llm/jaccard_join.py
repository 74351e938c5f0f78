"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Prune sets with too many private tokens (found in no other document) to reach the threshold, and
   deduplicate identical sets.
2. Partition the rest into groups of similar documents. Each group has a *core* that is known to be
   connected, and may have non-core members that are similar but fall below the threshold.
3. Build a matrix that stores the union of each group's tokens.
4. Query the matrix with each document. Its overlap with a group's union is an upper bound on its
   overlap with any member.
5. Probe only the groups whose bound reaches the threshold, comparing against each member.

Thousands of near-duplicates thus collapse into one matrix column and are never compared pairwise.
"""

from collections.abc import Callable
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
from tillbook.llm.frames import (
    checkpoint_to_parquet,
    hash_bucket,
    select_unique_texts,
    keeping_only_result,
    integer_divide,
)
from tillbook.llm.shingles import compute_set_sizes, with_token_sets
from tillbook.llm.tasks import Columns, column, map_groups
from tillbook.llm.texts import list_parent_indices
from tillbook.operators.frames import lookup_join

_SETS_PER_BLOCK = 256
_TOKENS_PER_BATCH = 4096
# Tokens in at most this many groups are cheap enough to look up just to tighten the bound.
_CHEAP_SPREAD = 4


@keeping_only_result
def near_duplicate_groups(
    docs: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = 1 << 18,
) -> DataFrame:
    """Cluster documents that are linked by a Jaccard similarity of at least ``min_percent``.

    Each document is represented by the 64-bit hashes of its distinct ``shingle_words``-word
    shingles, with ASCII letters lowercased. A shorter text forms a single shingle. Returns one row
    per id with ``n_shingles`` and ``component_id``, the smallest id in its connected component.
    The join is exact and the threshold is inclusive. Each task compares two blocks of about
    ``block_tokens`` tokens.

    Null or blank texts have no shingles and no links. Rows with a null id are dropped, and
    duplicate ids keep the greatest text. Other columns are ignored, and empty input produces an
    empty result. Texts are never truncated.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    texts = select_unique_texts(docs, id_column, text_column)
    sizes = checkpoint_to_parquet(compute_set_sizes(texts, shingle_words))
    candidates = sizes.filter(
        f"size > 0 and 100 * (size - private) >= {min_percent} * size"
    )
    # Both sides grow with the corpus, so use a sort-merge join, which can spill to disk.
    candidates = texts.join(candidates.hint("merge"), "id")
    sets = checkpoint_to_parquet(with_token_sets(candidates, shingle_words))
    probe_groups = partial(_probe_groups, sets, block_tokens)

    members = checkpoint_to_parquet(_assign_groups(sets, min_percent, probe_groups))
    requests = _build_probe_requests(
        members, _find_candidate_groups(sets, members, min_percent)
    )
    edges = probe_groups(
        requests, members, partial(_link_cores, min_percent), "a bigint, b bigint"
    )
    members = map_to_components(
        members.select("digest", "core"), "core", connected_components(edges)
    )

    assignments = lookup_join(sets.select("id", "digest"), members, "digest")
    return sizes.join(assignments, "id", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("core", "id").alias("component_id"),
    )


def _min_overlap(min_percent: int) -> Column:
    """Return ceil(2tn / (1 + t)), the minimum overlap for Jaccard t between sets sized n <= m."""
    return integer_divide(
        F.col("size") * 2 * min_percent + 99 + min_percent, 100 + min_percent
    )


def _assign_groups(
    sets: DataFrame, min_percent: int, probe_groups: Callable
) -> DataFrame:
    """Assign each distinct set a ``core``, a ``group`` and an ``is_query`` flag.

    Sets linked to a leader form its core. An unlinked set that would still query the matrix joins
    the group of a similar leader as a non-core member.
    """
    is_query = F.col("size") - F.max("private") >= _min_overlap(min_percent)
    distinct = sets.groupBy("digest", "size", "bands")
    distinct = checkpoint_to_parquet(
        distinct.agg(F.min("id").alias("id"), is_query.alias("is_query"))
    )
    compare = partial(_match_leader, min_percent)
    schema = "id bigint, leader bigint, linked boolean"
    leader_matches = checkpoint_to_parquet(
        probe_groups(*_likely_leaders(distinct), compare, schema)
    )
    cores = connected_components(leader_matches.filter("linked").drop("linked"))

    endpoints = leader_matches.selectExpr(
        "stack(2, id, leader, leader, null) as (id, host)", "linked"
    )
    fallback_leaders = endpoints.groupBy("id").agg(
        F.when(~F.bool_or("linked"), F.min("host")).alias("host")
    )
    assigned = distinct.join(fallback_leaders, "id", "left")
    is_non_core = F.col("is_query") & F.isnotnull("host")
    assigned = assigned.withColumn(
        "group", F.when(is_non_core, F.col("host")).otherwise(F.col("id"))
    )
    core = F.when(is_non_core, F.col("id")).otherwise(F.col("group"))
    return (
        map_to_components(assigned, "group", cores)
        .withColumn("core", core)
        .drop("bands", "host")
    )


def _likely_leaders(distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each set's probe requests for its band leaders, and the leaders as singleton groups.

    Leaders are sampled by hash, so a large near-duplicate cluster is likely to supply its own.
    """
    banded = distinct.select("id", "size", "is_query", F.explode("bands").alias("band"))
    # Prefer sets with few private tokens, since they are closer to the center of their cluster.
    sort_key = (
        F.shiftrightunsigned(F.xxhash64("id"), 2)
        - F.col("is_query").cast("bigint") * 2**62
    )
    leader = F.min_by("id", sort_key).alias("group")
    leaders = (
        banded.groupBy("band")
        .agg(leader, F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    assigned = lookup_join(banded, leaders, "band", "inner")
    assigned = checkpoint_to_parquet(
        assigned.select("id", "size", "group").distinct()
    ).withColumn("core", F.col("id"))
    return assigned.filter("id != group"), assigned.filter("id = group")


def _find_candidate_groups(
    sets: DataFrame, members: DataFrame, min_percent: int
) -> DataFrame:
    """Pair each ``group`` with every ``other`` group that may contain a match for its queries.

    Only matches at least as large as the query need to be found, and each matrix cell stores the
    size range of the members that contain its token. A query looks up its rarest tokens and counts
    the rest as hits (prefix filtering), so a common passage is looked up only by documents that
    contain little else. Queries in the same group share one lookup per token.
    """
    postings = sets.select("id", "tokens").join(members.hint("merge"), "id")
    postings = postings.select(
        "id", "size", "group", "is_query", F.explode("tokens").alias("token")
    )
    matrix = postings.groupBy("token", F.col("group").alias("other"))
    matrix = checkpoint_to_parquet(
        matrix.agg(F.min("size").alias("least"), F.max("size").alias("most"))
    )
    token_frequencies = (
        matrix.groupBy("token").agg(F.count("*").alias("spread")).filter("spread > 1")
    )

    queries = lookup_join(
        postings.filter("is_query"), token_frequencies, "token", "inner"
    )
    queries = queries.groupBy("id", "size", "group").agg(
        F.sort_array(F.collect_list(F.struct("spread", "token")))["token"].alias(
            "shared"
        ),
        F.count_if(F.col("spread") <= _CHEAP_SPREAD).alias("cheap"),
    )
    max_misses = F.size("shared") - _min_overlap(min_percent)
    prefix_length = F.greatest(max_misses + 1, "cheap").cast("int")
    probes = queries.filter(max_misses >= 0).withColumn(
        "required", prefix_length - max_misses
    )
    probes = probes.withColumn("token", F.explode(F.slice("shared", 1, prefix_length)))
    probes = probes.groupBy("group", "token").agg(
        F.min("required").alias("required"),
        F.min("size").alias("low"),
        F.max("size").alias("high"),
    )

    candidate_filter = (
        f"other != group and most >= low and {min_percent} * least <= 100 * high"
    )
    hits = (
        checkpoint_to_parquet(probes)
        .join(matrix, "token")
        .filter(candidate_filter)
        .groupBy("group", "other")
    )
    return hits.agg((F.count("*") >= F.min("required")).alias("enough")).filter(
        "enough"
    )


def _build_probe_requests(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the sets that probe each ``group``: its non-core members and smaller paired groups."""
    counts = members.groupBy("group").count()
    pairs = lookup_join(
        lookup_join(pairs, counts, "group"),
        counts.toDF("other", "other_count"),
        "other",
    )
    sides = F.struct("count", "group"), F.expr(
        "struct(other_count as count, other as group)"
    )
    pairs = pairs.select(
        F.least(*sides)["group"], F.greatest(*sides)["group"]
    ).distinct()
    cross_group_requests = lookup_join(
        members, pairs.toDF("group", "visited"), "group", "inner"
    )
    cross_group_requests = cross_group_requests.withColumn(
        "group", F.col("visited")
    ).drop("visited")
    return checkpoint_to_parquet(
        cross_group_requests.union(members.filter("core != group")).drop("digest")
    )


def _probe_groups(
    sets: DataFrame,
    block_tokens: int,
    requests: DataFrame,
    members: DataFrame,
    compare: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Hash each group's requests and members into blocks and ``compare`` every request block with
    every member block."""
    columns = ("id", "size", "group", "core")
    combined = requests.select(*columns, F.lit(True).alias("asks"))
    combined = combined.union(members.select(*columns, F.lit(False)))
    is_request = F.col("asks")
    weight = F.greatest("size", F.lit(block_tokens // _SETS_PER_BLOCK))

    def count_blocks(side_filter: Column) -> Column:
        return F.least(
            F.ceil(F.sum(F.when(side_filter, weight)) / block_tokens),
            F.count_if(side_filter),
        )

    def assign_blocks(side_filter: Column, count_column: str) -> Column:
        all_blocks = F.sequence(F.lit(0), F.col(count_column) - 1)
        return F.explode(
            F.when(
                side_filter, F.array(hash_bucket(F.col(count_column), "id"))
            ).otherwise(all_blocks)
        )

    block_counts = combined.groupBy("group").agg(
        count_blocks(is_request).alias("rows"),
        count_blocks(~is_request).alias("columns"),
    )
    tiles = lookup_join(combined, block_counts.filter("rows > 0"), "group", "inner")
    tiles = lookup_join(tiles, sets.select("id", "tokens"), "id", "inner")
    tiles = tiles.withColumn("row", assign_blocks(is_request, "rows")).withColumn(
        "col", assign_blocks(~is_request, "columns")
    )
    tiles = tiles.select("core", "asks", "tokens", "group", "row", "col")
    return map_groups(tiles, ["group", "row", "col"], compare, schema)


def _match_leader(min_percent: int, tile: pa.Table) -> Columns:
    """Return the sets similar to the tile's single leader and whether each meets the threshold."""
    is_request = tile["asks"].to_numpy()
    cores = tile["core"].to_numpy()
    overlaps, unions = (
        sizes.ravel() for sizes in _compute_overlaps(column(tile, "tokens"), is_request)
    )
    is_similar = 100**2 * overlaps >= min_percent**2 * unions
    is_linked = 100 * overlaps >= min_percent * unions
    return (
        cores[is_request][is_similar],
        cores[~is_request].repeat(is_similar.sum()),
        is_linked[is_similar],
    )


def _link_cores(min_percent: int, tile: pa.Table) -> Columns:
    """Return the edges of a spanning forest over the cores whose sets are linked in the tile."""
    is_request = tile["asks"].to_numpy()
    cores, core_indices = np.unique(tile["core"].to_numpy(), return_inverse=True)
    overlaps, unions = _compute_overlaps(column(tile, "tokens"), is_request)
    rows, columns = np.nonzero(100 * overlaps >= min_percent * unions)
    labels = np.arange(len(cores))
    merge_labels(
        labels, core_indices[is_request][rows], core_indices[~is_request][columns]
    )
    is_non_root = cores != cores[labels]
    return cores[is_non_root], cores[labels][is_non_root]


def _compute_overlaps(
    sets: pa.ListArray, is_request: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every (request set, member set) pair."""
    encoded = sets.flatten().dictionary_encode()
    set_indices = list_parent_indices(sets)
    tokens = encoded.indices.to_numpy()
    present_by_side = np.zeros((2, len(encoded.dictionary)), bool)
    present_by_side[is_request[set_indices].astype(int), tokens] = True
    on_both_sides = present_by_side.all(axis=0)
    shared_mask = on_both_sides[tokens]
    batch_ids, offsets = np.divmod(
        (np.cumsum(on_both_sides) - 1)[tokens[shared_mask]], _TOKENS_PER_BATCH
    )
    set_indices = set_indices[shared_mask]

    overlaps = np.zeros((is_request.sum(), (~is_request).sum()), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((len(sets), offsets[in_batch].max() + 1), np.float32)
        incidence[set_indices[in_batch], offsets[in_batch]] = 1
        overlaps += (incidence[is_request] @ incidence[~is_request].T).astype(np.int64)
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    return overlaps, sizes[is_request, None] + sizes[~is_request] - overlaps
