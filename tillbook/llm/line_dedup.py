"""Remove exact and near-duplicate lines across a corpus.

Each line is identified by a 64-bit hash of its normalized form, so exact duplicates share a node.
``line_buckets`` finds candidate nodes, and only their normalized text is materialized.
``similar_lines`` clusters them, and the first line of each connected component is kept.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import simhash
from tillbook.llm.components import map_to_components
from tillbook.llm.frames import (
    briefly_checkpointed,
    checkpoint_to_parquet,
    hash_bucket,
    select_unique_texts,
    keeping_only_result,
    evaluate_once,
    named,
    deduplicate_by_id,
    temp_column_name,
    with_struct_fields,
    writing_digests,
    written,
)
from tillbook.llm.line_buckets import (
    SIGNATURE_SCHEMA,
    generate_candidates,
    compute_signatures,
    find_bucket_collisions,
)
from tillbook.llm.similar_lines import (
    DEFAULT_BLOCKS,
    plan_search,
    cluster_similar_lines,
)
from tillbook.llm.tasks import Columns, iter_chunk_slices, map_batches, map_texts
from tillbook.llm.texts import list_parent_indices
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.sources.scratch import new_scratch_path, scratch_scope

# Normalization uses about twenty bytes per character, and a batch should fit in the CPU cache.
_BYTES_PER_BATCH = 1 << 19
# Maximum number of 64-bit words in the Bloom filter, so it can be broadcast for any corpus size.
_SIEVE_WORDS = 1 << 19


@writing_digests()
@keeping_only_result
def duplicate_lines(
    docs: DataFrame,
    min_percent: int = 80,
    blocks: int = DEFAULT_BLOCKS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_limit: int = 512,
) -> DataFrame:
    """Return every line except the first in its duplicate cluster, ordered by ID and then position.

    Text is split on line feeds. Lines are normalized before comparison: lowercased, with
    punctuation removed and whitespace collapsed. Two lines match if their edit similarity is at
    least ``min_percent``; a cluster is a connected component of matches.
    Returns the ID, zero-based ``line_no``, and the ``kept_id`` and ``kept_line_no`` of the first line.

    Lines of any length are compared if their SimHashes are close and agree on one of ``blocks``
    blocks. False negatives are possible, especially for pairs near the threshold whose edits are
    spread over all words; doubling ``blocks`` squares the probability that no block matches. There
    are no false positives.

    Skewed buckets are compared in slices of ``bucket_limit`` forms, without losing any matches.
    Lines with no letters or digits, and lines in rows with a null ID, are never duplicates. If rows
    share an ID, the greatest text is used.
    """
    # Normalization drops invalid UTF-8 anyway, so there is no need to validate the text first.
    raw_text = F.coalesce(named(text_column).cast("string"), F.lit("")).alias("raw")
    texts = select_unique_texts(docs, id_column, text_column, raw_text).selectExpr(
        "id", "raw as text"
    )
    spark = docs.sparkSession
    lines_path = new_scratch_path(spark, "lines")
    candidates_path = new_scratch_path(spark, "leads")
    with scratch_scope(spark):
        schema = f"id bigint, line_no int, {SIGNATURE_SCHEMA}"
        lines = map_texts(
            texts, partial(_extract_line_signatures, blocks), schema, _BYTES_PER_BATCH
        )
        with briefly_checkpointed(lines) as signatures:
            config = plan_search(signatures, min_percent, blocks, bucket_limit)
            collisions = find_bucket_collisions(signatures, config)
            lines = checkpoint_to_parquet(signatures.select("id", "line_no", "node"))
        candidates = written(generate_candidates(collisions, config), candidates_path)
        lines = written(
            _filter_candidate_lines(lines, collisions.filter("repeats"), candidates),
            lines_path,
        )
    forms = checkpoint_to_parquet(
        _load_normalized_lines(lines.filter("is_named"), texts, blocks)
    )
    clusters = cluster_similar_lines(candidates, forms, config)

    clustered_lines = checkpoint_to_parquet(
        map_to_components(lines.select("id", "line_no", "node"), "node", clusters)
    )
    first_lines = (
        _get_first_occurrences(clustered_lines, "node")
        .filter("copies > 1")
        .select("node", "first.*")
    )
    first_lines = first_lines.toDF("node", "kept_id", "kept_line_no")
    duplicates = lookup_join(clustered_lines, first_lines, "node", "inner").filter(
        "id > kept_id or line_no > kept_line_no"
    )
    return duplicates.select(
        F.col("id").alias(id_column), "line_no", "kept_id", "kept_line_no"
    )


def remove_duplicate_lines(
    docs: DataFrame,
    min_percent: int = 80,
    blocks: int = DEFAULT_BLOCKS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove ``duplicate_lines`` from documents, adding the original ``n_lines`` and ``n_removed``.

    Remaining lines are unchanged. A text with all its lines removed becomes empty; a null text
    stays null and has zero lines. Rows are deduplicated by ID, keeping the greatest text, and rows
    with a null ID pass through unchanged. Texts and lines are never truncated. Existing columns
    with the output names are overwritten and others are preserved. Empty input gives empty output.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    texts = docs.select(
        named(id_column).alias("doc_id"), named(text_column).alias("text")
    )
    join_key = temp_column_name()
    removed_column = temp_column_name()
    duplicates = duplicate_lines(texts, min_percent, blocks).groupBy(
        F.col("doc_id").alias(join_key)
    )
    duplicates = duplicates.agg(F.collect_list("line_no").alias(removed_column))

    def build_result(lines: Column) -> Column:
        kept_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_column
        )
        deduplicated_text = F.array_join(
            F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )
        return F.struct(
            F.coalesce(deduplicated_text, named(text_column)).alias(text_column),
            F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(F.array_size(removed_column), F.lit(0)).alias("n_removed"),
        )

    joined = docs.join(duplicates, named(id_column) == F.col(join_key), "left")
    return with_struct_fields(
        joined, evaluate_once(F.split(named(text_column), "\n"), build_result)
    ).drop(join_key, removed_column)


def _extract_line_signatures(blocks: int, ids: pa.Array, texts: pa.Array) -> Columns:
    lines = pc.split_pattern(texts, "\n")
    forms = simhash.normalize_lines(lines.flatten())
    non_empty_indices = np.flatnonzero(pc.binary_length(forms).to_numpy())
    doc_indices = list_parent_indices(lines)[non_empty_indices]
    line_nos = non_empty_indices - lines.offsets.to_numpy()[doc_indices]
    return (
        ids.take(doc_indices),
        line_nos,
        *compute_signatures(forms.take(non_empty_indices), blocks),
    )


def _filter_candidate_lines(
    lines: DataFrame, repeated: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Keep lines whose node is repeated or appears in ``candidates``; all others are singletons.

    ``is_named`` flags nodes that appear in a candidate, and ``is_listed`` those with a bucket.
    """
    endpoints = candidates.select(
        F.explode(F.array("node", "other")).alias("node"), "bucket"
    )
    endpoints = endpoints.filter("node is not null").withColumn("is_named", F.lit(True))
    grouped = union_by_name(repeated.select("node"), endpoints).groupBy("node")
    nodes = grouped.agg(
        (F.count("is_named") > 0).alias("is_named"),
        (F.count("bucket") > 0).alias("is_listed"),
    )
    return lookup_join(lines, nodes, "node", "inner")


def _get_first_occurrences(lines: DataFrame, *keys: str) -> DataFrame:
    first = F.min(F.struct("id", "line_no")).alias("first")
    return lines.groupBy(*keys).agg(first, F.count("*").alias("copies"))


def _load_normalized_lines(
    lines: DataFrame, texts: DataFrame, blocks: int
) -> DataFrame:
    """Load each node's normalized text from its first line, with a fingerprint if ``is_listed``."""
    first_lines = checkpoint_to_parquet(
        _get_first_occurrences(lines, "node", "is_listed").select(
            "first.*", "is_listed"
        )
    )
    line_texts = _join_line_text(first_lines, texts).select("line", "is_listed")
    return map_batches(
        line_texts,
        partial(_normalize_and_fingerprint, blocks),
        f"form string, {SIGNATURE_SCHEMA}",
    )


def _join_line_text(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``line`` text for each ``id`` and ``line_no``.

    A Bloom filter with one bit set per position drops most other lines before the join's shuffle.
    With tens of millions of positions it saturates and passes more false positives, which does not
    affect the result.
    """
    word_index = hash_bucket(_SIEVE_WORDS, "id").alias("word")
    bit_index = hash_bucket(64, "id", "line_no").cast("int")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    ).alias("bits")
    texts = texts.select("*", word_index).join(
        F.broadcast(positions.groupBy(word_index).agg(bitmask)), "word"
    )
    lines = texts.select(
        "id", "bits", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return (
        lines.filter(F.getbit("bits", bit_index) == 1)
        .drop("bits")
        .join(positions, ["id", "line_no"])
    )


def _normalize_and_fingerprint(blocks: int, batch: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in iter_chunk_slices(batch["line"], _BYTES_PER_BATCH):
        forms = simhash.normalize_lines(batch["line"][chunk])
        yield forms, *compute_signatures(
            forms, blocks, np.flatnonzero(batch["is_listed"][chunk])
        )
