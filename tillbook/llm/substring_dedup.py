"""Exact substring deduplication: remove long word spans that also occur in an earlier document.

Reference passages are partitioned into shards, and a suffix automaton is built for each shard. The
automaton is broadcast to blocks of later documents, which are streamed through it; their matching
statistics give the spans to remove.

Matching every document against every shard would be quadratic, so text is routed by hash. Each
window of words is keyed by its anchor (minimizer), the minimum hash of its word n-grams. Equal
windows have equal anchors, so a window is only matched against the shard of the first document with
that anchor. Unmatched windows can still equal each other, so they are retried with the hash of the
whole window as the anchor. Hashes are used only for routing: every match is made by an automaton on
the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    checkpoint_to_parquet,
    hash_bucket,
    select_unique_texts,
    keeping_only_result,
    named,
    deduplicate_by_id,
    integer_divide,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from tillbook.llm.suffix_automaton import FrozenAutomaton, SuffixAutomaton
from tillbook.llm.tasks import Columns, iter_chunk_slices, map_batches, map_values
from tillbook.llm.texts import to_list_array, list_parent_indices
from tillbook.llm.words import TokenizedTexts
from tillbook.operators.frames import lookup_join, union_by_name

# An automaton has at most two states and three transitions per word: 52 bytes, plus the vocabulary.
_BROADCAST_BYTES, _BYTES_PER_WORD = 16 << 20, 52
# Each block processes this many shards' worth of words to amortize loading its automaton.
_SHARDS_PER_BLOCK = 8

# A piece is a contiguous span of a document's text that starts at word ``offset``.
_PIECE_SCHEMA = "id bigint, offset int"
_AUTOMATON_SCHEMA = ", ".join(f"{name} array<int>" for name in FrozenAutomaton._fields)


@keeping_only_result
def repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_words: int = 16_384,
) -> DataFrame:
    """Find spans in which every window of ``min_words`` words occurs in an earlier document.

    Returns the id, the zero-based word offsets ``start`` and ``stop`` (exclusive), and the earlier
    document's ``source_id``. Spans may overlap. Words are split on ASCII whitespace and compared
    exactly. Earlier means a smaller id, so repeats within one document are ignored. The result does
    not depend on ``shard_words``.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    pieces = select_unique_texts(docs, id_column, text_column, F.lit(0).alias("offset"))
    matched_dfs, gram_words = [], (min_words + 1) // 2
    while not matched_dfs or not pieces.isEmpty():
        passages = _route_candidate_passages(pieces, min_words, gram_words, shard_words)
        match_results = checkpoint_to_parquet(
            _match_against_sources(passages, min_words, shard_words)
        )
        matched_dfs.append(match_results.filter(F.isnull("text")))
        pieces = match_results.filter(F.isnotnull("text"))
        gram_words = min_words
    return union_by_name(*matched_dfs).select(
        F.col("id").alias(id_column),
        F.col("offset").alias("start"),
        (F.col("offset") + F.col("n_words")).alias("stop"),
        F.col("source").alias("source_id"),
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_words: int = 16_384,
) -> DataFrame:
    """Remove each document's ``repeated_spans``, as computed on the original input.

    Adds ``n_words`` (before removal), ``n_removed`` and the maximal removed ``spans``. Existing
    columns with these names are replaced, and other columns are preserved. Each word is removed
    together with its trailing whitespace; the remaining text is unchanged. A null text stays null
    and counts as zero words. Texts of any length are processed in full.

    Among identical texts, the one with the smallest id is kept. Rows that share an id are
    deduplicated to the one with the greatest text, and rows with a null id pass through unchanged.
    Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    texts = docs.select(
        named(id_column).alias("doc_id"), named(text_column).alias("text")
    )
    join_key = temp_column_name()
    spans_column = temp_column_name()
    cleaned_column = temp_column_name()
    spans_df = repeated_spans(texts, min_words, shard_words=shard_words)
    spans_df = spans_df.groupBy(F.col("doc_id").alias(join_key))
    spans_df = spans_df.agg(
        F.collect_list(F.struct("start", "stop")).alias(spans_column)
    )
    # The spans grow with the corpus, so always use a sort-merge join rather than a broadcast.
    joined_df = docs.join(
        spans_df.hint("merge"), named(id_column) == F.col(join_key), "left"
    )
    schema = (
        f"{cleaned_column} string, n_words bigint, n_removed bigint, "
        "spans array<struct<start bigint, stop bigint>>"
    )
    cleaned_df = map_values(
        joined_df,
        sanitize_text(text_column),
        _remove_spans,
        schema,
        beside=[F.col(spans_column)],
    )
    text = F.coalesce(cleaned_column, named(text_column)).alias(text_column)
    return with_struct_fields(cleaned_df, F.struct(text)).drop(
        join_key, spans_column, cleaned_column
    )


def _route_candidate_passages(
    pieces: DataFrame, min_words: int, gram_words: int, shard_words: int
) -> DataFrame:
    """Return passages whose anchors occur in multiple documents, with the earliest as ``source``.

    ``part`` is the anchor's approximate position in the source, which spreads a long source
    document across many shards.
    """
    pieces = pieces.select("id", "offset", "text")
    schema = f"{_PIECE_SCHEMA}, start int, stop int, anchor bigint"
    anchors = checkpoint_to_parquet(
        map_batches(pieces, partial(_compute_anchors, min_words, gram_words), schema)
    )
    source_position = F.min_by(F.col("offset") + F.col("start"), "id")
    shared_anchors = anchors.groupBy("anchor").agg(
        F.min("id").alias("source"),
        integer_divide(source_position, max(shard_words // 4, 1)).alias("part"),
        F.max("id").alias("last"),
    )
    shared_anchors = checkpoint_to_parquet(
        shared_anchors.filter("source < last").drop("last")
    )
    routes = lookup_join(anchors, shared_anchors, "anchor", "inner").groupBy(
        "id", "offset"
    )
    routes = routes.agg(
        F.collect_list(F.struct("start", "stop", "source", "part")).alias("routes")
    )
    schema = f"{_PIECE_SCHEMA}, n_words int, source bigint, part bigint, text string"
    routed_pieces = pieces.join(routes, ["id", "offset"])
    return checkpoint_to_parquet(
        map_batches(
            routed_pieces, partial(_merge_windows_into_passages, min_words), schema
        )
    )


def _match_against_sources(
    passages: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Split later documents' passages into spans that match their source and spans that do not.

    Only unmatched spans have a non-null ``text``. The automata are broadcast if their total size is
    small. Otherwise each is replicated only to the blocks of its own shard, of which a heavily
    duplicated source may have many.
    """
    is_reference = F.col("id") == F.col("source")
    size_aggs = (
        F.zeroifnull(F.sum(size)) for size in ("n_words", F.octet_length("text"))
    )
    n_words, n_bytes = passages.filter(is_reference).agg(*size_aggs).first()
    passages = passages.withColumn(
        "shard", hash_bucket(n_words // shard_words + 1, "source", "part")
    )
    n_blocks = F.ceil(F.sum("n_words") / (_SHARDS_PER_BLOCK * shard_words)).alias(
        "blocks"
    )
    skewed_shards = checkpoint_to_parquet(
        passages.groupBy("shard").agg(n_blocks).filter("blocks > 1")
    )
    passages = lookup_join(passages, skewed_shards, "shard").fillna({"blocks": 1})

    shards = passages.filter(is_reference).groupBy("shard", "blocks")
    shards = shards.agg(F.collect_list("text").alias("texts"))
    schema = (
        f"shard bigint, blocks bigint, vocabulary array<binary>, {_AUTOMATON_SCHEMA}"
    )
    automata = map_batches(shards, _build_automata, schema)

    block_id = hash_bucket(F.col("blocks"), "id", "offset").alias("block")
    queries = F.collect_list(F.struct("id", "offset", "source", "text")).alias(
        "visitors"
    )
    blocks = passages.filter(~is_reference).groupBy("shard", block_id).agg(queries)
    if _BYTES_PER_WORD * n_words + n_bytes <= _BROADCAST_BYTES:
        joined_df = blocks.join(F.broadcast(automata), "shard")
    else:
        replicated_automata = automata.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        joined_df = blocks.join(replicated_automata, ["shard", "block"])
    schema = f"{_PIECE_SCHEMA}, n_words int, source bigint, text string"
    return map_batches(joined_df, partial(_match_passages, min_words), schema)


def _compute_anchors(
    min_words: int, gram_words: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield each run of windows sharing an anchor, as a range of start positions in its piece."""
    for chunk in iter_chunk_slices(batch["text"]):
        pieces, words = batch[chunk], TokenizedTexts(batch["text"][chunk])
        min_hashes = words.gram_hashes(gram_words)
        covered_words = gram_words
        while covered_words < min_words:
            step = min(covered_words - gram_words + 1, min_words - covered_words)
            min_hashes = np.minimum(min_hashes, np.roll(min_hashes, -step))
            covered_words += step
        starts, stops = words.stretches(words.fit(min_words), min_hashes)
        piece_indices = words.owner[starts]
        bounds = (
            starts - words.first[piece_indices],
            stops - words.first[piece_indices],
        )
        key_columns = (pieces[name].take(piece_indices) for name in ("id", "offset"))
        yield *key_columns, *bounds, min_hashes[starts].view(np.int64)


def _merge_windows_into_passages(
    min_words: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Merge adjacent windows with the same routing target into passages and extract their text."""
    for chunk in iter_chunk_slices(batch["text"]):
        pieces, words = batch[chunk], TokenizedTexts(batch["text"][chunk])
        start, stop, *targets = (
            field.to_numpy() for field in pieces["routes"].flatten().flatten()
        )
        piece_starts = words.first[list_parent_indices(pieces["routes"])]
        is_routed = words.covered(piece_starts + start, piece_starts + stop)
        route_indices, order = np.zeros(len(words), np.int64), np.argsort(
            piece_starts + start
        )
        route_indices[is_routed] = np.repeat(order, (stop - start)[order])
        starts, stops = words.stretches(
            is_routed, *(target[route_indices] for target in targets)
        )
        stops += min_words - 1
        yield (
            *_locate_spans(pieces, words, starts, stops),
            *(target[route_indices[starts]] for target in targets),
            words.quoted(starts, stops),
        )


def _build_automata(shards: pa.RecordBatch) -> Iterator[Columns]:
    for row in range(len(shards)):
        words = TokenizedTexts(shards["texts"][row].values)
        encoded = words.spellings().dictionary_encode()
        # Separate passages with an out-of-vocabulary sentinel so that matches cannot cross them.
        word_ids = np.insert(
            encoded.indices.to_numpy(), words.first[1:], len(encoded.dictionary)
        )
        arrays = (encoded.dictionary, *SuffixAutomaton(word_ids.tolist()).frozen())
        list_columns = (
            pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
        )
        yield shards["shard"][row : row + 1], shards["blocks"][
            row : row + 1
        ], *list_columns


def _match_passages(min_words: int, blocks: pa.RecordBatch) -> Iterator[Columns]:
    for row in range(len(blocks)):
        arrays = (
            blocks[name][row].values.to_numpy() for name in FrozenAutomaton._fields
        )
        queries = pa.RecordBatch.from_struct_array(blocks["visitors"][row].values)
        words = TokenizedTexts(queries["text"])
        word_ids = pc.index_in(
            words.spellings(), blocks["vocabulary"][row].values
        ).fill_null(-1)
        match_lengths = FrozenAutomaton(*arrays).matching_statistics(
            word_ids.to_numpy()
        )
        is_match = np.roll(match_lengths >= min_words, 1 - min_words)
        for matched in (True, False):
            starts, stops = words.stretches(
                words.fit(min_words) & (is_match == matched)
            )
            stops += min_words - 1
            texts = [None] * len(starts) if matched else words.quoted(starts, stops)
            sources = queries["source"].take(words.owner[starts])
            yield *_locate_spans(queries, words, starts, stops), sources, texts


def _locate_spans(
    pieces: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> Columns:
    """Return the document id, word offset in the document and word count of each span."""
    piece_indices = words.owner[starts]
    offsets = (
        pieces["offset"].to_numpy()[piece_indices] + starts - words.first[piece_indices]
    )
    return pieces["id"].take(piece_indices), offsets, stops - starts


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    words = TokenizedTexts(texts)
    text_starts = np.repeat(
        words.first[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = words.covered(
        *(text_starts + bound.to_numpy() for bound in spans.flatten().flatten())
    )
    starts, stops = words.stretches(is_removed)
    text_indices = words.owner[starts]
    bounds = [starts - words.first[text_indices], stops - words.first[text_indices]]
    merged_spans = to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "stop"]), text_indices, len(texts)
    )
    n_removed = np.bincount(words.owner[is_removed], minlength=len(texts))
    return words.without(is_removed), words.counts, n_removed, merged_spans
