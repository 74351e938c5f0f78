import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support.compare import values
from tillbook.llm import queries
from tillbook.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from tillbook.llm.token_pieces import tokenize_into_pieces


def group_by_sequence(rows: list) -> list[list]:
    """Group pieces by sequence in offset order, asserting that their offsets are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(piece.length for piece in sequences[row.sequence_id])
        sequences[row.sequence_id].append(row)
    return list(sequences.values())


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_piece_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(12)
    parts = [
        *" " * 6,
        *"\n\n\t\u00a0\u3000\x85\x1c.,!'é😀7<",
        "the",
        "'s",
        "ing",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    path = queries.get_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, stop in enumerate(range(len(ids), 0, -16)[::-1]):
            start = max(stop - 16, 0)
            packed = np.array(ids[start:stop], "<u4").tobytes()
            expected.append((doc_id, piece, start, stop - start, packed))
    assert (
        values(tokenize_into_pieces(documents(spark, texts), path, max_tokens=16))
        == expected
    )


def test_packing_respects_all_limits_across_shards(spark, as_on_a_cluster):
    lengths = np.random.default_rng(13).integers(1, 60, 2000).tolist()
    limits = SequenceLimits(tokens=128, documents=5, attention=4500, weights=(1, 1, 1))
    pieces_df = spark.createDataFrame(zip(lengths), "length int")
    sequences = group_by_sequence(
        pack_pieces(pieces_df, limits, shard_size=700).collect()
    )
    loads = np.array(
        [np.sum([(p.length, 1, p.length**2) for p in seq], 0) for seq in sequences]
    )
    assert (loads <= limits.capacities()).all()
    assert loads[:, :2].sum(axis=0).tolist() == [sum(lengths), 2000]
    assert len(sequences) <= 1.25 * (loads.sum(axis=0) / limits.capacities()).max()


def test_weights_select_among_sequences_with_capacity():
    def get_last_assignment(*weights: float) -> int:
        return best_fit(
            np.array([70, 40, 40, 10]), SequenceLimits(100, weights=weights)
        )[0][-1]

    assert (
        get_last_assignment(1, 0, 0),
        get_last_assignment(0, 1, 0),
        get_last_assignment(0, 0, 1),
    ) == (1, 1, 0)


@pytest.mark.parametrize("weights", [(1, 0, 0), (0, 1, 0), (1, 0.5, 2)])
def test_best_fit_matches_brute_force_and_breaks_ties_by_earliest_sequence(weights):
    limits, sequences, expected = SequenceLimits(64, 4, 2048, weights), [], []

    def residual_norm(pieces: list[int]) -> float:
        loads = sum(pieces), len(pieces), sum(length**2 for length in pieces)
        residual = 1 - loads / limits.capacities()
        return math.inf if residual.min() < 0 else sum((weights * residual) ** 2)

    lengths = np.random.default_rng(29).choice([5, 10, 20, 25, 40], 300)
    for length in lengths.tolist():
        norms = [residual_norm([*pieces, length]) for pieces in sequences] + [1e9]
        best_index = norms.index(min(norms))
        sequences += [[]] * (best_index == len(sequences))
        expected.append((best_index, sum(sequences[best_index])))
        sequences[best_index].append(length)
    assert list(zip(*best_fit(lengths, limits))) == expected


def test_sample_corpus_packing_is_near_optimal(spark, sample_data):
    rows = queries.packed_sequences(spark, str(sample_data / "sf0.01")).collect()
    totals = [sum(piece.length for piece in seq) for seq in group_by_sequence(rows)]
    assert max(totals) <= 2048 and len(totals) <= 1.01 * math.ceil(sum(totals) / 2048)


def test_packs_duplicate_rows_and_null_ids(spark):
    texts = ["a", "a", None, "b c"]
    pieces_df = queries.build_document_pieces(
        documents(spark, texts, [1, 1, 2, None], ids=texts, id=texts)
    )
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in pieces_df.collect())
    [sequence] = assemble_sequences(pack_pieces(pieces_df)).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [65, 269, 0, 64, 0, 64, 0, 0]
    assert sequence.offsets == [0, 3, 5, 7]


def test_null_empty_and_oversized_pieces_are_unassigned(spark):
    rows = [(length, "x") for length in (None, 0, 5, 2049)]
    packed_df = pack_pieces(spark.createDataFrame(rows, "length int, offset string"))
    assert values(packed_df) == [
        (None, None, None),
        (0, None, None),
        (5, 0, 0),
        (2049, None, None),
    ]


def test_handles_empty_input(spark):
    assert (
        values(pack_pieces(queries.build_document_pieces(documents(spark, [])))) == []
    )
