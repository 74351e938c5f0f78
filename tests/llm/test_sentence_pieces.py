import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support.compare import values
from tillbook.llm import queries
from tillbook.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces


@pytest.fixture
def bpe_model() -> str:
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


def write_unigram_model(path: Path, scores: dict[str, float]) -> str:
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_entry(piece: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<fBB", score, 0x18, piece_type),
        )

    entries = [
        encode_entry("<unk>", 0, 2),
        *(encode_entry(piece, score, 1) for piece, score in scores.items()),
    ]
    path.write_bytes(
        b"".join(entries)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )
    return str(path)


@pytest.fixture
def unigram_model(tmp_path) -> str:
    """Write a unigram model with random scores for all strings of up to three letters from a, b and c."""
    rng = random.Random(14)
    stems = [
        "".join(letters) for size in range(4) for letters in product("abc", repeat=size)
    ]
    pieces = stems[1:] + ["▁" + stem for stem in stems]
    scores = {piece: -rng.randint(64, 640) / 64 for piece in pieces}
    return write_unigram_model(tmp_path / "unigram.model", scores)


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, sample_data, bpe_model):
    rng = random.Random(15)
    parts = [
        *"    \n\t.-=éß漢😀\U0010ffff01",
        "the",
        "ing",
        "tion",
        "ss",
        " " * 17,
        "-" * 9,
    ]
    texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    texts += values(
        queries.read_table(spark, str(sample_data / "sf0.001"), "documents"), "text"
    )
    non_null_texts = [text or "" for text in texts]

    decoded_df = decode_pieces(
        encode_pieces(documents(spark, texts), bpe_model), bpe_model
    )
    expected = SentencePieceProcessor(model_file=bpe_model).encode(non_null_texts)
    assert values(decoded_df) == [
        (i, expected[i], True, text) for i, text in enumerate(non_null_texts)
    ]


def test_unigram_path_scores_match_sentencepiece(spark, unigram_model):
    rng = random.Random(16)
    texts = ["".join(rng.choices("aabbcc x", k=rng.randint(1, 25))) for _ in range(500)]
    model = SentencePieceProcessor(model_file=unigram_model)
    for doc_id, ids, lossless in values(
        encode_pieces(documents(spark, texts), unigram_model)
    ):
        expected = model.encode(texts[doc_id])
        assert sum(map(model.get_score, ids)) == sum(map(model.get_score, expected))
        assert model.decode(ids) == model.decode(expected)
        assert lossless == (model.decode(ids) == texts[doc_id])


def test_encodes_every_row_and_flags_lossy_encoding(spark, bpe_model):
    texts = ["a", "a", "a▁b"]
    encoded_df = encode_pieces(
        documents(spark, texts, [1, 1, None], ids=texts, id=texts), bpe_model
    )
    assert values(encoded_df, "doc_id", "lossless") == [
        (None, False),
        (1, True),
        (1, True),
    ]
    assert values(encode_pieces(documents(spark, []), bpe_model)) == []


def test_decodes_null_special_and_out_of_range_ids(spark, bpe_model):
    id_lists = [None, [], [1, 264, 2], [-5], [None], [10**12], [3 + 0xFF]]
    rows = [(i, ids, 0) for i, ids in enumerate(id_lists)]
    rows = spark.createDataFrame(rows, "i int, ids array<long>, text int")
    actual = [text for _, text in values(decode_pieces(rows, bpe_model), "i", "text")]
    assert actual == ["", "", "a", "⁇ ", "⁇ ", "⁇ ", "�"]


def test_unigram_breaks_ties_by_longest_last_piece(tmp_path):
    scores = {"▁": -1, "a": -2, "b": -9, "c": -2, "ab": -3, "bc": -3}
    model_path = write_unigram_model(tmp_path / "tied.model", scores)
    (ids,) = (
        PieceCodec(Path(model_path).read_bytes()).encode(pa.array(["abc"])).to_pylist()
    )
    assert [list(scores)[piece_id - 1] for piece_id in ids] == ["▁", "a", "bc"]
