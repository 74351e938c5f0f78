"""SentencePiece encoding and decoding, using one Viterbi pass over an Aho-Corasick automaton.

At each position, the automaton's output links list the pieces that end there, and each one relaxes
the best path to that position. A unigram model scores a path by the log probabilities of its
pieces. A BPE model has only merge ranks, so a transition is valid only if running BPE on the two
concatenated pieces yields those same two pieces. Exactly one path consists entirely of valid
transitions, and it is the standard BPE segmentation.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillbook.llm.frames import named, sanitize_text
from tillbook.llm.segments import TEXT_CHUNK_BYTES, SegmentEncoder
from tillbook.llm.tasks import Columns, map_texts, map_values

SPACE_MARKER = "▁"

# Protobuf field numbers and model type enum values in the SentencePiece model file.
_TRAINER_FIELD = 2
_MODEL_TYPE_FIELD = 3
_USER_SYMBOLS_FIELD = 31
_UNIGRAM, _BPE = 1, 2


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text into the same token ``ids`` that the SentencePiece library produces.

    Returns the id column, ``ids`` and ``lossless``, which is true if decoding restores the text.
    It is false if the model normalizes the text or emits the unknown piece, or if the text contains
    "▁", which SentencePiece treats as a space. The model file, unigram or BPE, is shipped
    to the executors.

    Null text is treated as empty and has no ids. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are dropped, and empty input produces empty
    output. Long texts are not truncated. Ties between equally likely segmentations are broken in
    favour of the longer last piece.
    """
    texts = docs.select(
        named(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    encode = partial(_encode, _read_model(model_path))
    schema = "id bigint, ids array<int>, lossless boolean"
    return map_texts(texts, encode, schema, TEXT_CHUNK_BYTES).withColumnRenamed(
        "id", id_column
    )


def decode_pieces(
    df: DataFrame, model_path: str, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``text`` column, overwriting any existing column of that name.

    A null array is treated as empty, and control pieces decode to an empty string. Null or
    out-of-vocabulary ids map to the unknown piece. Invalid UTF-8 becomes replacement characters.
    """
    ids = F.coalesce(named(ids_column), F.array()).cast("array<bigint>")
    return map_values(
        df, ids, partial(_decode_batch, _read_model(model_path)), "text string"
    )


class PieceCodec:
    """Encoder and decoder for a SentencePiece model, backed by an automaton and a lookup table."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self._merging = _parse_model_type(model) == _BPE
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for piece_id in range(len(self._model)):
            piece = self._model.id_to_piece(piece_id)
            if self._model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
                surfaces.append(self._model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                if not self._model.is_unused(piece_id):
                    self._ids[piece], self._scores[piece] = (
                        piece_id,
                        self._model.get_score(piece_id),
                    )
        self._surfaces = pa.array(surfaces, pa.binary())
        self._prefix = (
            b" " if self._model.normalize("a").startswith(SPACE_MARKER) else b""
        )
        self._letters = {piece for piece in self._ids if len(piece) == 1}

        self._automaton = ahocorasick.Automaton()
        self._spanned = np.zeros(1 << 16, bool)
        for piece, score in self._scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if self._merging else score)
            )
            self._spanned[
                [left << 8 | right for left, right in pairwise(piece.encode())]
            ] = True
        self._automaton.make_automaton()
        self._may_follow = lru_cache(1 << 17)(self._is_open_step)
        self._segments = SegmentEncoder(self._encode_segments, self._may_cut)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into a list of token ids."""
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        return self._segments(pa.array(normalized, pa.string()))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        texts = (text.removeprefix(self._prefix) for text in joined.to_pylist())
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _may_cut(
        self, prev_bytes: np.ndarray, curr_bytes: np.ndarray, next_bytes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of safe split points.

        If no piece contains the byte pair between two characters, every segmentation splits there.
        """
        is_splittable = ~self._spanned[prev_bytes.astype(np.uint16) << 8 | curr_bytes]
        if self._byte_ids:
            return is_splittable & (curr_bytes & 0xC0 != 0x80)
        # Without byte fallback, consecutive unknown characters share one id and must not be split.
        return (
            is_splittable
            & (prev_bytes < 0x80)
            & (curr_bytes == SPACE_MARKER.encode()[0])
            & (next_bytes == SPACE_MARKER.encode()[1])
        )

    def _encode_segments(self, segments: list[str]) -> list[list[int]]:
        all_in_vocab = self._letters.issuperset
        return [
            self._viterbi(text) if all_in_vocab(text) else self._fall_back(text)
            for text in segments
        ]

    def _fall_back(self, text: str) -> list[int]:
        ids = []
        for in_vocab, chars in groupby(text, self._letters.__contains__):
            run = "".join(chars)
            if in_vocab:
                ids += self._viterbi(run)
            elif self._byte_ids:
                ids += map(self._byte_ids.get, run.encode())
            else:
                ids.append(self._model.unk_id())
        return ids

    def _viterbi(self, text: str) -> list[int]:
        best_score = [0.0] + [-math.inf] * len(text)
        last_piece = [""] * (len(text) + 1)
        is_valid_transition = self._may_follow
        for pos, (piece, length, score) in self._automaton.iter(text):
            start, end = pos + 1 - length, pos + 1
            if best_score[start] + score > best_score[end] and is_valid_transition(
                last_piece[start], piece
            ):
                best_score[end], last_piece[end] = best_score[start] + score, piece
        ids, end = [], len(text)
        while end:
            ids.append(self._ids[last_piece[end]])
            end -= len(last_piece[end])
        return ids[::-1]

    def _is_open_step(self, previous: str, piece: str) -> bool:
        if not self._merging:
            return True
        symbols = list(previous + piece)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if max(merge_scores) == -math.inf:
                break
            pos = merge_scores.index(max(merge_scores))
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([previous, piece] if previous else [piece])


@lru_cache(maxsize=1)
def _load_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encode(model: bytes, keys: pa.Array, texts: pa.Array) -> Columns:
    ids = _load_codec(model).encode(texts)
    return keys, ids, pc.equal(_load_codec(model).decode(ids), texts)


def _decode_batch(model: bytes, ids: pa.ListArray) -> Columns:
    return [_load_codec(model).decode(ids)]


def _read_model(path: str) -> bytes:
    model = Path(path).read_bytes()
    if _parse_model_type(model) not in (
        _UNIGRAM,
        _BPE,
    ) or _USER_SYMBOLS_FIELD in _parse_trainer_spec(model):
        raise ValueError(
            f"{path} is not a unigram or BPE model without user-defined symbols"
        )
    return model


def _parse_model_type(model: bytes) -> int:
    return _parse_trainer_spec(model).get(_MODEL_TYPE_FIELD, _UNIGRAM)


def _parse_trainer_spec(model: bytes) -> dict[int, int | bytes]:
    """Parse the model's training settings, which ``SentencePieceProcessor`` does not expose."""
    return dict(_fields(dict(_fields(model)).get(_TRAINER_FIELD, b"")))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size = {1: 8, 5: 4}.get(tag & 7)
            if size is None:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
