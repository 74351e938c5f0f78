"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import os
import string
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.frames import named, sanitize_text
from tillbook.llm.segments import TEXT_CHUNK_BYTES, SplitRule, SegmentEncoder
from tillbook.llm.tasks import Columns, map_texts

ID_TYPE = np.dtype("<u4")

# Control characters, space, and the UTF-8 lead bytes of all other whitespace characters.
_POSSIBLE_WHITESPACE_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3\xef"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result if it exceeds ``max_tokens``.

    Returns the id column, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length``, and ``ids`` (packed little-endian uint32). Only a document's first piece can be
    shorter than ``max_tokens``. ``tokenizer_path`` points to a ``tokenizers`` file, whose contents
    are sent to the executors.

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with
    a null id are kept. Other columns are ignored, and empty input gives an empty result. Each text
    is encoded in full, without truncation, before it is split.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    texts_df = docs.select(
        named(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    tokenize_and_split = partial(_cut, definition, max_tokens, end_id)
    schema = "id bigint, piece int, start bigint, length bigint, ids binary"
    pieces_df = map_texts(texts_df, tokenize_and_split, schema, TEXT_CHUNK_BYTES)
    return pieces_df.select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids"
    )


def _cut(
    definition: str, max_tokens: int, end_id: int, keys: pa.Array, texts: pa.Array
) -> Columns:
    encoded = _load_encoder(definition)(texts)
    token_ids = np.insert(
        encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    )
    token_counts = encoded.value_lengths().to_numpy() + 1
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    stops = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    starts = np.maximum(stops - max_tokens, 0)

    offsets = (np.append(0, np.cumsum(stops - starts)) * ID_TYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids.astype(ID_TYPE))]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)
    return keys.take(doc_indices), piece_indices, starts, stops - starts, packed_ids


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> SegmentEncoder:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]

    return SegmentEncoder(encode, _build_split_rule(json.loads(definition)))


def _build_split_rule(definition: dict) -> SplitRule:
    """Build a rule that splits text only where the standard byte-level pre-tokenizer would.

    That pre-tokenizer always starts a token at a space before a word, and at punctuation or a
    newline after an ASCII letter or digit. For any other tokenizer, the rule never splits.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    delimiters = ".,;:!?\n"
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        or any(set(token["content"]) & set(delimiters + " ") for token in added_tokens)
    ):
        return lambda prev_bytes, curr_bytes, next_bytes: np.zeros(
            len(curr_bytes), bool
        )

    def build_byte_mask(values: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(values))

    is_word_start = ~build_byte_mask(
        _POSSIBLE_WHITESPACE_BYTES
        + b"".join(token["content"].encode()[:1] for token in added_tokens)
    )
    is_alnum = build_byte_mask((string.ascii_letters + string.digits).encode())
    is_delimiter = build_byte_mask(delimiters.encode())
    return (
        lambda prev_bytes, curr_bytes, next_bytes: (curr_bytes == 0x20)
        & is_word_start[next_bytes]
        | is_alnum[prev_bytes] & is_delimiter[curr_bytes]
    )
