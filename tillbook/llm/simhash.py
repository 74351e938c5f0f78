"""Line normalization and block-wise SimHash fingerprints (Charikar, 2002).

Each bit is a majority vote over character n-gram hashes. If every n-gram contributed to every bit,
a few edits would flip a few bits in every block, and no block of a useful width would still match.
Each block therefore has only three slots, filled by hash-based sampling that is consistent across
lines. Edits then change some blocks and leave the others intact.
"""

import math
import sys
from functools import cache
from itertools import pairwise, product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.tasks import iter_chunk_slices
from tillbook.llm.texts import to_binary_array, splitmix64, get_bytes_and_offsets

BLOCK_BITS = 32

_SLOTS_PER_BLOCK = 3
# Maps n-gram size to N, where one in N n-grams is a candidate for a given slot. Longer n-grams take
# priority, so they determine the bits of long lines, which share most short n-grams regardless of
# their content.
_NGRAM_SAMPLING_INTERVALS = {8: 96, 6: 96, 4: 48, 2: 16, 1: 3}
_LETTERS_AT_ONCE = 1 << 20
_LINES_AT_ONCE = 1 << 11
# Hashes are computed in chunks that fit in the CPU cache.
_HASH_CHUNK_SIZE = 1 << 14


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Lowercase the lines, keeping only letters, marks, digits and single spaces between words.

    Invalid UTF-8 is dropped.
    """
    terminated = pc.binary_join_element_wise(lines, "", "\n")
    try:
        code_points = np.frombuffer(
            str(get_bytes_and_offsets(terminated)[0], "utf-8").encode("utf-32-le"),
            "<u4",
        )
    except UnicodeDecodeError:
        raw_lines = lines.cast(pa.binary()).to_pylist()
        return normalize_lines(
            pa.array([line.decode(errors="replace") for line in raw_lines])
        )
    chars = _build_normalization_table(
        int(code_points.max(initial=0)).bit_length()
    ).take(code_points)
    chars[np.cumsum(pc.utf8_length(terminated).to_numpy()) - 1] = ord("\n")
    chars = chars[chars > 0]
    chars = chars[(chars != ord(" ")) | np.roll(chars > ord(" "), 1)]
    normalized = pc.split_pattern(pa.array([str(chars, "utf-32-le")]), "\n").flatten()
    return pc.ascii_rtrim(normalized[:-1], " ")


def compute_fingerprints(normalized_lines: pa.Array, blocks: int) -> np.ndarray:
    """Return one fingerprint per normalized line, as a row of ``blocks`` 32-bit integers."""
    fingerprints = np.empty((len(normalized_lines), blocks), np.uint32)
    slots = np.arange(_SLOTS_PER_BLOCK * blocks, dtype=np.uint64)
    starts = {
        chunk.start for chunk in iter_chunk_slices(normalized_lines, _LETTERS_AT_ONCE)
    }
    bounds = sorted(
        {
            *starts,
            *range(0, len(normalized_lines), _LINES_AT_ONCE),
            len(normalized_lines),
        }
    )
    for chunk in starmap(slice, pairwise(bounds)):
        votes = splitmix64(
            _sample_ngram_hashes(normalized_lines[chunk], len(slots)) | slots << 32
        ).astype(np.uint32)
        first, second, third = np.split(votes, _SLOTS_PER_BLOCK, axis=1)
        fingerprints[chunk] = first & second | first & third | second & third
    return fingerprints


def hamming_distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of fingerprints."""
    return np.einsum("...i->...", np.bitwise_count(first ^ second), dtype=np.int32)


@cache
def _build_normalization_table(bits: int) -> np.ndarray:
    """Map each code point below ``2**bits`` to its lowercase form, a space, or 0 to drop it."""
    code_points = np.arange(min(1 << bits, sys.maxunicode + 1), dtype="<u4")
    lowered = pc.utf8_lower(pa.array(list(str(code_points, "utf-32-le", "replace"))))
    is_word_char = pc.or_(
        pc.utf8_is_alnum(lowered), pc.match_substring_regex(lowered, r"[\pL\pM\pN]")
    )
    normalized = pc.if_else(
        is_word_char, lowered, pc.if_else(pc.utf8_is_space(lowered), " ", "\0")
    )
    return np.frombuffer(
        str(get_bytes_and_offsets(normalized)[0], "utf-8").encode("utf-32-le"), "<u4"
    )


def _sample_ngram_hashes(normalized_lines: pa.Array, num_slots: int) -> np.ndarray:
    """For each line and slot, return the maximum hash among the longest n-grams mapped to it."""
    samples = np.zeros((len(normalized_lines), num_slots), np.uint32)
    padded = _to_padded_bytes(normalized_lines)
    line_indices = np.arange(len(normalized_lines))
    for size, interval in _NGRAM_SAMPLING_INTERVALS.items():
        # A hash's high bits select its slot. N-grams that cross a line end hash to 0 and fill none.
        draws = math.ceil(num_slots / interval)
        multipliers = _hash_multipliers(draws)
        max_hashes = np.zeros((len(line_indices), draws * interval), np.uint32)
        ngrams, counts = _extract_ngrams(padded, size)
        index_dtype = np.promote_types(np.min_scalar_type(max_hashes.size), np.uint32)
        row_offsets = np.repeat(
            np.arange(0, max_hashes.size, max_hashes.shape[1], index_dtype), counts
        )
        for start, multiplier in product(
            range(0, len(ngrams), _HASH_CHUNK_SIZE), multipliers
        ):
            chunk = slice(start, start + _HASH_CHUNK_SIZE)
            hashes = (ngrams[chunk] * multiplier).view("<u4")[1::2].copy()
            flat_indices = row_offsets[chunk] + hashes // math.ceil(
                2**32 / max_hashes.shape[1]
            )
            np.maximum.at(max_hashes.ravel(), flat_indices.astype(np.intp), hashes)
        current = samples[line_indices]
        samples[line_indices] = current = current | max_hashes[:, :num_slots] * (
            current == 0
        )
        unfilled_rows = np.flatnonzero(current.min(axis=1) == 0)
        if not len(unfilled_rows):
            break
        line_indices = line_indices[unfilled_rows]
        padded = padded.take(unfilled_rows)
    return samples


@cache
def _hash_multipliers(draws: int) -> np.ndarray:
    return splitmix64(np.arange(1, draws + 1, dtype=np.uint64)) | 1


def _extract_ngrams(padded: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-grams and the n-gram count of each line.

    Unigrams are deduplicated within each line because they are hashed the most times.
    """
    data, offsets = get_bytes_and_offsets(padded)
    if size == 1:
        present = np.zeros((len(padded), 256), bool)
        present[np.repeat(np.arange(len(padded)), np.diff(offsets)), data] = True
        line_indices, unigrams = np.divmod(np.flatnonzero(present), 256)
        return unigrams.astype(np.uint64), np.bincount(
            line_indices, minlength=len(padded)
        )
    ngrams = np.ndarray(
        len(data), "<u8", data.tobytes() + bytes(7), strides=(1,)
    ).copy()
    if size < ngrams.itemsize:
        ngrams &= 256**size - 1
    ngrams[(offsets[1:, None] - np.arange(1, size)).clip(0)] = 0
    return ngrams, np.diff(offsets)


def _to_padded_bytes(normalized_lines: pa.Array) -> pa.Array:
    """Return each line's bytes with a space on either side.

    The lead bytes of multi-byte UTF-8 characters carry little information and are dropped.
    """
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("", normalized_lines, "", " ")
    )
    lead_indices = np.flatnonzero(data >= 0xC0)
    return to_binary_array(
        np.delete(data, lead_indices),
        (offsets - np.searchsorted(lead_indices, offsets))[:-1],
    )
