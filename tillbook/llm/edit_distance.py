"""Exact edit distance threshold checks for pairs of strings of any length.

Implements Myers' bit-vector algorithm (1999), restricted to the diagonal band reachable within the
edit limit (Hyyrö, 2003). Each step advances many pairs at once. For large batches, the bands are
split into square tiles one machine word wide. For small batches or very long strings, the bands
are packed side by side into a single Python integer.

Following the literature, ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative vertical and
horizontal delta bit vectors, and ``d0`` marks the cells whose diagonal delta is zero.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.texts import find_run_starts

Pair = tuple[str, str]

# Try narrow bands first for very long strings, which is cheap when they are near-duplicates.
_NARROWEST_BAND, _BAND_GROWTH = 1024, 16
_BITS_PER_BATCH = 1 << 16
_STRIDE = 31
# The vectorized path is only faster with enough tiles. Both paths return the same results.
_FEWEST_TILES, _LONGEST_IN_CROWD = 256, 1 << 13
# Approximate size limits for a batch of pairs: tiles across all bands, and total characters.
_CROWD_TILES, _CROWD_LETTERS = 1 << 14, 1 << 22
_TILES_PER_BATCH = 256
_WORD_BITS = 64
# For each n up to 64, masks selecting the first n characters of a tile edge and the first n bits.
_PREFIX_MASKS = np.tri(_WORD_BITS + 1, _WORD_BITS, -1, np.uint8)
_PREFIX_BITMASKS = np.packbits(_PREFIX_MASKS).view(">u8").astype(np.uint64)
_ROW_BITS = np.tile(1 << np.arange(_WORD_BITS, dtype=np.uint64), _TILES_PER_BATCH)
# Number of words to skip in each string to realign after a mismatch, smallest offsets first.
_RESYNC_WINDOW = 3
_RESYNC_OFFSETS = sorted(product(range(_RESYNC_WINDOW), repeat=2), key=max)[1:]


def are_similar(pairs: Sequence[Pair], min_percent: int) -> np.ndarray:
    """Check whether each pair's similarity, 1 - distance / max length, is at least ``min_percent``."""
    max_edits = _get_pair_lengths(pairs).max(axis=1) * (100 - min_percent) // 100
    is_similar, pending, band_width = (
        np.zeros(len(pairs), bool),
        np.arange(len(pairs)),
        _NARROWEST_BAND,
    )
    while len(pending):
        limits = np.minimum(max_edits[pending], band_width).tolist()
        is_similar[pending] = are_within_distance([pairs[i] for i in pending], limits)
        pending, band_width = (
            np.flatnonzero(~is_similar & (max_edits > band_width)),
            band_width * _BAND_GROWTH,
        )
    return is_similar


def are_within_distance(pairs: Sequence[Pair], limits: Sequence[int]) -> np.ndarray:
    """Check whether each pair's Levenshtein distance is at most its limit."""
    lengths = _get_pair_lengths(pairs)
    limits = np.array(limits, np.int64)
    min_lengths = lengths.min(axis=1)
    max_lengths = lengths.max(axis=1)
    is_within = max_lengths <= limits
    is_pending = ~is_within & (max_lengths - min_lengths <= limits)
    ordered_pairs = np.take_along_axis(
        np.array(pairs, object).reshape(-1, 2), lengths.argsort(), axis=1
    )
    for batch in _batch_by_length(
        np.flatnonzero(is_pending & (max_lengths <= _LONGEST_IN_CROWD)),
        max_lengths,
        limits,
    ):
        is_within[batch] = _batch_within_distance(
            ordered_pairs[batch], np.sort(lengths[batch]), limits[batch]
        )
        is_pending[batch] = False
    is_within[is_pending] = _pairwise_within_distance(
        ordered_pairs[is_pending].tolist(), limits[is_pending].tolist()
    )
    return is_within


def _get_pair_lengths(pairs: Sequence[Pair]) -> np.ndarray:
    return np.fromiter(map(len, chain.from_iterable(pairs)), np.int64).reshape(-1, 2)


def _count_tiles(num_chars: np.ndarray) -> np.ndarray:
    return -(-num_chars // _WORD_BITS)


def _batch_by_length(
    indices: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> list[np.ndarray]:
    """Batch pair indices by similar length, excluding outliers that would vectorize poorly."""
    indices = indices[np.argsort(-lengths[indices])]
    lengths = lengths[indices]
    tile_counts = _count_tiles(limits[indices]) + 1
    cutoff = np.searchsorted(np.cumsum(tile_counts), _FEWEST_TILES)
    if cutoff == len(indices):
        return []
    is_eligible = lengths <= 2 * lengths[cutoff]
    cumulative_load = np.cumsum(
        np.maximum(tile_counts / _CROWD_TILES, 2 * lengths / _CROWD_LETTERS)[
            is_eligible
        ]
    )
    return np.split(
        indices[is_eligible], find_run_starts(cumulative_load.astype(int))[1:]
    )


def _batch_within_distance(
    pairs: np.ndarray, lengths: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Batched ``are_within_distance`` for pairs with the shorter string first.

    Common prefixes and suffixes are skipped because they do not affect the distance.
    """
    chars = _encode_chars(
        "".join(["\0" * _WORD_BITS, *pairs.ravel(), "\0" * _WORD_BITS])
    )
    ends = _WORD_BITS + np.cumsum(lengths).reshape(-1, 2).T
    starts = ends - lengths.T
    starts += _common_prefix_lengths(chars, starts, ends[0] - starts[0])
    ends -= _common_prefix_lengths(chars[::-1], len(chars) - ends, ends[0] - starts[0])
    is_within = ends[1] - starts[1] <= limits
    pending = np.flatnonzero(~is_within)
    is_within[pending] = _tiled_within_distance(
        chars, starts[:, pending], ends[:, pending], limits[pending]
    )
    return is_within


def _encode_chars(text: str) -> np.ndarray:
    """Dictionary-encode characters using the smallest integer dtype that keeps them distinct."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    non_ascii = np.flatnonzero(code_points > 127)
    in_alphabet = np.zeros(code_points.max() + 1, bool)
    in_alphabet[:128] = in_alphabet[code_points[non_ascii]] = True
    char_ids = np.cumsum(in_alphabet) - 1
    encoded = code_points.astype(np.min_scalar_type(char_ids[-1]))
    encoded[non_ascii] = char_ids[code_points[non_ascii]]
    return encoded


def _common_prefix_lengths(
    chars: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return each pair's common prefix length from ``starts``, capped at ``max_lengths``."""
    windows = sliding_window_view(chars, _WORD_BITS)
    prefix_lengths = np.zeros(len(max_lengths), np.int64)
    active = np.flatnonzero(max_lengths)
    while len(active):
        mismatches = np.not_equal(*windows[starts[:, active] + prefix_lengths[active]])
        has_mismatch = mismatches.any(axis=1)
        prefix_lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), _WORD_BITS
        )
        active = active[~has_mismatch & (prefix_lengths[active] < max_lengths[active])]
    return np.minimum(prefix_lengths, max_lengths)


def _tiled_within_distance(
    chars: np.ndarray, starts: np.ndarray, ends: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Tiled version of ``_banded_within_distance`` for large batches.

    Tiles are processed in wavefront order, once their left and upper neighbours are complete. Each
    strip of rows starts one tile further right. A pair has one slot per tile in a strip, holding
    the latest deltas along its right and bottom edges, plus one slot for the band boundary.
    """
    (heights, widths), windows = ends - starts, sliding_window_view(chars, _WORD_BITS)
    slack = (limits - widths + heights) // 2
    tile_counts = _count_tiles(limits) + 1
    diagonal = slack + widths - heights
    slot_to_pair = np.repeat(np.arange(len(limits)), tile_counts + 1)
    tile_idx = (
        np.arange(len(slot_to_pair)) - find_run_starts(slot_to_pair)[slot_to_pair]
    )
    # Per-slot state: vertical deltas (vp, vn), horizontal deltas (hp, hn) and bottom-right score.
    v_deltas = np.repeat(
        _PREFIX_BITMASKS[[_WORD_BITS, 0], None], len(slot_to_pair), axis=1
    )
    hn = _PREFIX_BITMASKS[
        (slack[slot_to_pair] - _WORD_BITS * (tile_idx - 1)).clip(0, _WORD_BITS)
    ]
    h_deltas = np.array([~hn, hn])
    corner_scores = slack[slot_to_pair]
    is_within = np.zeros(len(limits), bool)
    is_pending = np.ones(len(limits), bool)
    active = np.flatnonzero(tile_idx < tile_counts[slot_to_pair])
    wavefront = 0

    def get_tile_chars(
        string_idx: int, pair_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        positions = starts[string_idx, pair_ids] + offsets
        valid_mask = _PREFIX_MASKS.take(
            (ends[string_idx, pair_ids] - positions).clip(0, _WORD_BITS), 0
        )
        return windows[positions.clip(0, len(windows) - 1)] * valid_mask

    while len(active):
        strips, parity = np.divmod(wavefront - tile_idx[active], 2)
        is_ready = (
            (parity == 0)
            & (strips >= 0)
            & (_WORD_BITS * strips < heights[slot_to_pair[active]])
        )
        slots = active[is_ready]
        top = _WORD_BITS * strips[is_ready]
        pair_ids, left = slot_to_pair[slots], _WORD_BITS * tile_idx[slots]
        match_masks = _build_match_masks(
            get_tile_chars(0, pair_ids, top),
            get_tile_chars(1, pair_ids, top + left - slack[pair_ids]),
        )
        v_deltas[:, slots], bottom_deltas = _propagate_tile_deltas(
            match_masks, v_deltas.take(slots - 1, 1), h_deltas.take(slots + 1, 1)
        )
        left_scores = np.where(
            left > 0, corner_scores[slots - 1], corner_scores[slots] + _WORD_BITS
        )
        h_deltas[:, slots], corner_scores[slots] = (
            bottom_deltas,
            left_scores + _sum_deltas(bottom_deltas),
        )

        diag_offset = diagonal[pair_ids] + _WORD_BITS - left
        on_diag = np.flatnonzero((diag_offset > 0) & (diag_offset <= _WORD_BITS))
        pair_ids, scores = pair_ids[on_diag], left_scores[on_diag] + _sum_deltas(
            bottom_deltas[:, on_diag] & _PREFIX_BITMASKS[diag_offset[on_diag]]
        )
        is_within[pair_ids] = scores <= limits[pair_ids]
        is_pending[pair_ids] = is_within[pair_ids] & (
            top[on_diag] + _WORD_BITS < heights[pair_ids]
        )
        active = active[is_pending[slot_to_pair[active]]]
        wavefront = wavefront + 1
    return is_within


def _build_match_masks(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Build a bitmask of the rows matching each column of each tile, least significant bit first."""
    match_masks = np.empty(columns.shape[::-1], np.uint64)
    rows = rows[..., None].view(np.uint8)
    columns = columns[..., None].view(np.uint8)
    for start, byte_idx in product(
        range(0, len(rows), _TILES_PER_BATCH), range(rows.shape[2])
    ):
        # For each tile and byte position, a lookup table maps byte values to row bitmasks.
        batch = slice(start, start + _TILES_PER_BATCH)
        offsets = 256 * np.arange(len(rows[batch]), dtype=np.uint16)[:, None]
        lookup_tables = np.zeros(256 * len(offsets), np.uint64)
        indices = (offsets + rows[batch, :, byte_idx]).ravel().astype(np.intp)
        np.add.at(lookup_tables, indices, _ROW_BITS[: len(indices)])
        byte_matches = lookup_tables.take((offsets + columns[batch, :, byte_idx]).T)
        match_masks[:, batch] = (
            match_masks[:, batch] & byte_matches if byte_idx else byte_matches
        )
    return match_masks


def _propagate_tile_deltas(
    match_masks: np.ndarray, v_deltas: np.ndarray, h_deltas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate deltas from the left and top edges of each tile to its right and bottom edges.

    ``h_deltas`` acts as a shift register: input bits are shifted out at the most significant end
    while output bits are shifted in at the least significant end.
    """
    (vp, vn), h_bits, carry = v_deltas, np.empty_like(h_deltas), np.empty_like(h_deltas)
    (hp, hn), hn_carry, msb_shift = (
        h_bits,
        carry[1],
        np.array(_WORD_BITS - 1, np.uint64),
    )
    for d0 in match_masks:
        np.right_shift(h_deltas, msb_shift, carry)
        d0 |= hn_carry
        d0 |= ((d0 & vp) + vp) ^ vp
        d0 |= vn
        np.bitwise_or(vn, ~(d0 | vp), hp)
        np.bitwise_and(vp, d0, hn)
        h_deltas += h_deltas
        h_deltas |= h_bits >> msb_shift
        h_bits += h_bits
        h_bits |= carry
        np.bitwise_or(hn, ~(d0 | hp), vp)
        np.bitwise_and(hp, d0, vn)
    return v_deltas, h_deltas


def _sum_deltas(h_deltas: np.ndarray) -> np.ndarray:
    return np.subtract(*np.bitwise_count(h_deltas), dtype=np.int64)


def _pairwise_within_distance(
    pairs: Sequence[Pair], limits: Sequence[int]
) -> np.ndarray:
    """``are_within_distance`` for long strings or few pairs, where per-pair fast paths pay off."""
    is_within = np.zeros(len(pairs), bool)
    buckets = defaultdict(list)
    for i, (pair, limit) in enumerate(zip(pairs, limits)):
        if _word_diff_within_limit(*pair, limit):
            is_within[i] = True
            continue
        shorter, longer = sorted(_strip_common_affixes(*pair), key=len)
        if len(longer) <= limit:
            is_within[i] = True
        elif len(longer) - len(shorter) <= limit:
            # Finished pairs drop out of a batch, so only much longer ones need a separate bucket.
            bucket_key = limit.bit_length(), max(len(longer), 8 * limit).bit_length()
            buckets[bucket_key].append((i, shorter, longer, limit))
    for (limit_bits, _), bucket in buckets.items():
        batch_size = max(_BITS_PER_BATCH >> limit_bits, 1)
        for start in range(0, len(bucket), batch_size):
            indices, *batch_args = zip(*bucket[start : start + batch_size])
            is_within[list(indices)] = _banded_within_distance(*batch_args)
    return is_within


def _word_diff_within_limit(first: str, second: str, limit: int) -> bool:
    """Check whether a greedy word-level diff, an upper bound on the distance, is within ``limit``.

    This resolves most near-duplicates in linear time.
    """
    # Pad each word list with distinct sentinels so that comparisons never run out of bounds.
    left = first.split(" ") + [0] * _RESYNC_WINDOW
    right = second.split(" ") + [1] * _RESYNC_WINDOW
    i, j, n_left, n_right = (
        0,
        0,
        len(left) - _RESYNC_WINDOW,
        len(right) - _RESYNC_WINDOW,
    )
    while limit >= 0:
        while left[i] == right[j]:
            i, j = i + 1, j + 1
        if i == n_left or j == n_right:
            return limit >= _length_with_spaces(left[i:n_left] + right[j:n_right])
        di, dj = next(
            ((di, dj) for di, dj in _RESYNC_OFFSETS if left[i + di] == right[j + dj]),
            (1, 1),
        )
        limit -= max(
            _length_with_spaces(left[i : i + di]),
            _length_with_spaces(right[j : j + dj]),
        )
        i, j = i + di, j + dj
    return False


def _length_with_spaces(words: list[str]) -> int:
    return len("".join(words)) + len(words)


def _banded_within_distance(
    shorter: Sequence[str], longer: Sequence[str], limits: Sequence[int]
) -> np.ndarray:
    """Check distance limits by tracking the diagonal that ends in each DP matrix's last cell.

    Scores never decrease along a diagonal, so a pair is rejected as soon as it exceeds its limit.
    Both strings of a pair are padded with the same character, which does not affect the distance.
    """
    lengths = np.array(list(map(len, longer)))
    limits = np.array(limits)
    scores = lengths - list(map(len, shorter))
    # Each band extends ``slack`` beyond the tracked and main diagonals. A guard bit stops carries.
    slack = (limits - scores) // 2
    width = limits.max() // 8 * 8 + 16
    columns = _letters(longer, lengths.max() + _STRIDE)
    padded = [
        "\0" * pad_length + text
        for pad_length, text in zip((slack + scores).tolist(), shorter)
    ]
    rows = _letters(padded, columns.shape[1] + width)
    min_dtype = np.min_scalar_type(max(rows.max(), columns.max()))
    rows = rows.astype(min_dtype)
    columns = columns.astype(min_dtype)
    bit_idx = np.arange(width)
    vn_bits = bit_idx < (slack + scores)[:, None]
    vp_bits, active, offset = (
        ~vn_bits & (bit_idx < width - 1),
        np.arange(len(lengths)),
        0,
    )

    while len(active):
        band_mask = _pack_bits(np.tile(bit_idx < width - 1, (len(active), 1)))
        diagonal_mask = _pack_bits(bit_idx == slack[active, None])
        vp, vn, packed_counts = _pack_bits(vp_bits), _pack_bits(vn_bits), 0
        row_chars = rows[active, offset : offset + _STRIDE + width]
        col_chars = columns[active, offset : offset + _STRIDE]
        for step in range(_STRIDE):
            match_mask = _pack_bits(
                row_chars[:, step : step + width] == col_chars[:, step, None]
            )
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
            hp = vn | band_mask ^ (d0 | vp)
            d0_shifted = d0 >> 1 & band_mask
            vp, vn = vp & d0 | band_mask ^ (d0_shifted | hp), d0_shifted & hp
            packed_counts += d0 & diagonal_mask

        # Each band's count of zero-cost steps is a binary counter starting at its diagonal bit.
        bit_offsets = np.arange(_STRIDE.bit_length())
        counter_bits = _unpack_bits(packed_counts, vp_bits.shape)
        zero_cost_steps = np.take_along_axis(
            counter_bits, slack[active, None] + bit_offsets, axis=1
        ) @ (1 << bit_offsets)
        scores[active] += _STRIDE - zero_cost_steps
        offset += _STRIDE
        still_active = (scores[active] <= limits[active]) & (lengths[active] > offset)
        vp_bits, vn_bits = (
            _unpack_bits(bit_vector, vp_bits.shape)[still_active]
            for bit_vector in (vp, vn)
        )
        active = active[still_active]
    return scores <= limits


def _letters(texts: Sequence[str], length: int) -> np.ndarray:
    return np.array(texts, f"U{length}").view(np.uint32).reshape(len(texts), length)


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")


def _unpack_bits(bit_vector: int, shape: tuple[int, int]) -> np.ndarray:
    packed = np.frombuffer(
        bit_vector.to_bytes(shape[0] * shape[1] // 8, "little"), np.uint8
    )
    return np.unpackbits(packed, bitorder="little").reshape(shape)


def _strip_common_affixes(first: str, second: str) -> Pair:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    for _ in ("start", "end"):
        min_length = min(len(first), len(second))
        left, right = (
            int.from_bytes(s[:min_length].encode("utf-32-be")) for s in (first, second)
        )
        prefix_length = (32 * min_length - (left ^ right).bit_length()) // 32
        first, second = first[prefix_length:][::-1], second[prefix_length:][::-1]
    return first, second
