"""Segment-level tokenization with a cache, so repeated words are encoded only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.tasks import iter_chunk_slices
from tillbook.llm.texts import hash_strings, get_bytes_and_offsets

# Maps the previous, current and next byte at each position to a mask of valid segment starts.
SplitRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

TEXT_CHUNK_BYTES = 4 << 20
_MAX_CACHE_BYTES = 8 << 20
_UNCACHED_CHUNK_BYTES = 1 << 16


class SegmentEncoder:
    """Caching wrapper for an encoder whose output is unaffected by splitting at ``split_rule``.

    The cache keeps the earliest segments seen, which tend to be the most frequent, up to a fixed
    size in bytes.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], split_rule: SplitRule
    ):
        self._encode = encode
        self._may_cut = split_rule
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        # Hashes of the cached segments in ascending order, and the cache index for each hash.
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        segments, text_offsets = self._cut(texts)
        dict_array = segments.dictionary_encode()
        cache_indices = self._look_up(dict_array.dictionary)
        segment_tokens = self._ids.take(cache_indices[dict_array.indices.to_numpy()])
        self._forget_latest()
        return pa.ListArray.from_arrays(
            segment_tokens.offsets.take(text_offsets), segment_tokens.values
        )

    def _look_up(self, unique_segments: pa.Array) -> np.ndarray:
        """Return each segment's cache index, encoding and inserting any cache misses."""
        hashes = hash_strings(unique_segments)
        cache_indices = np.full(len(unique_segments), -1)
        order = np.argsort(hashes)
        if len(self._known):
            cache_indices[order] = self._places[
                np.searchsorted(self._hashes[:-1], hashes[order])
            ]
            cache_indices[
                pc.not_equal(self._known.take(cache_indices), unique_segments).to_numpy(
                    False
                )
            ] = -1

        misses = order[cache_indices[order] < 0]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        insertion_points = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[misses])
        self._places = np.insert(self._places, insertion_points, cache_indices[misses])

        new_segments = unique_segments.take(misses)
        encoded_chunks = (
            pa.array(
                self._encode(new_segments[chunk].to_numpy(False).tolist()),
                self._ids.type,
            )
            for chunk in iter_chunk_slices(new_segments, _UNCACHED_CHUNK_BYTES)
        )
        self._ids = pa.concat_arrays([self._ids, *encoded_chunks])
        self._known = pa.concat_arrays([self._known, new_segments])
        return cache_indices

    def _forget_latest(self) -> None:
        count = np.searchsorted(
            get_bytes_and_offsets(self._known)[1][1:], _MAX_CACHE_BYTES
        )
        keep_mask = self._places < count
        self._known, self._ids = self._known[:count], self._ids[:count]
        self._hashes, self._places = self._hashes[keep_mask], self._places[keep_mask]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all segments in order, plus each text's offsets into them."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = self._may_cut(data[:-2], data[1:-1], data[2:])
        # The lookahead at a text's last byte reads into the next text, so ignore that split.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        segments = pa.StringArray.from_buffers(len(boundaries) - 1, *buffers)
        return segments, np.searchsorted(boundaries, offsets)
