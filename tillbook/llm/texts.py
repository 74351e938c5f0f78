"""Vectorized word splitting, byte access and hashing for Arrow string arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SHORT_STRING_BYTES = 32
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def split_lowercase_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace, lowercasing ASCII letters only."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return to_list_array(
        words.filter(non_empty), list_parent_indices(word_lists)[non_empty], len(texts)
    )


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(
        np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy()
    )


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. They must be sorted by ``parent_indices``."""
    offsets = np.searchsorted(
        parent_indices, np.arange(num_lists + 1, dtype=parent_indices.dtype)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split a numeric array at ``starts`` and pack each slice into one binary value."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string.

    Short strings, the common case, are hashed in vectorized eight-byte blocks.
    """
    data, offsets = get_bytes_and_offsets(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def read_block(rows: np.ndarray | slice, byte_offset: int) -> np.ndarray:
        return (
            windows[starts[rows] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[rows] - byte_offset, 8)]
        )

    hashes = splitmix64(
        lengths.astype(np.uint64) * _GOLDEN_RATIO ^ read_block(slice(None), 0)
    )
    for byte_offset in range(8, _SHORT_STRING_BYTES, 8):
        rows = np.flatnonzero(lengths > byte_offset)
        hashes[rows] = splitmix64(hashes[rows] ^ read_block(rows, byte_offset))
    for row in np.flatnonzero(lengths > _SHORT_STRING_BYTES):
        hashes[row] = xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
