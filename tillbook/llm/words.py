"""Word tokenization by byte offset, so that spans can be extracted or removed verbatim."""

import numpy as np
import pyarrow as pa

from tillbook.llm.texts import hash_strings, splitmix64, get_bytes_and_offsets


class TokenizedTexts:
    """Non-null texts split on ASCII whitespace, with words indexed consecutively across texts.

    ``first`` holds the index of each text's first word, followed by the total word count.
    ``owner`` holds the index of the text that each word belongs to.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = data, offsets = get_bytes_and_offsets(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[offsets] = True
        self._starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        self._ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        self.first = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def __len__(self) -> int:
        return len(self._starts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        bounds = np.append(np.column_stack([self._starts, self._ends]), len(self._data))
        buffers = [
            None,
            pa.py_buffer(bounds.astype(np.int32)),
            pa.py_buffer(self._data),
        ]
        words_and_gaps = pa.Array.from_buffers(pa.binary(), 2 * len(self), buffers)
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def gram_hashes(self, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Hashes are valid only where ``fit`` is true."""
        hashes = hash_strings(self.spellings())
        hashed_size = 1
        while hashed_size < ngram_size:
            step = min(hashed_size, ngram_size - hashed_size)
            hashes = splitmix64(hashes * np.uint64(3) + np.roll(hashes, -step))
            hashed_size += step
        return hashes

    def fit(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        return np.arange(len(self)) + ngram_size <= self.first[1:][self.owner]

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall inside any ``[start, stop)`` span."""
        start_counts, stop_counts = (
            np.bincount(indices, minlength=len(self) + 1) for indices in (starts, stops)
        )
        return np.cumsum(start_counts - stop_counts)[:-1] > 0

    def stretches(
        self, mask: np.ndarray, *group_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of the maximal spans of words selected by ``mask``.

        Spans also break at text boundaries and wherever any of ``group_keys`` changes value.
        """
        is_boundary = np.zeros(len(self) + 1, bool)
        is_boundary[self.first] = True
        for values in (mask, *group_keys):
            is_boundary[1:-1] |= values[1:] != values[:-1]
        return (
            np.flatnonzero(is_boundary[:-1] & mask),
            np.flatnonzero(is_boundary[1:] & mask) + 1,
        )

    def quoted(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the original bytes of each word span."""
        bounds = zip(self._starts[starts].tolist(), self._ends[stops - 1].tolist())
        return [self._data[start:end].tobytes() for start, end in bounds]

    def without(self, drop_mask: np.ndarray) -> list[bytes | None]:
        """Return each text with the masked words and the whitespace after them removed.

        The result is None for texts with no masked words.
        """
        starts, stops = self.stretches(drop_mask)
        text_indices = self.owner[starts]
        next_word_starts = np.append(self._starts, len(self._data))[stops]
        keep_mask = np.ones(len(self._data), bool)
        ends = np.minimum(next_word_starts, self._offsets[text_indices + 1])
        for start, stop in zip(self._starts[starts], ends):
            keep_mask[start:stop] = False
        texts = [None] * len(self.counts)
        for text_index in np.unique(text_indices):
            byte_range = slice(self._offsets[text_index], self._offsets[text_index + 1])
            texts[text_index] = self._data[byte_range][keep_mask[byte_range]].tobytes()
        return texts
