"""Vectorized tokenization of a batch of texts into flat arrays, avoiding per-word Python code."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from netloft.llm.batches import bounds_from_sizes, ranges

WHITE_SPACE = b" \t\n\v\f\r"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordSpans:
    """Byte spans of the words in a batch of non-null texts, split on ``separators``.

    ``data`` holds the concatenated texts, and word ``i`` is ``data[starts[i]:ends[i]]``. It is at index ``places[i]``
    in text ``owners[i]``. Text ``t`` has ``counts[t]`` words, indexed from ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8])
        self._text_starts = 1 + bounds_from_sizes(
            np.fromiter(map(len, encoded), np.int64) + 1
        )
        is_separator = self.marks(separators)
        edges = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(encoded)), self.counts)
        self.places = ranges(0, self.counts)

    def marks(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
        table = bytearray(256)
        for byte in byte_values:
            table[byte] = 1
        return np.frombuffer(self.data.translate(table), bool)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, ignoring ASCII case."""
        lowered = self.data.lower()
        uint64_view = np.ndarray(len(lowered) - 7, "<u8", lowered, strides=(1,))
        heads = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(heads + self.lengths.astype(np.uint64) * _ODD_MULTIPLIER)
        long_idx = np.flatnonzero(self.lengths > 8)
        chunks = (self.lengths[long_idx] - 1) // 8
        offsets = 8 * ranges(1, chunks)
        bytes_left = np.repeat(self.lengths[long_idx], chunks) - offsets
        tails = (
            uint64_view[np.repeat(self.starts[long_idx], chunks) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(tails ^ mix64(offsets.astype(np.uint64))),
            bounds_from_sizes(chunks)[:-1],
        )
        return hashes

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.counts[self.owners] - self.places

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word, truncated at the end of its text."""
        word_hashes = self.hashes()
        remaining = self.remaining()
        ngrams = word_hashes.copy()
        for offset in range(1, size):
            ngrams *= _ODD_MULTIPLIER
            ngrams[:-offset] += word_hashes[offset:] * (remaining[:-offset] > offset)
        return mix64(ngrams)

    def gram_hashes_at(self, start_indices: np.ndarray, size: int) -> np.ndarray:
        """Compute only ``gram_hashes(size)[start_indices]``. Each n-gram must fit within its text."""
        word_hashes = self.hashes()
        ngrams = word_hashes[start_indices]
        for offset in range(1, size):
            ngrams = ngrams * _ODD_MULTIPLIER + word_hashes[start_indices + offset]
        return mix64(ngrams)

    def character_offsets(self, texts: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte ``positions`` in ``data`` to code point offsets within the corresponding ``texts``."""
        continuations = np.flatnonzero(self.marks(bytes(range(0x80, 0xC0))))
        starts = self._text_starts[texts]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )
