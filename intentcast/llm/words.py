"""Vectorized word tokenization and hashing for batches of texts, with ASCII lowercasing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Equivalent word definitions: a regular expression for Spark and a byte lookup table for `Words`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
# ASCII letters and digits, plus all non-ASCII characters.
LETTERS = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


class Words:
    """The words (maximal runs of `alphabet` bytes) in a batch of UTF-8 texts, indexed batch-wide.

    The words of text k have indices `offsets[k]` up to but excluding `offsets[k + 1]`.
    """

    def __init__(self, texts: Sequence[bytes], alphabet: bytes) -> None:
        self._data = b"  ".join([b"", *texts, b" " * 8]).lower()
        self._inside = np.frombuffer(self._data.translate(alphabet), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        separators = np.cumsum([0, *(len(text) + 2 for text in texts)])
        self.offsets = np.searchsorted(self._starts, separators)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        byte_offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        word_bytes = np.frombuffer(self._data, np.uint8)[self._inside]
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.lengths), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing its 8-byte block hashes."""
        hashes = self._piece(self._starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_hashes = self._piece(
            self._starts[indices] + offsets, self.lengths[indices] - offsets
        )
        np.add.at(hashes, indices, tail_hashes)
        return hashes

    def first_bytes(self, n_bytes: int) -> np.ndarray:
        """Pack `n_bytes` bytes (at most 8) from the start of each word into an integer."""
        return byte_windows(self._data)[self._starts] << np.uint64(64 - 8 * n_bytes)

    def marks_after(self) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of words followed by punctuation (at most a space away), and the marks."""
        data = np.frombuffer(self._data, np.uint8)
        ends = self._starts + self.lengths
        next_pos = ends + (data[ends] == ord(" "))
        punctuated = np.flatnonzero(
            ~self._inside[next_pos] & (data[next_pos] > ord(" "))
        )
        return punctuated, data[next_pos[punctuated]]

    def _piece(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        block = byte_windows(self._data)[starts] << excess_bits
        return mix64(mix64(block) + remaining.view(np.uint64))


def byte_windows(data: bytes) -> np.ndarray:
    """Return a zero-copy view of every 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values; several times faster than `np.unique` on short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
