"""Vectorized word splitting, hashing and joining that avoids creating a Python object per word."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchmill.llm.arrays import (
    lengths_to_offsets,
    to_contiguous_array,
    to_numpy,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

_ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def slice_bounds(texts: pa.Array, target_bytes: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) row ranges of about ``target_bytes`` each, to bound a task's working memory."""
    starts = lengths_to_offsets(
        to_numpy(pc.binary_length(texts).fill_null(0)) + _ROW_BYTES
    )[:-1]
    return pairwise(run_offsets(starts // target_bytes))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        for start, stop in slice_bounds(batch["text"], target_bytes):
            yield batch[start:stop]


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a character, for building lookup tables with ``numpy.char``."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def _to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Words:
    """The words of a batch of texts, indexed consecutively across the batch. A null text has no words.

    ``data`` holds the words in UTF-8, each followed by one space; word ``i`` starts at byte ``offsets[i]``.
    Text ``t`` has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        empty, space = pa.array([b"", b" "], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            to_contiguous_array(texts).cast(space.type).fill_null(empty), empty, space
        )
        text_offsets = lengths_to_offsets(to_numpy(pc.binary_length(terminated)))
        raw = np.frombuffer(terminated.buffers()[2] or b"", np.uint8, text_offsets[-1])
        is_whitespace = (raw == SPACE) | ((raw >= 0x09) & (raw <= 0x0D))
        keep_mask = ~is_whitespace
        keep_mask[1:] |= ~is_whitespace[:-1]
        word_ends = np.flatnonzero(is_whitespace & keep_mask)
        self.bounds = np.searchsorted(word_ends, text_offsets)
        self.counts = np.diff(self.bounds)
        self.data = raw[keep_mask]
        if len(self.data) < len(raw):
            word_ends = np.flatnonzero(is_whitespace[keep_mask])
        self.data[word_ends] = SPACE
        self.offsets = np.concatenate([[0], word_ends + 1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every sliding window of ``size`` words within a text."""
        window_counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), np.repeat(
            np.arange(len(window_counts)), window_counts
        )

    def strings(self) -> pa.Array:
        """Return the words as a binary array, each with its trailing space."""
        return _to_binary_array(self.data, self.offsets)

    def join(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Concatenate the selected words into strings of ``counts[i]`` words. Each string ends with a space."""
        _, offsets, data = self.strings().take(word_indices).buffers()
        return _to_binary_array(
            data or b"", np.frombuffer(offsets, np.int64)[lengths_to_offsets(counts)]
        )

    def phrases(self, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Concatenate ranges of consecutive words, in the same format as ``join``."""
        return self.join(concat_ranges(starts, counts), counts)

    def code_points(self) -> np.ndarray:
        """Decode ``data`` into Unicode code points."""
        return np.frombuffer(
            self.data.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        hashes = splitmix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            uint64_view[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(splitmix64(tail_blocks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine every full window of ``ngram_size`` consecutive hashes into one n-gram hash."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:num_ngrams].copy()
    for shift in range(1, ngram_size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + num_ngrams]
    return splitmix64(combined)
