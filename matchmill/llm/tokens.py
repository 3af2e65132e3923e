"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from matchmill.llm.arrays import (
    lengths_to_offsets,
    to_numpy,
    concat_ranges,
    segment_sums,
)
from matchmill.llm.text import Words, slice_bounds, slice_batches

_SLICE_BYTES = 4 * 1024**2
_CALL_BYTES = 16 * 1024
_SEPARATOR = b"\x01 "
_REMEMBERED_BYTES = 40 * 1024**2
# Covers every ASCII whitespace character, next to letters, digits, marks and apostrophes.
_PROBE_TEXT = (
    " It's  a\ttest ,\n\nof 12 3\r\n's é \N{COMBINING ACUTE ACCENT}x\vy\f!? ! "
)

# The concatenated token ids of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


def _concat_encoded(parts: list[Encoded]) -> Encoded:
    ids, counts = zip((np.empty(0, np.uint32), np.empty(0, np.int32)), *parts)
    return np.concatenate(ids), np.concatenate(counts, dtype=np.int32)


class Encoder:
    """Encode batches of texts into token ids.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids. Most words
    in a corpus are repeats, so their ids are kept in a size-limited cache to avoid tokenizing them again.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = np.array_equal(
            self._encode_whole(probe)[0], self._encode_words(probe)[0]
        )

    def __call__(self, texts: pa.Array) -> Encoded:
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._counts = _concat_encoded([])

    def _ids_of(self, text: bytes) -> np.ndarray:
        # A batch of one skips offset tracking and limits the tokenizer to the task's single core.
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        encoded = [
            self._ids_of(text or b"") for text in texts.cast(pa.binary()).to_pylist()
        ]
        return _concat_encoded([(ids, [len(ids)]) for ids in encoded])

    def _encode_new_words(self, words: pa.Array) -> Encoded:
        """Encode uncached words in bulk to amortize call overhead, splitting the ids on a separator token."""
        parts = []
        separator_ids = self._ids_of(_SEPARATOR)
        for start, stop in slice_bounds(words, _CALL_BYTES):
            ids = self._ids_of(_SEPARATOR.join([*words[start:stop].to_pylist(), b""]))
            word_ends = (
                np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else ()
            )
            if len(word_ends) == stop - start:
                parts.append(
                    (np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1)
                )
            else:
                parts.append(self._encode_whole(words[start:stop]))
        return _concat_encoded(parts)

    def _encode_words(self, texts: pa.Array) -> Encoded:
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        words, num_cached = Words(texts), len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.strings()]
        ).dictionary_encode()
        new_entries = self._encode_new_words(dict_encoded.dictionary[num_cached:])
        self._ids, self._counts = _concat_encoded(
            [(self._ids, self._counts), new_entries]
        )
        self._words = dict_encoded.dictionary
        cache_indices = dict_encoded.indices[num_cached:]
        ids = (
            pa.LargeListArray.from_arrays(lengths_to_offsets(self._counts), self._ids)
            .take(cache_indices)
            .flatten()
        )
        return to_numpy(ids), segment_sums(
            self._counts[to_numpy(cache_indices)], words.bounds
        )


def token_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split into chunks of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only ``end_id``. Every row
    is a separate document, even if its id is null or duplicated. The tokenizer file is read only on the driver.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, token_counts = tokenizer_broadcast.value["encoder"](batch["text"])
            ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                "<u4", copy=False
            )
            chunk_counts = token_counts // max_length + 1
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            lengths = np.minimum(
                token_counts[doc_indices] + 1 - chunk_indices * max_length, max_length
            )
            buffers = [
                None,
                pa.py_buffer(lengths_to_offsets(ids.itemsize * lengths)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * max_length,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(lengths), buffers
                    ).cast(pa.binary()),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )
