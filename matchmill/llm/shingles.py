"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Distinct texts are hash-partitioned into blocks. Each block pre-aggregates its shingles and sends one count per
shingle to that shingle's bucket, so even a shingle present in every text is shuffled only once per block. Each
bucket sums the counts and returns totals only for the small fraction of shingles found in multiple texts.
The texts are shuffled once, and that shuffle is reused for both counting and weighting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from matchmill.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    to_numpy,
    lookup_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
    flatten_lists,
)
from matchmill.llm.rows import corpus_size, repartition_by_keys, choose_group_count
from matchmill.llm.text import Words, ngram_hashes

_COUNTS_SCHEMA = "bucket long, block long, shingles array<long>, texts array<long>"
_VECTORS_SCHEMA = "node binary, shingles array<long>, weights array<double>, weight double, shared_weight double"


def text_hash() -> Column:
    """Return a 128-bit hash of ``text``, treating null as the empty string."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seen: set[bytes] = set()
    for batch in batches:
        positions = {
            node: position
            for position, node in enumerate(batch["node"].to_pylist())
            if node not in seen
        }
        seen.update(positions)
        yield batch.take(pa.array(positions.values(), pa.int64()))


def term_frequencies(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, their counts, and the per-text offsets into both arrays.

    Texts with fewer than ``shingle_size`` words are padded to one shingle.
    """
    words = Words(texts)
    lengths = np.maximum(words.counts, shingle_size)
    starts = lengths_to_offsets(lengths)[:-1]
    counts = lengths - shingle_size + 1
    padded = np.zeros(lengths.sum(), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    shingles = ngram_hashes(padded, shingle_size)[concat_ranges(starts, counts)].view(
        np.int64
    )
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    runs = run_offsets(shingles, np.repeat(np.arange(len(counts)), counts))
    return shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)


@dataclass(frozen=True)
class _TfidfWeighter:
    """Compute TF-IDF in three stages: ``count`` per block, ``add_up`` per bucket, then ``weigh`` per block."""

    size: int
    buckets: int
    documents: int
    least_shared: float

    def count(self, block: pa.Table) -> pa.Table:
        block_shingles = term_frequencies(block["text"], self.size)[0]
        shingles, doc_freqs = np.unique(block_shingles, return_counts=True)
        buckets = ((shingles.view(np.uint64) >> 32) * self.buckets >> 32).view(np.int64)
        offsets = run_offsets(buckets)
        return pa.table(
            {
                "bucket": buckets[offsets[:-1]],
                "block": pa.repeat(block["block"][0], len(offsets) - 1),
                "shingles": to_list_array(shingles, offsets),
                "texts": to_list_array(doc_freqs, offsets),
            }
        )

    @staticmethod
    def add_up(bucket: pa.Table) -> pa.Table:
        shingles, offsets = flatten_lists(bucket["shingles"])
        codes = to_numpy(pa.array(shingles).dictionary_encode().indices)
        doc_freqs = np.bincount(codes, flatten_lists(bucket["texts"])[0]).astype(
            np.int64
        )[codes]
        is_shared = doc_freqs > 1
        offsets = lengths_to_offsets(segment_sums(is_shared, offsets))
        shared_counts = {
            "shingles": to_list_array(shingles[is_shared], offsets),
            "texts": to_list_array(doc_freqs[is_shared], offsets),
        }
        return pa.table(
            {"bucket": bucket["bucket"], "block": bucket["block"], **shared_counts}
        ).filter(np.diff(offsets) > 0)

    def weigh(self, block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        shingles, term_freqs, offsets = term_frequencies(block["text"], self.size)
        # Shingles missing from shared_counts get index -1, which selects the appended document frequency of 1.
        doc_freqs = np.append(flatten_lists(shared_counts["texts"])[0], 1)[
            lookup_indices(flatten_lists(shared_counts["shingles"])[0], shingles)
        ]
        weights = term_freqs * (
            1 + np.log(self.documents / doc_freqs) / math.log(self.documents)
        )
        total_weight = segment_sums(weights, offsets)
        shared_weight = segment_sums(weights * (doc_freqs > 1), offsets)
        vectors = {
            "node": block["node"],
            "shingles": to_list_array(shingles, offsets),
            "weights": to_list_array(weights, offsets),
        }
        totals = {"weight": total_weight, "shared_weight": shared_weight}
        return pa.table(vectors | totals).filter(
            shared_weight >= self.least_shared * total_weight
        )


def tfidf_vectors(
    documents: DataFrame,
    shingle_size: int = 5,
    least_shared: float = 0.0,
    block_bytes: int = 6 * 1024**2,
) -> DataFrame:
    """Compute a vector for each distinct ``text`` that shares at least ``least_shared`` of its weight with others.

    Shingles are hashes of ``shingle_size`` lower-cased words. Given N documents, a shingle found in d distinct
    texts has weight 1 + ln(N / d) / ln(N) per occurrence. This scaling keeps the inverse document frequency
    between 1 and 2 for any corpus size, so heavy duplication cannot reduce a text's weight to zero.

    Returns ``node`` (see ``text_hash``), sorted ``shingles``, their ``weights``, the total ``weight``,
    and the ``shared_weight`` of the shingles that also occur in another text.
    """
    row_count, text_bytes = corpus_size(documents)
    num_groups = choose_group_count(documents, text_bytes, block_bytes)
    weighter = _TfidfWeighter(shingle_size, num_groups, max(row_count, 2), least_shared)
    texts = documents.select(text_hash().alias("node"), lower("text").alias("text"))
    texts = texts.withColumn("block", pmod(xxhash64("node"), lit(num_groups)))
    # Deduplicate within each partition before the shuffle, then across partitions before loading a block into memory.
    texts = repartition_by_keys(
        texts.mapInArrow(_deduplicate_within_partition, texts.schema), "block"
    )
    blocks = texts.dropDuplicates(["block", "node"]).groupBy("block")
    partial_counts = blocks.applyInArrow(
        lambda block: weighter.count(block), _COUNTS_SCHEMA
    )
    shared_counts = (
        repartition_by_keys(partial_counts, "bucket")
        .groupBy("bucket")
        .applyInArrow(weighter.add_up, _COUNTS_SCHEMA)
    )
    return blocks.cogroup(shared_counts.groupBy("block")).applyInArrow(
        lambda block, counts: weighter.weigh(block, counts), _VECTORS_SCHEMA
    )
