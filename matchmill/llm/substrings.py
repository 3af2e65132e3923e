"""Remove passages that already occur in an earlier document, using super-k-mer partitioning.

A window's *minimiser* is the smallest hash among its short word n-grams, so equal windows have equal
minimisers and adjacent windows usually share one. Each run of windows with the same minimiser is shuffled
to that minimiser's bucket as a single string. This shuffles about 3x the text, compared with 13x for separate
13-word windows. Each bucket sorts its windows and compares candidate duplicates byte for byte, so hash
collisions cannot cause false matches (Deorowicz et al., "KMC 2", 2015).

Two measures keep buckets small under skew. Runs found in an earlier document of the same input slice are
resolved map-side, so their text is never shuffled. Very frequent n-grams are not used as minimisers; windows
containing only those n-grams are resolved by a partially aggregated minimum and a salted join instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, rtrim, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from matchmill.llm.arrays import (
    to_numpy,
    lookup_indices,
    concat_ranges,
    run_offsets,
    splitmix64,
    segment_sums,
    flatten_lists,
)
from matchmill.llm.rows import corpus_size, repartition_by_keys, choose_group_count
from matchmill.llm.text import Words, ngram_hashes, slice_batches
from matchmill.operators.checkpoints import materialize, scratch_tables
from matchmill.operators.joins import skew_aware_join

_SLICE_BYTES = 3 * 1024**2
_SAMPLES_PER_FREQUENT_NGRAM = 16
# Limits the broadcast to 8 MiB. The set of frequent n-grams only affects how windows are routed, not the result.
_MAX_FREQUENT_NGRAMS = 2**20
_NO_MINIMISER = np.iinfo(np.uint64).max

# ``variant`` distinguishes texts that share an id, and ``span`` is encoded as start word index << 32 | word count.
# A finding is a span to remove or, if ``window`` is set, a candidate span that still needs a duplicate check.
_FINDING_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "span": pa.int64(),
        "window": pa.binary(),
    }
)
_SHUFFLE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("runs", pa.binary()),
        ("origins", pa.binary()),
        *_FINDING_SCHEMA,
    ]
)


def _table(schema: pa.Schema, **columns: object) -> pa.Table:
    row_count = len(next(iter(columns.values())))
    return pa.table(
        {field.name: columns.get(field.name, pa.nulls(row_count)) for field in schema}
    ).cast(schema)


def _has_earlier_duplicate(strings: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the strings that have an exact duplicate with a smaller document id."""
    codes = to_numpy(strings.dictionary_encode().indices)
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


@dataclass(frozen=True)
class _WindowPartitioner:
    """Partition windows into buckets by minimiser and find duplicates within each bucket."""

    window: int
    gram: int
    buckets: int
    frequent: Broadcast

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert documents to shuffle payloads. Also emit map-side findings, so each text is split only once."""
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = Words(batch["text"])
            starts, text_indices, counts, minimisers = self._runs(words)
            runs = words.phrases(starts, counts)
            doc_ids = to_numpy(batch["doc_id"])[text_indices]
            variants = to_numpy(batch["variant"])[text_indices]
            spans = (starts - words.bounds[text_indices]) << 32 | counts
            is_duplicate = _has_earlier_duplicate(runs, doc_ids)
            is_finding = is_duplicate | (minimisers == _NO_MINIMISER)

            # Merge adjacent duplicate runs into one finding, so a copied passage of any length takes one row.
            segment_offsets = run_offsets(
                text_indices, np.where(is_duplicate, -1, starts)
            )
            segment_starts = segment_offsets[:-1]
            segment_ends = segment_offsets[1:] - 1
            first_runs = segment_starts[is_finding[segment_starts]]
            last_runs = segment_ends[is_finding[segment_starts]]
            yield from _table(
                _SHUFFLE_SCHEMA,
                bucket=splitmix64(doc_ids[first_runs] + first_runs) % self.buckets,
                doc_id=doc_ids[first_runs],
                variant=variants[first_runs],
                span=(spans[first_runs] >> 32) << 32
                | (starts[last_runs] + counts[last_runs] - starts[first_runs]),
                window=runs.take(pa.array(first_runs, mask=is_duplicate[first_runs])),
            ).to_batches()

            buckets = splitmix64(minimisers) % self.buckets
            shuffle_indices = np.flatnonzero(~is_finding)
            shuffle_indices = shuffle_indices[
                np.argsort(buckets[shuffle_indices], kind="stable")
            ]
            origins = np.column_stack([doc_ids, variants, spans])[shuffle_indices]
            yield from self._pack(
                buckets[shuffle_indices], runs.take(shuffle_indices), origins
            ).to_batches()

    def judge(self, bucket: pa.Table) -> pa.Table:
        """Find the windows in a bucket that also occur in an earlier document."""
        payloads = bucket.filter(bucket["runs"].is_valid())
        words, (doc_ids, variants, spans) = self._unpack(payloads)
        counts = spans & 0xFFFFFFFF
        window_counts = counts - self.window + 1
        run_ids = np.repeat(np.arange(len(counts)), window_counts)
        positions_in_run = concat_ranges(0, window_counts)
        starts = (np.cumsum(counts) - counts)[run_ids] + positions_in_run

        hashes = ngram_hashes(words.hashes(), self.window)[starts]
        order = np.argsort(hashes)
        occurrences = np.diff(run_offsets(hashes[order]))
        candidates = np.sort(order[np.repeat(occurrences > 1, occurrences)])
        candidate_texts = words.phrases(
            starts[candidates], np.full(len(candidates), self.window)
        )
        duplicates = candidates[
            _has_earlier_duplicate(candidate_texts, doc_ids[run_ids[candidates]])
        ]

        segment_offsets = run_offsets(
            run_ids[duplicates], duplicates - np.arange(len(duplicates))
        )
        first_windows = duplicates[segment_offsets[:-1]]
        findings = _table(
            _FINDING_SCHEMA,
            doc_id=doc_ids[run_ids[first_windows]],
            variant=variants[run_ids[first_windows]],
            span=(
                (spans[run_ids[first_windows]] >> 32) + positions_in_run[first_windows]
            )
            << 32
            | (np.diff(segment_offsets) + self.window - 1),
        )
        map_side_findings = bucket.filter(bucket["runs"].is_null()).select(
            _FINDING_SCHEMA.names
        )
        return pa.concat_tables([findings, map_side_findings.cast(_FINDING_SCHEMA)])

    def _runs(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each run's start, text index, word count and minimiser. A window with no minimiser is its own run."""
        ranks = ngram_hashes(words.hashes(), self.gram)
        ranks[lookup_indices(self.frequent.value, ranks) >= 0] = _NO_MINIMISER
        for _ in range(self.window - self.gram):
            ranks = np.minimum(ranks[:-1], ranks[1:])
        starts, text_indices = words.windows(self.window)
        minimisers = ranks[starts]
        offsets = run_offsets(
            text_indices, minimisers, np.where(minimisers == _NO_MINIMISER, starts, -1)
        )
        first_windows = offsets[:-1]
        return (
            starts[first_windows],
            text_indices[first_windows],
            np.diff(offsets) + self.window - 1,
            minimisers[first_windows],
        )

    @staticmethod
    def _pack(buckets: np.ndarray, runs: pa.Array, origins: np.ndarray) -> pa.Table:
        """Build one compressed payload per bucket. Origins are stored by byte plane, as most planes are constant."""
        compress = zstandard.ZstdCompressor(level=1).compress
        _, byte_offsets, data = runs.buffers()
        bucket_offsets = run_offsets(buckets)
        return _table(
            _SHUFFLE_SCHEMA,
            bucket=buckets[bucket_offsets[:-1]],
            runs=[
                compress(data[start:stop])
                for start, stop in pairwise(
                    np.frombuffer(byte_offsets, np.int64)[bucket_offsets]
                )
            ],
            origins=[
                compress(origins[start:stop].view(np.uint8).T.tobytes())
                for start, stop in pairwise(bucket_offsets)
            ],
        )

    @staticmethod
    def _unpack(payloads: pa.Table) -> tuple[Words, np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        text = b"".join(map(decompress, payloads["runs"].to_pylist()))
        planes = [b"", *map(decompress, payloads["origins"].to_pylist())]
        origins = np.hstack(
            [np.frombuffer(plane, np.uint8).reshape(3 * 8, -1) for plane in planes]
        )
        return (
            Words(pa.array([text], pa.large_binary())),
            origins.T.copy().view(np.int64).T,
        )


def _find_frequent_ngrams(
    texts: DataFrame, ngram_size: int, min_count: int
) -> np.ndarray:
    """Return the hashes of n-grams estimated from a sample to occur at least ``min_count`` times."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = Words(batch["text"])
            ngrams, counts = np.unique(
                ngram_hashes(words.hashes(), ngram_size)[words.windows(ngram_size)[0]],
                return_counts=True,
            )
            yield pa.record_batch({"gram": ngrams.view(np.int64), "seen": counts})

    fraction = min(1.0, _SAMPLES_PER_FREQUENT_NGRAM / min_count)
    partial_counts = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(count_ngrams, "gram long, seen long")
    )
    frequent_ngrams = (
        partial_counts.groupBy("gram")
        .agg(F.sum("seen").alias("seen"))
        .where(col("seen") >= fraction * min_count)
    )
    return to_numpy(
        frequent_ngrams.orderBy(desc("seen"))
        .limit(_MAX_FREQUENT_NGRAMS)
        .toArrow()["gram"]
    ).view(np.uint64)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = Words(batch["text"])
        spans, offsets = flatten_lists(batch["spans"])
        keep_mask = np.ones(len(words), bool)
        keep_mask[
            concat_ranges(
                np.repeat(words.bounds[:-1], np.diff(offsets)) + (spans >> 32),
                spans & 0xFFFFFFFF,
            )
        ] = False
        remaining_counts = segment_sums(keep_mask, words.bounds)
        text = words.join(np.flatnonzero(keep_mask), remaining_counts).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text,
                "n_words": words.counts,
                "n_removed": words.counts - remaining_counts,
            }
        )


def remove_repeated_passages(
    documents: DataFrame,
    window_size: int = 13,
    minimiser_words: int = 4,
    bucket_bytes: int = 6 * 1024**2,
    frequent_from: int = 16_000,
) -> DataFrame:
    """Remove every word in a window of ``window_size`` words that also occurs in a document with a smaller id.

    Reads ``doc_id`` and ``text``. Returns, for each row, ``doc_id``, ``text`` (the remaining words, joined by
    single spaces), ``n_words`` and ``n_removed``. Windows are matched against the original, untruncated texts.
    Null texts have no words, and texts shorter than a window lose none. Rows with the same id are never
    deduplicated against each other. Rows with a null id neither lose words nor cause removals from other rows.

    The other parameters only affect partitioning: the minimiser length in words, the text bytes per bucket, and
    the occurrence count at which an n-gram becomes too frequent to be a minimiser.
    """
    spark = documents.sparkSession
    ngram_size = min(minimiser_words, window_size)
    variant = xxhash64("text").bitwiseAND(0xFFFFFFFF)
    texts = documents.select(
        col("doc_id").cast("long"), variant.alias("variant"), "text"
    )
    expansion_factor = 1 + 2 * (window_size - 1) / (window_size - ngram_size + 2)
    num_buckets = choose_group_count(
        texts, expansion_factor * corpus_size(texts)[1], bucket_bytes
    )
    frequent_ngrams = spark.sparkContext.broadcast(
        _find_frequent_ngrams(texts, ngram_size, frequent_from)
    )
    partitioner = _WindowPartitioner(
        window_size, ngram_size, num_buckets, frequent_ngrams
    )

    payloads = texts.where(col("doc_id").isNotNull()).mapInArrow(
        partitioner.send, from_arrow_schema(_SHUFFLE_SCHEMA)
    )
    by_bucket = repartition_by_keys(payloads, "bucket").groupBy("bucket")
    with scratch_tables(spark) as store:
        findings = store(
            by_bucket.applyInArrow(
                lambda bucket: partitioner.judge(bucket),
                from_arrow_schema(_FINDING_SCHEMA),
            )
        )
        candidates = findings.where(col("window").isNotNull())
        min_doc_ids = store(
            candidates.groupBy("window").agg(F.min("doc_id").alias("earliest"))
        )
        duplicates = (
            skew_aware_join(candidates, min_doc_ids, ["window"])
            .where("doc_id > earliest")
            .drop("earliest")
        )
        spans_to_remove = findings.where(col("window").isNull()).unionByName(duplicates)
        spans = materialize(
            spans_to_remove.groupBy("doc_id", "variant").agg(
                collect_set("span").alias("spans")
            )
        )
    return (
        texts.join(spans, ["doc_id", "variant"], "left")
        .mapInArrow(
            _remove_spans, "doc_id long, text binary, n_words long, n_removed long"
        )
        .withColumn("text", rtrim(col("text").cast("string")))
    )
