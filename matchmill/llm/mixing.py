"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Blocks are allocated to sources by highest quotient. Each source is hash-partitioned into shards of bounded
size, and its blocks are allocated to those shards the same way, so a very large source is just many shards,
each with an integer quota. Each shard orders its documents by a seeded hash and samples its quota of
consecutive blocks from a seeded start block, wrapping around as often as needed to upsample the source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    xxhash64,
)

from matchmill.llm.arrays import to_numpy
from matchmill.llm.rows import document_key, wrap_in_struct
from matchmill.llm.text import WORD_PATTERN
from matchmill.operators.checkpoints import (
    Store,
    collect_at_most,
    materialize,
    scratch_tables,
)

Source = str | None
# A weight per source, or a function that returns weights for the sources found (sorted by code point, null last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

# Limits the source table, the only data collected to the driver and broadcast. Exceeding it raises an error.
_MAX_SOURCES = 250_000
_MIN_BLOCKS = 256
# One task computes all shard quotas for a source. Past this limit, shards grow larger instead and may spill.
_MAX_SHARDS = 2**20


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, using each source at most ``most_repeats`` times.

    Sources without a weight are excluded. The block size is ``block_words``, reduced if that is too coarse
    for the smallest target.
    """

    weights: Weights
    scale: float = 1.0
    most_repeats: int = 1
    block_words: int = 1024
    shard_words: int = 250_000
    seed: int = 0


def allocate_with_caps(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` in proportion to ``weights``, redistributing the excess until no share exceeds its cap."""
    saturated = weights <= 0
    shares = np.zeros(len(weights))
    while not saturated.all():
        shares[~saturated] = (
            (total - shares[saturated].sum())
            * weights[~saturated]
            / weights[~saturated].sum()
        )
        over_cap = shares > caps
        if not over_cap.any():
            break
        shares[over_cap] = caps[over_cap]
        saturated |= over_cap
    return shares


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Allocate each seat to the highest quotient votes / (2 * seats held + 1), breaking ties by lowest party index.

    Rounding the exact shares gives a valid apportionment of nearly the right number of seats. Only the
    difference is then added or removed by quotient, so this scales to any number of seats.
    """
    if not seats:
        return np.zeros(len(votes), np.int64)
    allocated = np.floor(votes / votes.sum() * seats + 0.5).astype(np.int64)
    delta = seats - allocated.sum()
    step = np.sign(delta)
    # No party changes by much more than its share of the difference, which bounds the candidate seats.
    candidate_counts = np.ceil(votes / votes.sum() * (abs(delta) + len(votes))).astype(
        np.int64
    )
    candidate_counts = (
        candidate_counts if delta > 0 else np.minimum(candidate_counts, allocated)
    )
    party = np.repeat(np.arange(len(votes)), candidate_counts)
    seat_offsets = np.arange(len(party)) - np.searchsorted(party, party)
    quotients = votes[party] / (2 * (allocated[party] + step * seat_offsets) + step)
    adjusted_parties = party[
        np.lexsort([step * party, -step * quotients])[: abs(delta)]
    ]
    return allocated + step * np.bincount(adjusted_parties, minlength=len(votes))


def _compute_source_quotas(
    word_counts: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each source's size, target, block count and shard count, and the block size in words."""
    size_by_source = dict(
        collect_at_most(
            word_counts.groupBy("source").agg(F.sum("size")), _MAX_SOURCES, "sources"
        )
    )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = np.array([size_by_source[name] for name in names], np.int64)
    weights = (
        config.weights(names)
        if callable(config.weights)
        else [config.weights.get(name, 0) for name in names]
    )
    targets = allocate_with_caps(
        config.scale * sizes.sum(),
        np.array(weights, float),
        config.most_repeats * sizes,
    )
    block_size = int(
        max(
            1,
            targets[targets > 0].min(initial=config.block_words * _MIN_BLOCKS)
            // _MIN_BLOCKS,
        )
    )
    sources = {
        "source": pa.array(names, pa.string()),
        "source_number": np.arange(len(names)),
        "source_size": sizes,
        "target": targets,
        "blocks": sainte_lague(targets, round(targets.sum() / block_size)),
        "shards": np.minimum(sizes // config.shard_words + 1, _MAX_SHARDS),
    }
    return word_counts.sparkSession.createDataFrame(pa.table(sources)), block_size


def _compute_shard_quotas(shards: pa.Table) -> pa.Table:
    shards = shards.sort_by("shard")
    quotas = sainte_lague(to_numpy(shards["ring"]), shards["blocks"][0].as_py())
    return shards.select(["source_number", "shard", "ring"]).append_column(
        "quota", pa.array(quotas)
    )


def _sampled_word_count(config: MixConfig, block_size: int) -> Column:
    """Count how many of an entry's ``words`` fall within its shard's sampled blocks, including repeats."""
    shard_size = greatest("ring", lit(1))
    words = col("words")
    shard_window = Window.partitionBy("source_number", "shard").orderBy(
        xxhash64(lit(config.seed), "key"), "key"
    )
    entry_start = (
        F.sum(words).over(shard_window.rowsBetween(Window.unboundedPreceding, 0))
        - words
    )

    def count_words_before(offset: Column) -> Column:
        full_passes = call_function("div", offset, shard_size)
        return full_passes * words + least(
            words, greatest(offset % shard_size - entry_start, lit(0))
        )

    sample_start = block_size * pmod(
        xxhash64(lit(config.seed), "source_number", "shard"),
        ceil(shard_size / block_size),
    )
    return count_words_before(
        sample_start
        + least(col("quota") * block_size, config.most_repeats * shard_size)
    ) - count_words_before(sample_start)


def _document_source_key() -> Column:
    return concat(document_key("source"), col("source").isNull().cast("string"))


def _count_document_words(documents: DataFrame) -> DataFrame:
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    return documents.select(
        _document_source_key().alias("key"),
        "doc_id",
        col("source").cast("string"),
        word_count.alias("size"),
    )


def _compute_sampling_decisions(
    word_counts: DataFrame, config: MixConfig, store: Store
) -> DataFrame:
    """Return one sampling decision per ``key``. Duplicate rows form one entry and split its sampled words evenly."""
    sources, block_size = _compute_source_quotas(word_counts, config)
    entries = word_counts.groupBy("key", col("source").alias("name"), "size").count()
    entries = entries.join(
        broadcast(sources), col("name").eqNullSafe(col("source"))
    ).withColumns(
        {
            "shard": pmod(xxhash64("key", lit(config.seed)), "shards"),
            "words": col("size") * col("count"),
        }
    )
    shards = entries.groupBy("source_number", "blocks", "shard").agg(
        F.sum("words").alias("ring")
    )
    quotas = shards.groupBy("source_number").applyInArrow(
        _compute_shard_quotas, "source_number long, shard long, ring long, quota long"
    )
    return (
        entries.join(store(quotas), ["source_number", "shard"])
        .withColumn(
            "taken",
            call_function("div", _sampled_word_count(config, block_size), col("count")),
        )
        .withColumn(
            "copies", F.round(col("taken") / greatest("size", lit(1))).cast("int")
        )
        .select("key", "source_size", "target", "taken", "copies")
    )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how much of each document to sample. Reads ``doc_id``, ``source`` and the full ``text``.

    Returns, for each row, ``doc_id``, ``size`` (word count), ``source_size``, the source's ``target``, ``taken``
    (sampled words, including repeats), ``copies`` (``taken`` rounded to whole documents) and ``source``.
    At most two documents per shard are partially sampled. Null or blank texts have size 0 and are never sampled.
    A null source is treated like any other source. Duplicate rows get identical results, even with a null id.
    The result depends only on the rows and the config, not on row order or partitioning.
    """
    with scratch_tables(documents.sparkSession) as store:
        word_counts = store(_count_document_words(documents))
        mix_plan = word_counts.join(
            _compute_sampling_decisions(word_counts, config, store), "key"
        )
        return materialize(
            mix_plan.select(
                "doc_id", "size", "source_size", "target", "taken", "copies", "source"
            )
        )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix by emitting each row unchanged ``copies`` times, as computed by ``plan_mix``."""
    with scratch_tables(documents.sparkSession) as store:
        copy_counts = materialize(
            _compute_sampling_decisions(
                store(_count_document_words(documents)), config, store
            ).select("key", "copies")
        )
    joined = wrap_in_struct(documents, key=_document_source_key()).join(
        copy_counts, "key"
    )
    return joined.select(inline(array_repeat("row", col("copies"))))
