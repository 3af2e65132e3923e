"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length.

Pieces are hash-partitioned into groups of a fixed target size, so each group follows the corpus length
distribution and no source or set of duplicates can cause skew. Each group is packed by bin completion. Compared
with packing globally, this wastes about half a sequence per group of a few thousand.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from matchmill.llm.arrays import to_numpy
from matchmill.llm.bin_completion import pack_sizes
from matchmill.llm.rows import corpus_size, repartition_by_keys
from matchmill.llm.tokens import token_pieces

_BYTES_PER_TOKEN = 4


def estimate_piece_count(documents: DataFrame, capacity: int) -> int:
    """Estimate how many pieces the documents will produce, without tokenizing them."""
    row_count, text_bytes = corpus_size(documents)
    return row_count + text_bytes // (_BYTES_PER_TOKEN * capacity)


def _pack_group(group: pa.Table, capacity: int, max_search_steps: int) -> pa.Table:
    lengths = to_numpy(group["length"])
    bins = pack_sizes(lengths.tolist(), capacity, max_search_steps)
    slot_sizes = np.concatenate(bins)
    sequence_indices = np.repeat(np.arange(len(bins)), list(map(len, bins)))
    offsets = np.concatenate(
        [np.cumsum(piece_sizes) - piece_sizes for piece_sizes in bins]
    )

    # Pieces of equal length are interchangeable, so assign them to the slots of that length in hash order.
    slots = np.empty(len(lengths), np.int64)
    slots[np.lexsort([to_numpy(group["lot"]), lengths])] = np.argsort(
        slot_sizes, kind="stable"
    )
    return (
        group.drop_columns(["lot", "group"])
        .append_column(
            "sequence_id",
            pa.array(group["group"][0].as_py() << 32 | sequence_indices[slots]),
        )
        .append_column("offset", pa.array(offsets[slots]))
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    expected: int,
    group_pieces: int = 10_000,
    max_search_steps: int = 200_000,
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` within it to roughly ``expected`` rows from ``token_pieces``.

    ``ids`` may be replaced by any payload columns, which are passed through. Every piece is placed exactly once,
    including duplicates. ``max_search_steps`` limits each group's search for a packing better than best fit.
    """
    num_groups = max(1, math.ceil(expected / group_pieces))
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    # Salt with the partition id to spread identical rows while keeping groups stable across task retries.
    grouped = pieces.withColumn("lot", xxhash64(*pieces.columns)).withColumn(
        "group", pmod(xxhash64("lot", spark_partition_id()), lit(num_groups))
    )
    by_group = repartition_by_keys(grouped, "group").groupBy("group")
    return by_group.applyInArrow(
        lambda group: _pack_group(group, capacity, max_search_steps), schema
    )


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize and pack documents, returning the ``token_pieces`` rows with ``sequence_id`` and ``offset`` added.

    See ``token_pieces`` for the handling of null, empty and long texts and of duplicate rows.
    """
    pieces = token_pieces(documents, tokenizer_file, end_id, capacity)
    return pack_pieces(pieces, capacity, estimate_piece_count(documents, capacity))
