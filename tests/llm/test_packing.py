"""Tests that bin completion matches exhaustive search and that sequence packing round-trips losslessly."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchmill.llm import tokens
from matchmill.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
)
from matchmill.llm.packing import pack_documents, pack_pieces
from matchmill.llm.queries import packed_sequences, tokenizer_file
from matchmill.llm.tokens import Encoder
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text


def _find_min_bin_count(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    size, *remaining = sizes
    candidates = {
        tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        _find_min_bin_count(remaining, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


def _get_sequence_lengths(rows: list, capacity: int) -> list[int]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= capacity
    return [sum(piece.length for piece in pieces) for pieces in sequences.values()]


@given(
    st.lists(st.integers(4, 11), max_size=9) | st.lists(st.integers(1, 20), max_size=8)
)
@settings(deadline=None, max_examples=300)
def test_small_instances_are_solved_optimally(sizes):
    bins = pack_sizes(sizes, 20, steps=10**6)

    assert Counter(size for bin_items in bins for size in bin_items) == Counter(sizes)
    assert all(sum(bin_items) <= 20 for bin_items in bins)
    assert (
        bin_count_lower_bound(sizes, 20) <= len(bins) == _find_min_bin_count(sizes, 20)
    )


def test_search_improves_on_best_fit_and_falls_back_with_zero_steps():
    sizes = [51, 27, 26, 23, 23] * 60

    assert len(pack_sizes(sizes, 100, steps=10**5)) == 90
    assert (
        len(pack_sizes(sizes, 100, steps=0))
        == len(best_fit_decreasing(sizes, 100))
        == 110
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = [
        *" \t\n\v\f\r\x1c\xa0\N{COMBINING ACUTE ACCENT}ΣİéA1.'s😀",
        "word",
        "<|endoftext|>",
    ]

    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join), max_size=4))
    @settings(deadline=None)
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, counts = encoder(pa.array(texts, pa.string()))
        assert token_ids.tolist() == sum(expected, []) and counts.tolist() == list(
            map(len, expected)
        )

    assert_matches_tokenizer()


def test_packing_round_trips_edge_case_documents(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, generate_text(0, 20_000)),
        *[(5, "Twice over.")] * 2,
    ]
    tokenizer, expected = Tokenizer.from_file(tokenizer_file()), []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        ]

    packed = pack_documents(
        documents(spark, rows), tokenizer_file(), end_id=1, capacity=64
    ).collect()

    assert_same_rows(
        [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in packed], expected
    )
    assert sum(_get_sequence_lengths(packed, 64)) == sum(
        len(token_ids) for *_, token_ids in expected
    )
    assert pack_documents(documents(spark, []), tokenizer_file(), end_id=1).isEmpty()


def test_identical_rows_spread_across_groups_without_sequence_id_collisions(spark):
    pieces_df = spark.range(4_000, numPartitions=16).selectExpr(
        "7L as doc_id", "0 as piece", "25L as length"
    )

    packed = pack_pieces(pieces_df, 100, expected=4_000, group_pieces=500).collect()

    assert len({row.sequence_id >> 32 for row in packed}) > 4
    assert 1_000 <= len(_get_sequence_lengths(packed, 100)) <= 1_008


def test_sample_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    lengths = _get_sequence_lengths(packed_sequences(spark, sample_dir).collect(), 4096)

    assert len(lengths) <= -(-sum(lengths) // 4096) + 1
