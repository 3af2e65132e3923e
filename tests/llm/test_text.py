"""Tests for the vectorised word functions against a pure Python reference, and for group tiling."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmill.llm.text import Words, slice_batches
from matchmill.llm.tiles import TILE_KEYS, replicate_to_tiles
from matchmill.operators.checkpoints import scratch_tables
from tests.llm.corpus import tokenize

TEXTS = st.lists(
    st.none() | st.text(" \t\n\v\f\r\x00\x1c\xa0abé😀", max_size=40), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_word_splitting_hashing_and_joining_match_regex_tokenizer(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [tokenize(text) for text in texts]
    all_words = [word for text in expected for word in text]

    assert words.counts.tolist() == [len(text) for text in expected]
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes())))
    )
    joined = words.phrases(words.bounds[:-1], words.counts).to_pylist()
    assert joined == [
        "".join(f"{word} " for word in text).encode() for text in expected
    ]


def test_slice_batches_does_not_split_texts():
    texts = ["a" * 1000, None, "", "b" * 10, "c" * 500]

    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 200)
    ]

    assert len(slices) > 1 and sum(slices, []) == texts


def test_each_unresolved_pair_appears_in_exactly_one_bounded_tile(spark):
    rows = [("large", node, 1, node >= 12) for node in range(60)]
    rows += [("small", node, 1, node > 0) for node in range(3)] + [
        ("closed", node, 1, True) for node in range(30)
    ]
    members_df = spark.createDataFrame(
        rows, "group string, node long, size int, settled boolean"
    )
    rows_by_tile = defaultdict(list)
    with scratch_tables(spark) as store:
        for row in replicate_to_tiles(members_df, 5, store).collect():
            rows_by_tile[tuple(row[column] for column in TILE_KEYS)].append(row)

    pair_counts = Counter(
        (a.group, a.node, b.node)
        for tile in rows_by_tile.values()
        for a, b in combinations(sorted(tile), 2)
        if a.side + b.side == 0 and not (a.settled and b.settled)
    )
    assert pair_counts == {
        (a[0], a[1], b[1]): 1
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and not (a[3] and b[3])
    }
    assert max(map(len, rows_by_tile.values())) <= 20 and all(
        group != "closed" for group, *_ in rows_by_tile
    )
